"""Sensor formats: recognise them, read their files and map them to canonical flows."""
