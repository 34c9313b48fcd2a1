"""Whole jobs: each reads the tables it needs from a data folder and returns its result."""
