"""Structured Streaming jobs over flow records as they are delivered."""
