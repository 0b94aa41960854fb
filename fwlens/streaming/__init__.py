"""Structured Streaming jobs over line tables that arrive over time."""
