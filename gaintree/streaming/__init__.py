"""Structured Streaming jobs over arriving capture-log rows."""
