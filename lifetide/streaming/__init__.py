"""Structured Streaming jobs over the till system's change feed."""
