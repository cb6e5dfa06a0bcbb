"""Structured Streaming jobs over the impression and user feeds."""
