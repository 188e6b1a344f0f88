"""Structured Streaming jobs over arriving CSV uploads."""
