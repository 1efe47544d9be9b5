"""Structured Streaming jobs over the filings landing stream."""
