"""Structured Streaming jobs over scoring requests: parsing, scoring, de-duplication, volumes."""
