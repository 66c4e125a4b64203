"""Structured Streaming jobs over the landing feed of raw admission files."""
