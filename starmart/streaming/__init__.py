"""Structured Streaming jobs over files that arrive in a folder."""
