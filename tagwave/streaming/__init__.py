"""Structured Streaming jobs over arriving posts and raw JSON lines."""
