"""Structured Streaming jobs over count logs that arrive as files."""
