"""Structured Streaming jobs that consume the change logs."""
