"""Structured Streaming jobs that incrementally update tables as rows arrive."""
