"""Structured Streaming jobs that incrementally update tables as sales file drops arrive."""
