"""Batch jobs that orchestrate reading, transforming, validating and writing tables."""
