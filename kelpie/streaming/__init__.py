"""Structured Streaming jobs: per-batch and running counts, offset-tracking consumers."""
