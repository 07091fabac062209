"""Structured Streaming jobs: the continuous gate, live metrics and write batching."""
