"""Structured Streaming jobs: live capture, the queue listener and tables derived from live data."""
