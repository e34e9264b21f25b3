"""Structured Streaming jobs: the order feed and customer posts."""
