"""Structured Streaming jobs: batch-file streams, tier training and live scoring."""
