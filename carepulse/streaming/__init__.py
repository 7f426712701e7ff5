"""Structured Streaming jobs: landed extract files and correction batches."""
