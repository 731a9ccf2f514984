"""Structured Streaming jobs. Each runs until caught up or indefinitely, and resumes from a checkpoint."""
