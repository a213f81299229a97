"""Structured Streaming jobs that incrementally update features, queues and scores."""
