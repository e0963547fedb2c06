"""Structured Streaming jobs that clean, score and monitor pairs as they arrive."""
