"""Continuous jobs: Structured Streaming queries with checkpoints that resume."""
