"""Structured Streaming jobs that resume from a checkpoint and retain late-arriving data."""
