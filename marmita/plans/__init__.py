"""Batch jobs for the data lake, composed from operators and sources."""
