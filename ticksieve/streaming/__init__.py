"""Incremental jobs. Each checkpoints its progress in its namespace and resumes from there."""
