"""Batch jobs that load, correct and report on the tables in a namespace."""
