"""Ingest, validate and analyse a crypto trade feed with Apache Spark."""

__version__ = "0.3.0"
