"""Ingest, store and analyse one-minute market bars with Apache Spark."""

__version__ = "0.1.0"
