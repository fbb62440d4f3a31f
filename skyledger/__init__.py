"""Skyledger: ingest, clean, validate and summarise weather station readings on Spark."""

__version__ = "0.1.0"
