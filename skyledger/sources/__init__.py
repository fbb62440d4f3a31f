"""Readers and writers for ZIP and CSV deliveries, CSV exports and tables."""
