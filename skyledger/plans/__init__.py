"""Batch jobs that publish exports and keep stored tables up to date."""
