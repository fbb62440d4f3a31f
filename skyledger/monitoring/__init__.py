"""Data quality reports for deliveries, stations and individual readings."""
