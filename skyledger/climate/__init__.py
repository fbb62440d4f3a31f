"""Climate summaries and models per station, area and network."""
