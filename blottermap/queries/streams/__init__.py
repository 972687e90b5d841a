"""Queries that run the streaming jobs over the data currently available."""
