"""Spark jobs that load police offense records, assign them to postal zones and analyse them."""

__version__ = "0.1.0"
