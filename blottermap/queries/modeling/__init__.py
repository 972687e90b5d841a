"""Queries for staging tables, enrichment joins, marts and data quality audits."""
