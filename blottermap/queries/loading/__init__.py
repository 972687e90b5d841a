"""Queries that scan, validate and load downloads."""
