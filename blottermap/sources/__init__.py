"""Readers for stored tables and parsers for downloaded files."""
