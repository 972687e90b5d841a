"""Spatial and statistical analyses."""
