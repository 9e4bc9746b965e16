"""Readers for external sources: input tables, JSON search pages and landing CSV files."""
