"""Readers of the stored tables, raw exports and metadata documents."""
