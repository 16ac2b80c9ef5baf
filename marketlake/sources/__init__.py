"""Loaders: landed tables and files to canonical typed tables."""
