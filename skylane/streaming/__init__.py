"""Incremental jobs over files as they land."""
