"""Queries that relate rainfall to outages."""
