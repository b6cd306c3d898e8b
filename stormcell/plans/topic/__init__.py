"""Queries that populate and audit the alarm topic."""
