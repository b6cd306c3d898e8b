"""Queries that run a stream over the alarm topic to completion and return its output table."""
