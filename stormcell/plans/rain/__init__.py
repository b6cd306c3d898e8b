"""Queries on the rain gauges."""
