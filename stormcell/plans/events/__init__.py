"""Queries on the event table."""
