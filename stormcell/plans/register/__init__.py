"""Queries on the station register."""
