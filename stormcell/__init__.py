"""Stormcell: power-outage analytics for mobile networks, on Spark."""
