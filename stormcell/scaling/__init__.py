"""Exact algorithms that stay distributed across the cluster under heavy key skew."""
