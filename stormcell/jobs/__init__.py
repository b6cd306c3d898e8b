"""Batch jobs that read inputs, apply operators, persist the output and report results."""
