"""Structured Streaming jobs. Each consumes a stream of messages and keeps one or more tables up to date."""
