"""Continuous versions of the load and landing jobs, on Structured Streaming."""
