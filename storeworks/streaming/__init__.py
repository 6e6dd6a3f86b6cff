"""Structured Streaming jobs over the status log and the request feed."""
