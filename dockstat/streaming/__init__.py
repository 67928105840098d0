"""Structured Streaming form of the raw-file job."""
