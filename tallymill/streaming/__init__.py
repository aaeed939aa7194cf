"""Structured Streaming jobs for antenna messages."""
