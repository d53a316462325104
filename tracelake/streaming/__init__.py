"""Structured Streaming jobs that keep the store's tables up to date."""
