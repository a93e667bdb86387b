"""Structured Streaming jobs over the feed messages on the bus."""
