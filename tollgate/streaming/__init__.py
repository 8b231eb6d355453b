"""Structured Streaming jobs over the feed and the landing folder."""
