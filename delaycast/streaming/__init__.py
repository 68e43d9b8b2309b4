"""Structured Streaming jobs over text feeds, page views, logs and flights."""
