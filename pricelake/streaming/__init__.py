"""Structured Streaming jobs over a growing landing log of market survey documents."""
