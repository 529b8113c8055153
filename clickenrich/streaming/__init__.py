"""Structured Streaming jobs over the notification stream."""
