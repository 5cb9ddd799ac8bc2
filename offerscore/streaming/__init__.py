"""Structured Streaming jobs. All of them retain late data and resume exactly where they stopped."""
