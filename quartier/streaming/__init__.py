"""Structured Streaming jobs over arriving listing rows and CSV deliveries."""
