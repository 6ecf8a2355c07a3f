"""Structured Streaming jobs that maintain the label, link, alert and edge tables."""
