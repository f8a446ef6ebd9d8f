"""Structured Streaming jobs over the enrollment record log."""
