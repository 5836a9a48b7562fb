"""Structured Streaming jobs over the reading message log."""
