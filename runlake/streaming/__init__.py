"""Structured Streaming jobs over run files and log lines."""
