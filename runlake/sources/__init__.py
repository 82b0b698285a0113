"""Readers: run folders and JSON artifacts, time-series lines, logs and input tables."""
