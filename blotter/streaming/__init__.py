"""Structured Streaming jobs over a landing folder of delivered CSV files."""
