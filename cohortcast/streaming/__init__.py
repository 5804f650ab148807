"""Structured Streaming jobs that update tables and monitors as new data arrives."""
