"""Structured Streaming: score flow CSV files as they arrive in a directory."""
