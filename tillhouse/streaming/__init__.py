"""Structured Streaming jobs that keep lake tables current as raw files land."""
