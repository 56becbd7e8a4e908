"""Structured Streaming jobs that watch an inbox directory and incrementally update stored tables."""
