"""Batch jobs that read sources, apply operators and persist results."""
