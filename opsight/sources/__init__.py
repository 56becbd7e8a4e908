"""Readers for fleet tables and raw files, and the store that jobs write to."""
