"""Helpers that build, store and compare small tables."""
