"""Data changes with safety checks and rollback support."""
