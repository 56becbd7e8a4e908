"""Table growth, key ranges and index statistics."""
