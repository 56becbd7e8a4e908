"""Parse binary logs and statement logs into typed tables and analyze them."""
