"""Schema dump processing and table loads with safety checks."""
