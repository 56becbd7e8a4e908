"""Analyses of engine status dumps, polled counters and disk probes."""
