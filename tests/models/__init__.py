"""Brute-force, in-memory reference implementations of the jobs, independent of the library code."""

from tests.models import (
    backups,
    binlogs,
    catalog,
    dumps,
    engine_status,
    general_logs,
    grants,
    monitoring,
    partitions,
    scripts,
)

__all__ = [
    "backups",
    "binlogs",
    "catalog",
    "dumps",
    "engine_status",
    "general_logs",
    "grants",
    "monitoring",
    "partitions",
    "scripts",
]
