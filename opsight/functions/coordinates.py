"""Binlog coordinates: positions in a server's sequence of binary log files."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import struct, when

from opsight.functions.text import ColumnOrName, column, extract_number


def log_number(file_name: ColumnOrName) -> Column:
    """Extract the sequence number from a binlog file name, e.g. 812 for `db-bin.000812`."""
    return extract_number(file_name, r"\.([0-9]+)\z")


def coordinate(file_name: ColumnOrName, offset: ColumnOrName) -> Column:
    """Return a struct ordered by log number, then offset, or null if either is missing."""
    number = log_number(file_name)
    offset = column(offset)
    is_valid = number.isNotNull() & offset.isNotNull()
    return when(is_valid, struct(number.alias("log_number"), offset.alias("pos")))


def file_sort_key(file_name: ColumnOrName = "file_name") -> Column:
    """Return a struct that sorts an instance's files in write order, unnumbered files first."""
    return struct(
        log_number(file_name).alias("log_number"), column(file_name).alias("file_name")
    )
