"""Helpers for numbered lines: rows of `instance_id`, `file_name`, `line_no` and `line`."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from opsight.functions.coordinates import log_number
from opsight.functions.text import extract
from opsight.operators.ordered import OrderedGroups

FILE_KEY = ["instance_id", "file_name"]
LINE_KEY = [*FILE_KEY, "line_no"]


def group_in_line_order(lines: DataFrame) -> OrderedGroups:
    """Group lines by file, ordered by line number, for window calculations."""
    return OrderedGroups.of(lines, FILE_KEY, ["line_no"])


def get_listed_logs(listings: DataFrame, listing_date: date) -> DataFrame:
    """Return the numbered files listed directly in each instance's log folder on `listing_date`."""
    return (
        listings.filter(
            (col("listed_on") == listing_date) & col("path").startswith("logs/")
        )
        .withColumn("file_name", extract("path", r"\Alogs/([^/]+)\z"))
        .withColumn("log_number", log_number("file_name"))
        .filter(col("log_number").isNotNull())
        .drop("listed_on", "path")
        .distinct()
    )
