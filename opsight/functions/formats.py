"""Human-readable formatting of sizes, counts and durations for reports."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import format_string, length, substring, when

from opsight.functions.numbers import truncated_ratio, floor_div, rounded_ratio
from opsight.functions.text import ColumnOrName, column, concat
from opsight.functions.times import DAY, HOUR

KIB = 1_024
MIB = 1_048_576
GIB = 1_073_741_824

# Bytes per "M" in backup listings. This is not a mebibyte, but existing listings use it.
LISTING_MEGABYTE = 1_024_768


def size_text(size_bytes: ColumnOrName) -> Column:
    """Format a backup size with two decimal places and a K, M or G suffix."""
    size = column(size_bytes)
    fits_kb = size < LISTING_MEGABYTE
    fits_mb = size <= GIB
    divisor = when(fits_kb, KIB).when(fits_mb, LISTING_MEGABYTE).otherwise(GIB)
    unit = when(fits_kb, "K").when(fits_mb, "M").otherwise("G")
    return concat(rounded_ratio(size, divisor, 2).cast("string"), unit)


def count_text(count: ColumnOrName) -> Column:
    """Format a count, abbreviating millions (e.g. `1.05M`). Return null for zero."""
    count = column(count)
    millions = concat(truncated_ratio(count, 1_000_000, 2).cast("string"), "M")
    return when(count >= 1_000_000, millions).when(count != 0, count.cast("string"))


def clock_text(seconds: ColumnOrName) -> Column:
    """Format seconds as `H:MM:SS`, without wrapping at 24 hours."""
    seconds = column(seconds)
    parts = floor_div(seconds, HOUR), floor_div(seconds, 60) % 60, seconds % 60
    return when(seconds.isNotNull(), format_string("%d:%02d:%02d", *parts))


def duration_text(seconds: ColumnOrName) -> Column:
    """Format seconds as `days+HH:MM:SS`."""
    seconds = column(seconds)
    parts = floor_div(seconds, HOUR) % 24, floor_div(seconds, 60) % 60, seconds % 60
    formatted = format_string("%d+%02d:%02d:%02d", floor_div(seconds, DAY), *parts)
    return when(seconds.isNotNull(), formatted)


def eta_text(minutes: ColumnOrName) -> Column:
    """Format remaining minutes as `0d01h05m`, or `estimating` if null."""
    minutes = column(minutes)
    parts = floor_div(minutes, 24 * 60), floor_div(minutes, 60) % 24, minutes % 60
    formatted = format_string("%dd%02dh%02dm", *parts)
    return when(minutes.isNotNull(), formatted).otherwise("estimating")


def abbreviate(text: ColumnOrName, width: int) -> Column:
    """Shorten a string longer than `width` to a prefix, `..` and its last character."""
    abbreviated = concat(substring(text, 1, width - 3), "..", substring(text, -1, 1))
    return when(length(text) > width, abbreviated).otherwise(column(text))
