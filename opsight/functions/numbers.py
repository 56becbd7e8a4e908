"""Exact integer division.

Reports truncate or round to a fixed number of decimal places, and 64-bit counters exceed double
precision, so these helpers use 38-digit decimals. Division by zero returns null.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import call_function, lit, try_divide, try_mod

from opsight.functions.text import ColumnOrName, column

Number = ColumnOrName | int


def wide(value: Number) -> Column:
    """Cast an integer to `decimal(38,0)` so products of 64-bit values do not overflow."""
    return (lit(value) if isinstance(value, int) else column(value)).cast(
        "decimal(38,0)"
    )


def truncated_ratio(dividend: Number, divisor: Number, decimals: int = 0) -> Column:
    """Divide and truncate toward zero to the given number of decimal places."""
    return _scale_to_decimal(
        _quotient(wide(dividend) * 10**decimals, wide(divisor)), decimals
    )


def rounded_ratio(dividend: Number, divisor: Number, decimals: int = 0) -> Column:
    """Divide and round half away from zero to the given number of decimal places."""
    return F.round(truncated_ratio(dividend, divisor, decimals + 1), decimals)


def floor_div(dividend: ColumnOrName, divisor: Column | int) -> Column:
    """Floor-divide by a positive divisor, returning a bigint."""
    dividend = column(dividend)
    divisor = lit(divisor)
    return call_function("div", dividend, divisor) - (dividend % divisor < 0).cast(
        "bigint"
    )


def _quotient(dividend: Column, divisor: Column) -> Column:
    return try_divide(dividend - try_mod(dividend, divisor), divisor).cast(
        "decimal(32,0)"
    )


def _scale_to_decimal(unscaled: Column, decimals: int) -> Column:
    return unscaled * lit(Decimal(1).scaleb(-decimals)) if decimals else unscaled
