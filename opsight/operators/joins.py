"""Skew-resistant joins for data in which one key holds a large share of the rows."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from math import isqrt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, lit, pmod, sequence, when

from opsight.operators.ordered import WindowMeasure, running_max, running_min, scan
from opsight.session import get_shuffle_partitions

_MIN_SALT_BUCKETS = 8
_FORCE_SKEW_JOIN_SETTING = "spark.sql.adaptive.forceOptimizeSkewedJoin"


def salted_join(
    df: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    *,
    spread: str,
    how: str = "left",
) -> DataFrame:
    """Join a DataFrame with many rows per key to a lookup with few rows per key.

    Rows are salted by hashing the `spread` column. Using the square root of the shuffle partition
    count as the bucket count balances hot key distribution against lookup replication. Adaptive
    query execution is configured to split any partitions that are still skewed.

    Neither side is broadcast. Spark would estimate the lookup's size from its compressed files and
    ignore the replication, so a few megabytes of catalog would expand to gigabytes per process.
    """
    spark = df.sparkSession
    if spark.conf.get(_FORCE_SKEW_JOIN_SETTING, None) is None:
        spark.conf.set(_FORCE_SKEW_JOIN_SETTING, "true")
    num_buckets = max(_MIN_SALT_BUCKETS, isqrt(get_shuffle_partitions(spark)))
    salted = df.withColumn("_salt", pmod(F.hash(spread), lit(num_buckets)))
    replicated_lookup = lookup.withColumn(
        "_salt", explode(sequence(lit(0), lit(num_buckets - 1)))
    )
    return salted.join(replicated_lookup.hint("merge"), [*on, "_salt"], how).drop(
        "_salt"
    )


def union_by_name(*dfs: DataFrame) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def as_of_join_max(
    left: DataFrame, right: DataFrame, by: Sequence[str], order_col: str, value_col: str
) -> DataFrame:
    """As-of join each left row to the max `value_col` of right rows at or below its `order_col`."""
    return _as_of_join(
        left, right, by, order_col, value_col, running_max(value_col), marks_first=True
    )


def as_of_join_min(
    left: DataFrame,
    right: DataFrame,
    by: Sequence[str],
    order_col: str,
    value_col: str,
    *,
    strict: bool,
) -> DataFrame:
    """As-of join each left row to the min `value_col` of right rows above its `order_col`.

    Exact matches on `order_col` are included unless `strict` is set.
    """
    min_measure = running_min(value_col, backward=True)
    return _as_of_join(
        left, right, by, order_col, value_col, min_measure, marks_first=strict
    )


def _as_of_join(
    left: DataFrame,
    right: DataFrame,
    by: Sequence[str],
    order_col: str,
    value_col: str,
    measure: WindowMeasure,
    marks_first: bool,
) -> DataFrame:
    """Union and scan both sides to avoid a many-to-many join; `marks_first` sorts right rows first on ties."""
    combined = union_by_name(
        left.withColumn("_tie", lit(marks_first)),
        right.select(
            *by, order_col, value_col, lit(not marks_first).alias("_tie")
        ).dropna(),
    )
    # The remaining columns break ties between rows from the same side with equal `order_col`.
    tiebreaker_cols = [
        name for name in combined.columns if name not in (*by, order_col, "_tie")
    ]
    matched = scan(
        combined, by, [order_col, "_tie", *tiebreaker_cols], **{value_col: measure}
    )
    matched_value = when(col(order_col).isNotNull(), col(value_col)).alias(value_col)
    return matched.filter(col("_tie") == marks_first).select(
        *left.columns, matched_value
    )
