"""Index statistics computed from table data rather than read from the catalog."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    col,
    count,
    count_distinct,
    explode,
    forall,
    getbit,
    hll_sketch_agg,
    hll_sketch_estimate,
    least,
    lit,
    posexplode,
    struct,
    when,
    xxhash64,
)

from opsight.operators.capacity.catalog import indexes, is_usable, selectivity
from opsight.operators.joins import salted_join

# 2**14 buckets give a standard error below one percent.
SKETCH_LOG_SIZE = 14

_PREFIX_KEY = ["instance_id", "index_name", "prefix_length"]


def measure_selectivity(
    entries: DataFrame, rows: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Compute the exact cardinality and selectivity of each index prefix covered by `columns`.

    `entries` holds one table's catalog entries and `rows` holds its data. Null counts as a value.
    """
    percent = selectivity("distinct_values", "row_count")
    return _count_distinct_by_prefix(
        entries, rows, columns, count_distinct("combination")
    ).select(
        *_PREFIX_KEY,
        "row_count",
        "distinct_values",
        percent.cast("int").alias("selectivity"),
        is_usable(col("index_name"), percent).alias("usable"),
    )


def estimate_cardinality(
    entries: DataFrame, rows: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Approximate `measure_selectivity` with HyperLogLog sketches to avoid shuffling values."""
    fields = [col("combination")[name] for name in columns]
    # xxhash64 skips nulls, so also hash a null indicator for each field.
    digest = xxhash64(*fields, *(field.isNull() for field in fields))
    approx_distinct = hll_sketch_estimate(hll_sketch_agg(digest, SKETCH_LOG_SIZE))
    estimate = least("distinct_values", "row_count")
    return _count_distinct_by_prefix(entries, rows, columns, approx_distinct).select(
        *_PREFIX_KEY,
        "row_count",
        estimate.alias("estimated_distinct"),
        "catalog_cardinality",
        is_usable(col("index_name"), selectivity(estimate, "row_count")).alias(
            "usable"
        ),
    )


def _count_distinct_by_prefix(
    entries: DataFrame, rows: DataFrame, columns: Sequence[str], distinct_agg: Column
) -> DataFrame:
    """Count distinct values per prefix in one pass. Equal column bitmasks share one count."""
    prefixes = _get_index_prefixes(entries, columns)
    masks = prefixes.select("instance_id", "mask").distinct()
    combination = struct(
        *(
            when(getbit("mask", lit(bit)) == 1, col(name)).alias(name)
            for bit, name in enumerate(columns)
        )
    )
    counts = (
        salted_join(rows, masks, ["instance_id"], spread=columns[0], how="inner")
        .withColumn("combination", combination)
        .groupBy("instance_id", "mask")
        .agg(count("*").alias("row_count"), distinct_agg.alias("distinct_values"))
    )
    return prefixes.join(counts, ["instance_id", "mask"])


def _get_index_prefixes(entries: DataFrame, columns: Sequence[str]) -> DataFrame:
    prefix = F.slice("index.parts.name", 1, col("offset") + 1)
    bits = [
        array_contains(prefix, name).cast("long") * 2**i
        for i, name in enumerate(columns)
    ]
    return (
        entries.select("instance_id", explode(indexes()).alias("index"))
        .select("*", posexplode("index.parts").alias("offset", "part"))
        .filter(forall(prefix, lambda name: name.isin(*columns)))
        .select(
            "instance_id",
            col("index.name").alias("index_name"),
            (col("offset") + 1).alias("prefix_length"),
            col("part.cardinality").alias("catalog_cardinality"),
            sum(bits).alias("mask"),
        )
    )
