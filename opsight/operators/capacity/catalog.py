"""Operators on the catalog, which has one row per table with arrays of its columns and indexes."""

from __future__ import annotations

from collections.abc import Sequence
from decimal import ROUND_DOWN, Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_compact,
    array_contains,
    array_position,
    coalesce,
    col,
    concat_ws,
    desc_nulls_last,
    exists,
    explode,
    get,
    greatest,
    lit,
    lower,
    row_number,
    sort_array,
    struct,
    transform,
    try_add,
    when,
)

from opsight.functions.formats import GIB
from opsight.functions.lists import deduplicate_by_name, or_empty
from opsight.functions.numbers import truncated_ratio, rounded_ratio, wide
from opsight.functions.text import ColumnOrName, concat

TABLE = ["instance_id", "schema_name", "table_name"]
PRIMARY = "PRIMARY"

# An index with selectivity below this percentage is no better than a full table scan.
MIN_SELECTIVITY = 5

# The server's integer types and their widths in bits.
INTEGER_BITS = {"tinyint": 8, "smallint": 16, "mediumint": 24, "int": 32, "bigint": 64}


def column_names() -> Column:
    """Return a table's column names in lowercase."""
    return transform(array_compact(or_empty("column_list.name")), lower)


def indexes() -> Column:
    """Return a table's indexes as `name`, `is_unique` and `parts` (`name`, `cardinality`)."""

    def build_parts(index: Column) -> Column:
        def build_part(name: Column, i: Column) -> Column:
            cardinality = get(index["cardinalities"], i)
            return struct(name.alias("name"), cardinality.alias("cardinality"))

        parts = transform(or_empty(index["column_names"]), build_part)
        return F.filter(parts, lambda part: part["name"].isNotNull())

    return transform(
        deduplicate_by_name("index_list"),
        lambda index: struct(
            index["name"].alias("name"),
            index["is_unique"].alias("is_unique"),
            build_parts(index).alias("parts"),
        ),
    )


def selectivity(distinct_values: ColumnOrName, row_count: ColumnOrName) -> Column:
    """Return the distinct count as a rounded percentage of rows, or 0 if statistics are missing."""
    percent = rounded_ratio(wide(distinct_values) * 100, greatest(row_count, lit(0)))
    return coalesce(percent, lit(0))


def is_usable(index_name: Column, index_selectivity: Column) -> Column:
    """Check whether an index is the primary key or is selective enough to be worth using."""
    return (index_name == PRIMARY) | (index_selectivity >= MIN_SELECTIVITY)


def index_access(filter_cols: ColumnOrName) -> Column:
    """Return the table's indexes whose leftmost prefix is covered by `filter_cols` (lowercase).

    Each entry has the `index_name`, the matched `prefix_length`, that prefix's `selectivity` and
    a `usable` flag. Entries are sorted by name.
    """

    def match_prefix(index: Column) -> Column:
        matches = transform(
            index["parts"], lambda p: array_contains(filter_cols, lower(p["name"]))
        )
        length = (array_position(array_append(matches, False), False) - 1).cast("int")
        cardinality = get(index["parts"], length - 1)["cardinality"]
        return struct(
            index["name"].alias("name"),
            length.alias("length"),
            cardinality.alias("cardinality"),
        )

    def evaluate_index(index: Column) -> Column:
        percent = selectivity(index["cardinality"], "table_rows")
        return struct(
            index["name"].alias("index_name"),
            index["length"].alias("prefix_length"),
            percent.try_cast("bigint").alias("selectivity"),
            is_usable(index["name"], percent).alias("usable"),
        )

    candidates = F.filter(
        transform(indexes(), match_prefix), lambda index: index["length"] > 0
    )
    return sort_array(transform(candidates, evaluate_index))


def integer_key_columns(catalog: DataFrame) -> DataFrame:
    """Return one row per indexed integer column, with the maximum value of its type."""
    name = col("column.name")
    is_unsigned = col("is_unsigned")
    type_limit = coalesce(
        *(
            when(
                col("column.data_type") == data_type,
                when(is_unsigned, Decimal(2**bits - 1)).otherwise(
                    Decimal(2 ** (bits - 1) - 1)
                ),
            )
            for data_type, bits in INTEGER_BITS.items()
        )
    )
    keys = transform(indexes(), lambda index: index["parts"]["name"])
    has_unsigned_suffix = col("column.column_type").endswith("unsigned")
    return (
        catalog.withColumn("keys", keys)
        .withColumn("column", explode(deduplicate_by_name("column_list")))
        .filter(col("column.data_type").isin(*INTEGER_BITS))
        .filter(exists("keys", lambda key: array_contains(key, name)))
        .withColumn("is_unsigned", has_unsigned_suffix.eqNullSafe(True))
        .select(
            *TABLE,
            name.alias("column_name"),
            "column.data_type",
            is_unsigned,
            col("column.extra").eqNullSafe("auto_increment").alias("is_auto"),
            type_limit.cast("decimal(20,0)").alias("type_limit"),
            exists("keys", lambda key: get(key, 0).eqNullSafe(name)).alias(
                "leads_index"
            ),
            "auto_increment",
        )
    )


def key_headroom(
    entries: DataFrame, rows: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Compute the percentage of its type's range that each key column has used, per instance.

    `entries` holds one table's catalog entries and `rows` holds its data. The server can find the
    maximum cheaply only for the leading column of an index, so other columns are left unchecked.
    """
    max_values = (
        rows.groupBy("instance_id")
        .agg(*(coalesce(F.max(name), lit(0)).alias(name) for name in columns))
        .unpivot("instance_id", list(columns), "column_name", "max_value")
    )
    max_value = when(col("leads_index"), col("max_value"))
    percent_used = truncated_ratio(wide(max_value) * 100, "type_limit", 2)
    return (
        integer_key_columns(entries)
        .join(max_values, ["instance_id", "column_name"])
        .select(
            "instance_id",
            "column_name",
            "data_type",
            "is_unsigned",
            "is_auto",
            "type_limit",
            col("leads_index").alias("checked"),
            max_value.alias("max_value"),
            percent_used.cast("decimal(24,2)").alias("percent_used"),
        )
    )


def counter_headroom(catalog: DataFrame) -> DataFrame:
    """Compute the percentage of the range used and the IDs remaining for each auto-increment key.

    The counter holds the next value. It also covers deleted rows and tables without a snapshot.
    """
    last_value = greatest(wide("auto_increment") - 1, lit(0))
    percent_used = truncated_ratio(last_value * 100, "type_limit", 2)
    ids_left = greatest(wide("type_limit") - last_value, lit(0))
    return (
        integer_key_columns(catalog.filter(col("auto_increment").isNotNull()))
        .filter("is_auto")
        .select(
            *TABLE,
            "column_name",
            "type_limit",
            last_value.cast("bigint").alias("last_value"),
            percent_used.cast("decimal(24,2)").alias("percent_used"),
            ids_left.cast("decimal(20,0)").alias("ids_left"),
        )
    )


def plan_counter_bump(
    catalog: DataFrame, schemas: Sequence[str], percent: Decimal
) -> DataFrame:
    """Generate statements that bump auto-increment counters so a new source does not reuse IDs.

    The factor is truncated to three decimal places, and every counter increases by at least one.
    """
    factor = (1 + Decimal(str(percent)) / 100).quantize(Decimal("0.001"), ROUND_DOWN)
    new_value = truncated_ratio(wide("current_value") * int(factor * 1000) + 1000, 1000)
    statement = concat(
        "ALTER TABLE ",
        concat_ws(".", "schema_name", "table_name"),
        " AUTO_INCREMENT=",
        col("new_value").cast("string"),
        ";",
    )
    return (
        integer_key_columns(catalog.filter(col("schema_name").isin(*schemas)))
        .filter("is_auto")
        .select(*TABLE, coalesce("auto_increment", lit(0)).alias("current_value"))
        .distinct()
        .withColumn("new_value", new_value.cast("decimal(20,0)"))
        .withColumn("statement", statement)
    )


def largest_tables(
    catalog: DataFrame, row_counts: DataFrame, top_n: int = 10
) -> DataFrame:
    """Return each instance's largest tables by data plus index size, with any `counted_rows`."""
    size_window = Window.partitionBy("instance_id").orderBy(
        desc_nulls_last("total_bytes"), "schema_name", "table_name"
    )
    return (
        catalog.select(
            *TABLE, try_add("data_length", "index_length").alias("total_bytes")
        )
        .withColumn("rank_no", row_number().over(size_window))
        .filter(col("rank_no") <= top_n)
        .join(row_counts, TABLE, "left")
        .select(
            "instance_id",
            "rank_no",
            "schema_name",
            "table_name",
            "total_bytes",
            rounded_ratio("total_bytes", GIB, 2)
            .cast("decimal(14,2)")
            .alias("size_gib"),
            "counted_rows",
        )
    )
