"""Decide whether a newly loaded table can replace the existing one."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, format_string, lit, when

from opsight.operators.capacity.catalog import TABLE
from opsight.operators.loads.dumps import (
    extract_definition_lines,
    get_table_definitions,
    extract_schema_name,
    check_dump_completeness,
)
from opsight.operators.logs.lines import FILE_KEY

DUMPED_TABLE_KEY = [*FILE_KEY, "table_name"]


def get_dumped_tables(lines: DataFrame, catalog: DataFrame) -> DataFrame:
    """Return each table defined in a dump, with its `old_rows` count and `loadable` flag.

    A table is not loadable if its dump is truncated or if it exists with an unknown row count.
    """
    tables = (
        get_table_definitions(extract_definition_lines(lines))
        .filter("ends")
        .select(*DUMPED_TABLE_KEY)
        .distinct()
    )
    existing_tables = catalog.select(*TABLE, "table_rows", lit(True).alias("exists"))
    return (
        tables.join(check_dump_completeness(lines), FILE_KEY)
        .withColumn("schema_name", extract_schema_name())
        .join(existing_tables, TABLE, "left")
        .withColumn("old_rows", when(col("exists"), col("table_rows")).otherwise(0))
        .withColumn("loadable", col("complete") & col("old_rows").isNotNull())
    )


def decide_publish_actions(tables: DataFrame, loaded_rows: DataFrame) -> DataFrame:
    """Return a `decision` per `get_dumped_tables` row, saving old rows if the row count dropped."""
    new_row_count = when(col("complete"), coalesce("count", lit(0)))
    decision = (
        when(~col("loadable"), "failed")
        .when(col("exists").isNull(), "created")
        .when(new_row_count < col("old_rows"), "saved_old")
        .otherwise("replaced")
    )
    return tables.join(
        loaded_rows.groupBy(*DUMPED_TABLE_KEY).count(), DUMPED_TABLE_KEY, "left"
    ).select(
        *DUMPED_TABLE_KEY,
        "schema_name",
        new_row_count.alias("new_rows"),
        "old_rows",
        decision.alias("decision"),
    )


def format_load_log_line(table: Column, outcome: Column) -> Column:
    """Format a table load log line with `old_rows`, `new_rows` and a level based on `outcome`."""
    is_error = outcome.isin("failed", "refused")
    log_level = when(is_error, "ERROR").when(outcome == "saved_old", "WARNING")
    row_counts = [
        coalesce(col(name).cast("string"), lit("no"))
        for name in ("old_rows", "new_rows")
    ]
    template = "%s %s: %s (%s rows before, %s rows loaded)"
    return format_string(
        template, log_level.otherwise("INFO"), table, outcome, *row_counts
    )
