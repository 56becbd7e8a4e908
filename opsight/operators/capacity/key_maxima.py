"""Maximum key values for all tables whose data is available in a snapshot or a dump.

Each `compute_from_*` operator returns one row per table, with its `source` and `maxima`, a map
from column name to maximum integer value.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    lit,
    map_from_arrays,
    map_from_entries,
    posexplode,
    struct,
    try_element_at,
    when,
)

from opsight.functions.numbers import truncated_ratio, wide
from opsight.functions.text import extract
from opsight.operators.capacity.catalog import TABLE, integer_key_columns
from opsight.operators.loads import dumps
from opsight.operators.loads.publishing import DUMPED_TABLE_KEY
from opsight.operators.logs.lines import FILE_KEY
from opsight.operators.tables import ApplicationTable
from opsight.session import spool

SYSTEM_SCHEMAS = ("mysql", "information_schema")

_KEY_TYPE = "decimal(20,0)"


def compute_from_copy(table: ApplicationTable, rows: DataFrame) -> DataFrame:
    """Compute the maximum of each integer column for every instance with rows in the table."""
    max_values = array(*(F.max(name).cast(_KEY_TYPE) for name in table.integer_columns))
    return rows.groupBy("instance_id").agg(
        lit(table.schema_name).alias("schema_name"),
        lit(table.table_name).alias("table_name"),
        lit("copy").alias("source"),
        map_from_arrays(lit(table.integer_columns), max_values).alias("maxima"),
    )


def compute_from_dumps(lines: DataFrame) -> DataFrame:
    """Compute maxima from complete dumps, taking column order from a table's first definition."""
    lines = lines.filter(col("file_name").endswith(".sql"))
    ddl_lines = spool(dumps.extract_definition_lines(lines))
    complete_ddl = dumps.get_table_definitions(ddl_lines).filter("ends")
    first_ddl = complete_ddl.groupBy(*DUMPED_TABLE_KEY).agg(
        F.min("start_line").alias("start_line")
    )
    columns = dumps.build_schema_catalog(
        ddl_lines.join(first_ddl, dumps.DEFINITION_KEY, "left_semi")
    )
    max_by_ordinal = (
        dumps.parse_insert_rows(lines)
        .select(*DUMPED_TABLE_KEY, posexplode("field_values").alias("offset", "text"))
        .groupBy(*DUMPED_TABLE_KEY, (col("offset") + 1).alias("ordinal"))
        .agg(
            F.max(extract("text", r"\A[-+]?[0-9]{1,20}\z", 0).cast(_KEY_TYPE)).alias(
                "greatest"
            )
        )
    )
    entries = collect_list(struct("column_name", "greatest"))
    maxima = (
        columns.groupBy(*DUMPED_TABLE_KEY, "column_name")
        .agg(F.min("ordinal").alias("ordinal"))
        .join(max_by_ordinal, [*DUMPED_TABLE_KEY, "ordinal"])
        .groupBy(*DUMPED_TABLE_KEY)
        .agg(map_from_entries(entries).alias("maxima"))
    )
    return (
        first_ddl.join(
            dumps.check_dump_completeness(lines).filter("complete"), FILE_KEY
        )
        .join(maxima, DUMPED_TABLE_KEY, "left")
        .withColumns(
            {"schema_name": dumps.extract_schema_name(), "source": lit("dump")}
        )
        .select(*TABLE, "source", "maxima")
    )


def headroom(catalog: DataFrame, table_maxima: DataFrame) -> DataFrame:
    """Compute range usage for these tables' integer keys, checking only leading index columns."""
    observed_max = coalesce(try_element_at("maxima", col("column_name")), lit(0))
    max_value = when(col("leads_index"), observed_max.cast(_KEY_TYPE))
    percent_used = truncated_ratio(wide(max_value) * 100, "type_limit", 2)
    return (
        integer_key_columns(catalog)
        .join(table_maxima, TABLE)
        .select(
            *TABLE,
            "column_name",
            "source",
            "data_type",
            "is_unsigned",
            "is_auto",
            "type_limit",
            col("leads_index").alias("checked"),
            max_value.alias("max_value"),
            percent_used.cast("decimal(24,2)").alias("percent_used"),
        )
    )
