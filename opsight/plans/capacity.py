"""Capacity jobs for table sizes, key ranges and index statistics.

Growth reports read the `history` table that `growth_sample_load` maintains in the same `out`. If it
does not exist, they compute sizes directly from the fleet's file listings.
"""

from __future__ import annotations

from datetime import date
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    collect_set,
    concat_ws,
    count,
    format_string,
    lit,
    min_by,
)

from opsight.operators.capacity import catalog, growth, index_statistics, key_maxima
from opsight.operators.joins import union_by_name
from opsight.operators.tables import ApplicationTable
from opsight.plans.defaults import BOOKINGS, COPIED_TABLES, TODAY
from opsight.session import materialize, spool
from opsight.sources.fleet import Fleet
from opsight.sources.layouts import Layout, build_text_layout
from opsight.sources.listings import list_files
from opsight.sources.store import Store, create_empty_df

_ROW_COUNTS_SCHEMA = (
    "instance_id bigint, schema_name string, table_name string, counted_rows bigint"
)


def folder_listing(
    spark: SparkSession, folder: str, *, out: str | None = None, today: date = TODAY
) -> DataFrame:
    """Upsert today's sizes of the files under `<folder>/<instance id>/` into `file_listings`."""
    store = Store(spark, out)
    listings = materialize(list_files(spark, folder, today))
    with store.transaction() as txn:
        txn.upsert("file_listings", listings, ["listed_on"], Layout(by=["listed_on"]))
    return store.read("file_listings")


def growth_sample_load(
    spark: SparkSession,
    data_dir: str,
    *,
    out: str | None = None,
    day: date | None = None,
    skip_schemas: tuple[str, ...] = growth.SKIPPED_SCHEMAS,
    skip_tables: tuple[str, ...] = growth.SKIPPED_TABLES,
) -> DataFrame:
    """Load table sizes for one day or all days into `history`, overwriting only those days."""
    listings = Fleet(spark, data_dir)["file_listings"]
    store = Store(spark, out)
    if day is not None:
        listings = listings.filter(col("listed_on") == day)
    sizes = materialize(growth.compute_table_sizes(listings, skip_schemas, skip_tables))
    sample_dates = listings.select(col("listed_on").alias("sample_date")).distinct()
    with store.transaction() as txn:
        txn.delete("history", sample_dates)
        txn.append("history", sizes, Layout(by=["sample_date"], order=catalog.TABLE))
    return store.read("history")


def table_growth_report(
    spark: SparkSession,
    data_dir: str,
    *,
    out: str | None = None,
    today: date = TODAY,
    modes: tuple[str, ...] = growth.REPORT_MODES,
    top: int = 20,
) -> DataFrame:
    """Write the fleet's top tables by size, growth and percent growth to `growth_reports`."""
    store = Store(spark, out)
    comparison_dates = growth.get_comparison_dates(today)
    is_report_date = col("sample_date").isin(today, *comparison_dates.values())
    history = materialize(
        _load_size_history(Fleet(spark, data_dir), store).filter(is_report_date)
    )
    report = materialize(growth.rank_top_tables(history, today, modes, top))
    sample_dates = history.agg(collect_set("sample_date")).first()[0]
    missing_periods = [
        period for period, day in comparison_dates.items() if day not in sample_dates
    ]
    layout = build_text_layout(by=["report_mode"], order=["rank_no"])
    store.save(
        "growth_reports", growth.format_report_lines(report, missing_periods), layout
    )
    return report


def schema_growth_report(
    spark: SparkSession, data_dir: str, *, out: str | None = None, today: date = TODAY
) -> DataFrame:
    """Rank schemas by fleet-wide growth over the last month and write them to `schema_growth`."""
    store = Store(spark, out)
    history = _load_size_history(Fleet(spark, data_dir), store)
    return store.publish("schema_growth", growth.schema_growth(history, today))


def table_growth_forecast(
    spark: SparkSession,
    data_dir: str,
    *,
    out: str | None = None,
    today: date = TODAY,
    days_ahead: int = 30,
) -> DataFrame:
    """Forecast each table's size by fitting a trend to its size history."""
    history = _load_size_history(Fleet(spark, data_dir), Store(spark, out))
    return growth.forecast_table_sizes(history, today, days_ahead)


def largest_tables(
    spark: SparkSession,
    data_dir: str,
    *,
    top: int = 10,
    counted: tuple[str, ...] = ("shop.bookings",),
) -> DataFrame:
    """List each instance's largest tables, with exact row counts where the data is available.

    `counted` lists the tables that have fleet copies, in `schema.table` format.
    """
    fleet = Fleet(spark, data_dir)

    def count_rows(qualified_name: str) -> DataFrame:
        schema_name, table_name = qualified_name.split(".", 1)
        counts = (
            fleet[table_name]
            .groupBy("instance_id")
            .agg(count("*").alias("counted_rows"))
        )
        name_cols = {"schema_name": lit(schema_name), "table_name": lit(table_name)}
        return counts.withColumns(name_cols)

    counts = union_by_name(
        create_empty_df(spark, _ROW_COUNTS_SCHEMA), *map(count_rows, counted)
    )
    return catalog.largest_tables(fleet["catalog_tables"], counts, top)


def integer_key_headroom(
    spark: SparkSession,
    data_dir: str,
    *,
    out: str | None = None,
    table: ApplicationTable = BOOKINGS,
) -> DataFrame:
    """Measure the range utilization of each integer key in a table.

    Checked columns are written to the CSV table `headroom`, and unchecked columns to `warnings`.
    """
    fleet = Fleet(spark, data_dir)
    catalog_entries = _entries(fleet, table)
    rows = fleet[table.copy]
    report = materialize(
        catalog.key_headroom(catalog_entries, rows, table.integer_columns)
    )
    warning = format_string(
        "WARNING instance %d: %s leads no index and was not checked",
        "instance_id",
        "column_name",
    )
    unchecked = report.filter(~col("checked")).withColumn("line", warning)
    with Store(spark, out).transaction() as txn:
        txn.replace(
            "headroom", report.filter("checked").drop("checked"), Layout(format="csv")
        )
        txn.replace("warnings", unchecked, build_text_layout())
    return report


def fleet_key_headroom(
    spark: SparkSession,
    data_dir: str,
    *,
    out: str | None = None,
    tables: tuple[ApplicationTable, ...] = COPIED_TABLES,
) -> DataFrame:
    """Measure integer key headroom for all tables from their copies, falling back to dumps.

    Checked columns are written to the CSV table `headroom`. Unchecked columns and tables with no
    available data are written to `warnings`.
    """
    fleet = Fleet(spark, data_dir)
    qualified_name = concat_ws(".", *catalog.TABLE)
    catalog_entries = fleet["catalog_tables"].filter(
        ~col("schema_name").isin(*key_maxima.SYSTEM_SCHEMAS)
    )
    copy_maxima = [
        key_maxima.compute_from_copy(table, fleet[table.copy]) for table in tables
    ]
    by_table = union_by_name(
        key_maxima.compute_from_dumps(fleet.tool_lines("dump")), *copy_maxima
    ).groupBy(*catalog.TABLE)
    maxima = spool(
        by_table.agg(*(min_by(c, "source").alias(c) for c in ("source", "maxima")))
    )
    report = spool(key_maxima.headroom(catalog_entries, maxima))
    no_index_warning = format_string(
        "WARNING %s: %s leads no index", qualified_name, "column_name"
    )
    no_data_warning = format_string(
        "WARNING %s: neither a copy nor a complete dump", qualified_name
    )
    warnings = union_by_name(
        report.filter(~col("checked")).select(no_index_warning.alias("line")),
        catalog_entries.join(maxima, catalog.TABLE, "left_anti").select(
            no_data_warning.alias("line")
        ),
    )
    with Store(spark, out).transaction() as txn:
        layout = Layout(order=[*catalog.TABLE, "column_name"], format="csv")
        txn.replace("headroom", report.filter("checked").drop("checked"), layout)
        txn.replace("warnings", warnings, build_text_layout())
    return report


def auto_increment_bump(
    spark: SparkSession,
    data_dir: str,
    *,
    out: str | None = None,
    schemas: tuple[str, ...] = ("shop", "billing"),
    percent: Decimal = Decimal("0.25"),
) -> DataFrame:
    """Write `bump_scripts`, one per instance, that raise the schemas' auto-increment counters."""
    tables = Fleet(spark, data_dir)["catalog_tables"]
    plan = materialize(catalog.plan_counter_bump(tables, schemas, percent))
    layout = build_text_layout(by=["instance_id"], order=["schema_name", "table_name"])
    Store(spark, out).save(
        "bump_scripts", plan.withColumnRenamed("statement", "line"), layout
    )
    return plan


def auto_increment_headroom(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the range utilization of each auto-increment key using only its counter."""
    return catalog.counter_headroom(Fleet(spark, data_dir)["catalog_tables"])


def index_selectivity(
    spark: SparkSession, data_dir: str, *, table: ApplicationTable = BOOKINGS
) -> DataFrame:
    """Compute the exact selectivity of each index prefix of a table."""
    fleet = Fleet(spark, data_dir)
    rows = fleet.spread(table.copy)
    return index_statistics.measure_selectivity(
        _entries(fleet, table), rows, table.columns
    )


def index_cardinality_estimate(
    spark: SparkSession, data_dir: str, *, table: ApplicationTable = BOOKINGS
) -> DataFrame:
    """Estimate the cardinality of each index prefix and report it alongside the catalog value."""
    fleet = Fleet(spark, data_dir)
    rows = fleet.spread(table.copy)
    return index_statistics.estimate_cardinality(
        _entries(fleet, table), rows, table.columns
    )


def _load_size_history(fleet: Fleet, store: Store) -> DataFrame:
    if "history" in store:
        return store.read("history")
    return growth.compute_table_sizes(fleet["file_listings"])


def _entries(fleet: Fleet, table: ApplicationTable) -> DataFrame:
    return fleet["catalog_tables"].filter(table.is_named())
