"""Listings and lookups for the backup inventory, which has one row per backup run.

*Start order* sorts backups by start time, with uuid as the tiebreaker.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    get,
    lit,
    posexplode,
    row_number,
    struct,
    substring_index,
    when,
)

from opsight.functions.coordinates import log_number
from opsight.functions.formats import abbreviate, duration_text, size_text
from opsight.functions.text import concat, non_empty
from opsight.functions.times import seconds_between
from opsight.operators.joins import salted_join
from opsight.operators.ordered import OrderedGroups, position, running_max

FULL, INCREMENTAL, DUMP, LOGS = 0, 1, 2, 3
LEVEL_NAMES = ["full", "incr", "dump"]

# Tools whose full backups can be restored by copying files back.
PHYSICAL_TOOLS = ("mariabackup", "xtrabackup")

_NO_FILTER = "cat"
_VERSION_WIDTH = 20
_SECRET_COLUMNS = ("cryptkey", "kubernetes_bucket_secret")


def successful_backups(backups: DataFrame, *levels: int) -> DataFrame:
    """Return successful backups, optionally filtered to the given levels."""
    succeeded = backups.filter(col("status") == 0)
    return succeeded.filter(col("level").isin(*levels)) if levels else succeeded


def start_sort_key(*extra_columns: str | Column) -> Column:
    """Build a struct that sorts in start order, with `extra_columns` as trailing fields."""
    return struct("start_time", "uuid", *extra_columns)


def with_activity(backups: DataFrame, instances: DataFrame) -> DataFrame:
    """Add flags for whether a backup's process is alive (`active`) and it is still `running`."""
    active_runtimes = instances.select("instance_id", "active_runtime_id")
    is_active = (col("runtime_id") == col("active_runtime_id")).eqNullSafe(True)
    return (
        salted_join(backups, active_runtimes, ["instance_id"], spread="uuid")
        .withColumns(
            {"active": is_active, "running": is_active & col("status").isNull()}
        )
        .drop("active_runtime_id")
    )


def in_start_order(backups: DataFrame, *leading_columns: str) -> OrderedGroups:
    """Group backups by instance, sorted by any `leading_columns` and then in start order."""
    return OrderedGroups.of(
        backups, ["instance_id"], [*leading_columns, "start_time", "uuid"]
    )


def _number_rows_descending(df: DataFrame, groups: OrderedGroups) -> DataFrame:
    """Add a 1-based row number per instance, in descending order."""
    numbered = groups.scan(df, list_position=position(backward=True))
    return numbered.withColumn("list_position", col("list_position").cast("int"))


def raw_listing(backups: DataFrame) -> DataFrame:
    """List backups, numbered newest first, with secret columns dropped."""
    return _number_rows_descending(
        backups.drop(*_SECRET_COLUMNS), in_start_order(backups)
    )


def readable_listing(backups: DataFrame, instances: DataFrame) -> DataFrame:
    """List backups with human-readable levels, durations, sizes and status."""
    has_ended = col("end_time") >= col("start_time")
    display_columns = {
        "level_name": get(lit(LEVEL_NAMES), "level"),
        "duration_text": when(
            has_ended, duration_text(seconds_between("start_time", "end_time"))
        ),
        "version_text": abbreviate("server_version", _VERSION_WIDTH),
        "size_text": size_text("backup_size"),
        "datadir_text": size_text("datadir_size"),
        "status_text": _status_text(),
        "dump_info": when(col("level") == DUMP, col("dumplist")),
    }
    formatted = with_activity(backups, instances).withColumns(display_columns)
    numbered = _number_rows_descending(formatted, in_start_order(backups))
    return numbered.select("uuid", "instance_id", "list_position", *display_columns)


def point_in_time_listing(backups: DataFrame, instances: DataFrame) -> DataFrame:
    """List each backup's recovery point and log range, numbered from the latest point."""
    coordinate = concat(col("binlog_file"), ":", col("binlog_position"))
    first_log, last_log = (
        substring_index(name, ".", -1) for name in ("binlog_first", "binlog_last")
    )
    display_columns = {
        "is_full": col("level") == FULL,
        "position_text": when(col("level") == LOGS, "").otherwise(coordinate),
        "log_range": concat(first_log, "-", last_log),
        "point_in_time": col("binlog_last_ts"),
        "status_text": _status_text(),
    }
    formatted = with_activity(backups, instances).withColumns(display_columns)
    numbered = _number_rows_descending(
        formatted, in_start_order(backups, "binlog_last_ts")
    )
    return numbered.select("uuid", "instance_id", "list_position", *display_columns)


def _status_text() -> Column:
    running_or_failed = when(col("running"), "running").otherwise("failed")
    return when(col("status") == 0, "succeeded").otherwise(running_or_failed)


def restore_attributes() -> list[Column]:
    """Return the backup metadata columns required for a restore."""
    gtid = coalesce(non_empty("gtid_binlog_pos"), lit("N/A"))
    file_name = non_empty("binlog_file")
    offset = non_empty("binlog_position")
    return [
        col("bulocation"),
        col("datadir_size"),
        col("binlog_last_ts"),
        (non_empty("encryptor") != _NO_FILTER).alias("encrypted"),
        (non_empty("compressor") != _NO_FILTER).alias("compressed"),
        concat("position ", file_name, ":", offset, ", GTID ", gtid).alias(
            "replication_info"
        ),
    ]


def latest_valid(backups: DataFrame) -> DataFrame:
    """Return the latest successful backup per instance, level and tool.

    `restore_default` flags the full backup that a restore starts from.
    """
    group_keys = ["instance_id", "level", "backup_tool"]
    is_restorable = (col("level") == FULL) & col("backup_tool").isin(*PHYSICAL_TOOLS)
    newest_first = Window.partitionBy("instance_id", is_restorable).orderBy(
        start_sort_key().desc()
    )
    return (
        successful_backups(backups)
        .groupBy(*group_keys)
        .agg(F.max(start_sort_key(*restore_attributes())).alias("newest"))
        .select(*group_keys, "newest.*")
        .withColumn(
            "restore_default", is_restorable & (row_number().over(newest_first) == 1)
        )
        .drop("start_time")
    )


def since_last_full(backups: DataFrame) -> DataFrame:
    """List each instance's backups, numbered from the newest to its last finished full backup."""
    columns = ["uuid", "start_time", "level", "backup_size", "status"]
    latest_full_backups = (
        backups.filter((col("level") == FULL) & col("end_time").isNotNull())
        .groupBy("instance_id")
        .agg(F.max(start_sort_key()).alias("last_full"))
    )
    recent_backups = salted_join(
        backups, latest_full_backups, ["instance_id"], spread="uuid"
    ).filter(col("last_full").isNull() | (start_sort_key() >= col("last_full")))
    return _number_rows_descending(recent_backups, in_start_order(backups)).select(
        "instance_id", "list_position", *columns
    )


def freshness(instances: DataFrame, backups: DataFrame, today: date) -> DataFrame:
    """Check backup freshness per instance and level.

    Incremental backups and dumps must be from today, and full backups from today or yesterday.
    """
    last_success = col("last_success")
    label = col("label")
    last_success_dates = (
        successful_backups(backups, FULL, INCREMENTAL, DUMP)
        .groupBy("instance_id", "level")
        .agg(F.max("end_time").cast("date").alias("last_success"))
    )
    age_label = (
        when(last_success.isNull(), "NEVER")
        .when(last_success == today, "TODAY")
        .when(last_success == today - timedelta(days=1), "YESTERDAY")
        .otherwise(last_success.cast("string"))
    )
    is_fresh = (label == "TODAY") | ((label == "YESTERDAY") & (col("level") == FULL))
    backup_kinds = posexplode(lit(LEVEL_NAMES)).alias("level", "backup_kind")
    return (
        instances.select("instance_id", backup_kinds)
        .join(last_success_dates, ["instance_id", "level"], "left")
        .withColumn("label", age_label)
        .withColumn("status", when(is_fresh, "OK").otherwise("ERROR"))
        .drop("level")
    )


def log_gaps(backups: DataFrame) -> DataFrame:
    """Find the ranges of log numbers missing between successful log backups."""
    first_log = col("first")
    max_covered = col("covered")
    log_ranges = (
        successful_backups(backups, LOGS)
        .withColumns(
            {"first": log_number("binlog_first"), "last": log_number("binlog_last")}
        )
        .filter(first_log <= col("last"))
        .groupBy("instance_id", first_log)
        .agg(
            F.max("last").alias("last"),
            F.min(start_sort_key())["uuid"].alias("next_uuid"),
        )
    )
    return (
        OrderedGroups.of(backups, ["instance_id"], ["first"])
        .scan(log_ranges, covered=running_max("last", inclusive=False))
        .filter(first_log - 1 > max_covered)
        .select(
            "instance_id",
            (max_covered + 1).alias("first_missing"),
            (first_log - 1).alias("last_missing"),
            (first_log - 1 - max_covered).alias("missing_files"),
            "next_uuid",
        )
    )


def apply_updates(
    backups: DataFrame, updates: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Apply updates by uuid and return only changed rows. A null update keeps the stored value."""
    new_values = updates.select("uuid", struct(*columns).alias("update"))
    merged = {name: coalesce(col("update")[name], name) for name in columns}
    return (
        backups.join(new_values, "uuid")
        .filter(
            struct(*(merged[name].alias(name) for name in columns)) != struct(*columns)
        )
        .withColumns(merged)
        .select(*backups.columns)
    )
