"""Dry-run checks that detect restore problems without modifying any table snapshot."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    coalesce,
    col,
    expr,
    lit,
    min_by,
    struct,
    when,
)

from opsight.functions.coordinates import coordinate
from opsight.operators.backups.replay import LOG_ORDER, to_row_operations
from opsight.operators.joins import salted_join, union_by_name
from opsight.operators.logs.binlog import with_header_fields
from opsight.operators.logs.lines import LINE_KEY
from opsight.operators.ordered import lag, scan
from opsight.operators.tables import ROW_KEY, ApplicationTable, format_key

CLEAN, REACHABLE = "clean", "reachable"
ABORTING_OUTCOMES = ("missing_row", "duplicate_key")

# Ordered from most to least severe.
_OUTCOMES = [*ABORTING_OUTCOMES, "drifted", CLEAN]


def conflicts(
    table: ApplicationTable, rows: DataFrame, changes: DataFrame
) -> DataFrame:
    """Return the `outcome` of replaying each of the table's `typed_changes` in log order.

    Row images are complete and conflicting changes are still applied, so the current row for a key
    is the result of the previous operation, or the snapshot row if there is no previous operation.
    """
    keyed = changes.withColumn(
        "row_key", format_key(table, coalesce("old_key", "new_key"))
    )
    change_key = [*LINE_KEY, "log_number", "row_key"]
    operations = to_row_operations(keyed).select(
        *change_key, "key", "stores", "before", "row"
    )
    snapshot_rows = rows.select(
        "instance_id", struct(*table.key), struct(*table.columns)
    )
    current_row = when(col("last").isNull(), col("copied")).otherwise(col("last.row"))
    outcome = (
        when(
            col("stores"), when(current_row.isNull(), CLEAN).otherwise("duplicate_key")
        )
        .when(current_row.isNull(), "missing_row")
        .when(current_row != col("before"), "drifted")
        .otherwise(CLEAN)
    )
    classified = (
        scan(operations, ROW_KEY, [*LOG_ORDER, "stores"], last=lag(struct("row")))
        .join(snapshot_rows.toDF(*ROW_KEY, "copied"), ROW_KEY, "left")
        .groupBy(*change_key)
        .agg(min_by(outcome, array_position(lit(_OUTCOMES), outcome)).alias("outcome"))
    )
    invalid = keyed.filter(col("skipped") | col("row_key").isNull())
    invalid = invalid.select(*LINE_KEY, "log_number", lit("bad_image").alias("outcome"))
    return union_by_name(classified, invalid).withColumn("table_name", lit(table.name))


def first_aborts(outcomes: DataFrame) -> DataFrame:
    """Return each instance's first change from `conflicts` that would abort a replay."""
    change = struct("file_name", "line_no", "table_name", "row_key", "outcome")
    aborting = outcomes.filter(col("outcome").isin(*ABORTING_OUTCOMES)).groupBy(
        "instance_id"
    )
    first = aborting.agg(min_by(change, struct(*LOG_ORDER)).alias("first"))
    return first.select("instance_id", "first.*")


def with_recovery_window(
    requests: DataFrame, instances: DataFrame, lines: DataFrame
) -> DataFrame:
    """Add the point-in-time recovery window and the `outcome` for `requested_at`.

    The snapshot time is that of the latest event at or before its coordinate, falling back to the
    first event in its binlog file. The replay stop time is exclusive, so both bounds are one
    second after their events.
    """
    position = coordinate("file_name", "end_log_pos").alias("position")
    headers = with_header_fields(lines.filter(col("line").contains("end_log_pos")))
    headers = headers.select(*LINE_KEY, "event_time", position)
    time = when(col("position").isNotNull(), col("event_time"))
    snapshot_position = coordinate("snapshot_log.file", "snapshot_log.pos").alias(
        "snapshot"
    )
    snapshots = instances.select("instance_id", "snapshot_log.file", snapshot_position)
    in_snapshot_file = col("snapshot").isNotNull() & (col("file_name") == col("file"))
    snapshot_time = coalesce(
        F.max(when(col("position") <= col("snapshot"), time)),
        min_by(time, when(in_snapshot_file & time.isNotNull(), col("line_no"))),
    )
    recovery_windows = (
        salted_join(headers, snapshots, ["instance_id"], spread="line_no", how="inner")
        .groupBy("instance_id")
        .agg(
            _add_one_second(snapshot_time).alias("earliest_point"),
            _add_one_second(F.max(time)).alias("latest_point"),
        )
    )
    outcome = (
        when(col("earliest_point").isNull(), "unknown_copy")
        .when(col("requested_at") < col("earliest_point"), "too_early")
        .when(col("requested_at") > col("latest_point"), "not_available")
        .otherwise(REACHABLE)
    )
    return requests.join(recovery_windows, "instance_id", "left").withColumn(
        "outcome", outcome
    )


def _add_one_second(time: Column) -> Column:
    return time + expr("INTERVAL 1 SECOND")
