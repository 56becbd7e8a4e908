"""Replay row changes from binary logs onto application table snapshots.

Row images are complete, so only the latest change per key matters. Replay therefore takes one
aggregation and one join, with no sequential pass over the log.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    date_trunc,
    inline,
    lit,
    max_by,
    struct,
    when,
)

from opsight.functions.coordinates import coordinate, log_number
from opsight.functions.times import timestamp_literal
from opsight.operators.joins import salted_join, union_by_name
from opsight.operators.logs.binlog import parse_row_changes
from opsight.operators.logs.lines import FILE_KEY, LINE_KEY, group_in_line_order
from opsight.operators.ordered import running_max, scan
from opsight.operators.tables import (
    ROW_KEY,
    ApplicationTable,
    matches_any_table,
    merge_changes,
)
from opsight.session import spool

LOG_ORDER = ["log_number", "file_name", "line_no"]
LAYER = ["layer", "layer_start"]


def snapshots(instances: DataFrame) -> DataFrame:
    """Return each instance's `snapshot` binlog coordinate, dropping instances without one."""
    snapshot = coordinate("snapshot_log.file", "snapshot_log.pos")
    return instances.select("instance_id", snapshot.alias("snapshot")).dropna()


def table_rows_on_instances(
    table: ApplicationTable, table_rows: DataFrame, instances: DataFrame
) -> DataFrame:
    """Filter the table's rows to the given instances."""
    instance_ids = instances.select("instance_id")
    return salted_join(
        table_rows, instance_ids, ["instance_id"], spread=table.key[0], how="semi"
    )


def required_log_files(lines: DataFrame, replay_ranges: DataFrame) -> DataFrame:
    """Return the log files from each instance's `snapshot` through its optional `target`.

    The result includes the columns of `replay_ranges`.
    """
    in_range = log_number("file_name") >= col("snapshot.log_number")
    if "target" in replay_ranges.columns:
        in_range &= log_number("file_name") <= col("target.log_number")
    return (
        lines.select(*FILE_KEY)
        .distinct()
        .join(replay_ranges, "instance_id")
        .filter(in_range)
    )


def logged_changes(
    tables: Sequence[ApplicationTable], lines: DataFrame, files: DataFrame
) -> DataFrame:
    """Return the tables' changes whose commit `position` is within the replay range.

    `files` is the output of `required_log_files`. Other files are not parsed, and row images of
    other tables are not decoded.
    """
    files = spool(files)
    in_range = col("position") > col("snapshot")
    if "target" in files.columns:
        in_range &= col("position") <= col("target")
    required_lines = lines.join(files, FILE_KEY, "left_semi")
    return (
        parse_row_changes(
            required_lines, group_in_line_order(lines), matches_any_table(tables)
        )
        .join(files, FILE_KEY)
        .withColumn("position", coordinate("file_name", "commit_pos"))
        .filter(col("committed") & in_range)
    )


def changes_since(
    table: ApplicationTable, lines: DataFrame, replay_ranges: DataFrame
) -> DataFrame:
    """Return the table's `typed_changes` after each instance's `snapshot`, up to any `target`."""
    return typed_changes(
        table, logged_changes([table], lines, required_log_files(lines, replay_ranges))
    )


def typed_changes(table: ApplicationTable, raw_changes: DataFrame) -> DataFrame:
    """Parse the table's row images from `logged_changes`, marking schema mismatches `skipped`."""

    def has_schema_mismatch(image: str) -> Column:
        return col(f"{image}_values").isNotNull() & col(image).isNull()

    def extract_key(image: str) -> Column:
        key_fields = [col(image)[name].alias(name) for name in table.key]
        return when(col(image).isNotNull(), struct(*key_fields))

    return (
        raw_changes.filter(table.is_named())
        .withColumn("before", table.parse_image("before_values"))
        .withColumn("after", table.parse_image("after_values"))
        .withColumn(
            "skipped", has_schema_mismatch("before") | has_schema_mismatch("after")
        )
        .select(
            *LINE_KEY,
            "position.log_number",
            "position",
            "commit_at",
            extract_key("before").alias("old_key"),
            extract_key("after").alias("new_key"),
            "before",
            "after",
            "skipped",
            when(col("skipped"), struct("before_values", "after_values")).alias(
                "images"
            ),
        )
    )


def skipped_changes(changes: DataFrame) -> DataFrame:
    """Return the changes that could not be applied, with their raw row images."""
    return changes.filter("skipped").select(*LINE_KEY, "commit_at", "images.*")


def positions_reached(replay_ranges: DataFrame, changes: DataFrame) -> DataFrame:
    """Return each instance's last commit `position`, falling back to its snapshot position."""
    positions = union_by_name(
        replay_ranges.withColumnRenamed("snapshot", "position"), changes
    )
    return positions.groupBy("instance_id").agg(F.max("position").alias("position"))


def stop_before(changes: DataFrame, cutoff: datetime) -> DataFrame:
    """Return each instance's changes that precede its first commit at or after `cutoff`.

    Clocks can move backward, so later changes are excluded even if their timestamps are earlier.
    """
    sort_key = struct(*LOG_ORDER)
    changes_from_cutoff = changes.filter(col("commit_at") >= timestamp_literal(cutoff))
    stop_positions = changes_from_cutoff.groupBy("instance_id").agg(
        F.min(sort_key).alias("stop")
    )
    joined = salted_join(changes, stop_positions, ["instance_id"], spread="line_no")
    return joined.filter(col("stop").isNull() | (sort_key < col("stop"))).drop("stop")


def to_row_operations(changes: DataFrame) -> DataFrame:
    """Expand each change into a delete of its old `key` and an upsert of `row` under its new key.

    `stores` is true for upserts and false for deletes.
    """

    def build_operation(key_column: str, row: Column, is_upsert: bool) -> Column:
        return struct(
            col(key_column).alias("key"),
            row.alias("row"),
            lit(is_upsert).alias("stores"),
        )

    operations = array(
        build_operation("old_key", lit(None), False),
        build_operation("new_key", col("after"), True),
    )
    return (
        changes.filter(~col("skipped"))
        .select("*", inline(operations))
        .dropna(subset=["key"])
    )


def compact_changes(changes: DataFrame, *extra_keys: str) -> DataFrame:
    """Return the latest `row` (null if deleted) and its commit time for each changed key.

    Any `extra_keys` are added to the grouping key.
    """
    latest = max_by(struct("row", "commit_at"), struct(*LOG_ORDER, "stores"))
    aggregations = [latest["row"].alias("row"), latest["commit_at"].alias("changed_at")]
    return to_row_operations(changes).groupBy(*ROW_KEY, *extra_keys).agg(*aggregations)


def layered_deltas(changes: DataFrame, today: date) -> DataFrame:
    """Compact changes into hourly deltas for today and daily deltas for earlier days.

    Changes are bucketed by the running maximum commit time, which keeps the layers in log order
    when a clock moves backward.
    """
    timestamped = scan(
        changes, ["instance_id"], LOG_ORDER, time=running_max("commit_at")
    )
    is_hourly = col("time") >= timestamp_literal(today)
    layer_start = when(is_hourly, date_trunc("hour", "time")).otherwise(
        date_trunc("day", "time")
    )
    layer_columns = {
        "layer": when(is_hourly, "hourly").otherwise("daily"),
        "layer_start": layer_start,
    }
    return compact_changes(timestamped.withColumns(layer_columns), *LAYER).drop(
        "changed_at"
    )


def as_full_layer(snapshot_rows: DataFrame) -> DataFrame:
    """Label the full snapshot as the base layer."""
    return snapshot_rows.withColumns(
        {"layer": lit("full"), "layer_start": lit(None).cast("timestamp")}
    )


def merge_deltas(full_layer: DataFrame, deltas: DataFrame) -> DataFrame:
    """Merge the latest delta per key into the full snapshot, recording each row's source layer."""
    latest = max_by(struct("row", *LAYER), "layer_start")
    latest_deltas = (
        deltas.groupBy(*ROW_KEY)
        .agg(latest.alias("newest"))
        .select(*ROW_KEY, "newest.*")
    )
    return merge_changes(full_layer, latest_deltas, *LAYER)
