"""Streaming jobs for closed binlog files. Each file arrives complete and may be redelivered."""

from __future__ import annotations

import time
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, max_by, struct

from opsight.functions.coordinates import file_sort_key
from opsight.operators.backups import replay
from opsight.operators.joins import union_by_name
from opsight.operators.logs import deletes
from opsight.operators.logs.lines import FILE_KEY
from opsight.operators.tables import ApplicationTable
from opsight.plans.copies import merge_rows
from opsight.plans.defaults import AS_OF, BOOKINGS
from opsight.session import materialize, spool
from opsight.sources.fleet import LINES_SCHEMA, Fleet
from opsight.sources.inbox import read_inbox
from opsight.sources.layouts import Layout
from opsight.sources.store import Store, Transaction
from opsight.streaming.batches import run_micro_batches

_FILES_SCHEMA = "instance_id bigint, file_name string"
_DELETIONS_SCHEMA = f"""{_FILES_SCHEMA}, line_no bigint, event_date timestamp, schema_name string,
    table_name string, where_condition string"""
_APPLIED_POSITION_SCHEMA = (
    f"{_FILES_SCHEMA}, position struct<log_number: bigint, pos: bigint>"
)


def stream_delete_tracker(
    spark: SparkSession,
    data_dir: str,
    inbox: str,
    out: str,
    *,
    now: datetime = AS_OF,
    every: str | None = None,
) -> DataFrame:
    """Append deletes on tracked tables to `deletions` as closed log files arrive.

    If the listings do not yet confirm that a file is closed, its relevant lines are buffered in
    `waiting` until a later batch can confirm it. While polling, the clock advances from `now`.
    """
    fleet = Fleet(spark, data_dir)
    store = Store(spark, out)
    start_time = time.monotonic()

    def track_deletes(txn: Transaction, batch: DataFrame) -> None:
        elapsed = timedelta(seconds=time.monotonic() - start_time if every else 0)
        closed_logs = deletes.find_closed_logs(fleet["file_listings"], now + elapsed)
        pending = store.read("waiting", LINES_SCHEMA)
        seen_files = union_by_name(
            store.read("tracked_files", _FILES_SCHEMA),
            pending.select(*FILE_KEY).distinct(),
        )
        new_lines = spool(
            deletes.filter_delete_tracking_lines(batch).join(
                seen_files, FILE_KEY, "left_anti"
            )
        )
        ready_lines = materialize(
            union_by_name(pending, new_lines).join(closed_logs, FILE_KEY, "left_semi")
        )
        txn.append(
            "deletions",
            deletes.extract_tracked_deletes(ready_lines, fleet["instances"]),
        )
        txn.append("tracked_files", ready_lines.select(*FILE_KEY).distinct())
        txn.delete("waiting", ready_lines.select(*FILE_KEY).distinct())
        txn.append("waiting", new_lines.join(closed_logs, FILE_KEY, "left_anti"))

    run_micro_batches(
        read_inbox(spark, inbox, "binlog_lines"),
        store,
        "deletions",
        track_deletes,
        every=every,
    )
    return store.read("deletions", _DELETIONS_SCHEMA)


def stream_binlog_apply(
    spark: SparkSession,
    data_dir: str,
    inbox: str,
    out: str,
    *,
    table: ApplicationTable = BOOKINGS,
    every: str | None = None,
) -> DataFrame:
    """Keep a table replica up to date by merging each instance's binlog changes in log order.

    `applied` stores the last applied file and position per instance; files up to and including it
    are skipped as duplicates. Each batch commits complete files atomically, so readers never see a
    partial transaction. The replica is partitioned by instance, and a batch rewrites only the data
    files that contain its keys.
    """
    fleet = Fleet(spark, data_dir)
    store = Store(spark, out)
    snapshots = replay.snapshots(fleet["instances"])
    snapshot_rows = replay.table_rows_on_instances(table, fleet[table.copy], snapshots)
    initial_rows = snapshot_rows.withColumn("changed_at", lit(None).cast("timestamp"))
    store.seed(
        table.table_name, initial_rows, Layout(by=["instance_id"], order=table.key)
    )

    def apply_changes(txn: Transaction, batch: DataFrame) -> None:
        last_applied = store.read("applied", _APPLIED_POSITION_SCHEMA).select(
            "instance_id", file_sort_key().alias("reached")
        )
        files = replay.required_log_files(
            batch, snapshots.join(last_applied, "instance_id", "left")
        )
        new_files = files.filter(
            col("reached").isNull() | (file_sort_key() > col("reached"))
        )
        changes = spool(
            replay.typed_changes(
                table, replay.logged_changes([table], batch, new_files)
            )
        )
        last_position = max_by(
            struct("file_name", "position"), struct(*replay.LOG_ORDER)
        )
        new_positions = changes.groupBy("instance_id").agg(last_position.alias("last"))
        merge_rows(store, txn, table, replay.compact_changes(changes), "changed_at")
        txn.upsert(
            "applied", new_positions.select("instance_id", "last.*"), ["instance_id"]
        )

    run_micro_batches(
        read_inbox(spark, inbox, "binlog_lines"),
        store,
        table.table_name,
        apply_changes,
        every=every,
    )
    return store.read(table.table_name)
