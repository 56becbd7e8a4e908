"""Jobs that process binary logs and general query logs.

`logs` is a directory of text logs (see `opsight.sources.log_files`) or a DataFrame of numbered
lines.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lower

from opsight.operators.joins import salted_join
from opsight.operators.logs import binlog, deletes, general_log, workload
from opsight.operators.logs.lines import FILE_KEY
from opsight.plans.defaults import AS_OF
from opsight.session import materialize, spool
from opsight.sources.fleet import Fleet
from opsight.sources.layouts import Layout, build_text_layout
from opsight.sources.log_files import load_log_lines
from opsight.sources.store import Store

_WATERMARKS_SCHEMA = "instance_id bigint, watermark timestamp"


def log_file_ingest(
    spark: SparkSession, logs: str, *, out: str | None = None
) -> DataFrame:
    """Ingest a directory of plain and compressed logs into the `lines` table."""
    return Store(spark, out).publish("lines", load_log_lines(spark, logs))


def binlog_event_table(
    spark: SparkSession, data_dir: str, *, out: str | None = None
) -> DataFrame:
    """Parse decoded binlogs into the typed `events` table."""
    events_df = binlog.events(Fleet(spark, data_dir)["binlog_lines"])
    return Store(spark, out).publish("events", events_df)


def binlog_row_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the before image, after image and commit status of each row change."""
    return binlog.parse_row_changes(Fleet(spark, data_dir)["binlog_lines"])


def table_write_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count committed row changes per table and hour, and flag untracked deletes."""
    fleet = Fleet(spark, data_dir)
    return deletes.summarize_write_activity(fleet["binlog_lines"], fleet["instances"])


def long_transaction_scan(
    spark: SparkSession,
    logs: DataFrame | str,
    *,
    out: str | None = None,
    min_secs: int = 1,
) -> DataFrame:
    """Write binlog locations of transactions lasting at least `min_secs` to `long_transactions`."""
    lines_df = load_log_lines(spark, logs, needed=binlog.is_transaction_timing_line())
    report_df = binlog.long_transactions(lines_df, min_secs)
    return Store(spark, out).publish("long_transactions", report_df)


def delete_tracker(
    spark: SparkSession,
    data_dir: str,
    logs: DataFrame | str,
    *,
    out: str | None = None,
    now: datetime = AS_OF,
    settle_minutes: int = deletes.MIN_FILE_AGE_MINUTES,
) -> DataFrame:
    """Append deletes on tracked tables to `deletions` so reporting copies can apply them.

    Each run reads only closed files newer than their instance's watermark. The extracted rows, the
    `quarantine` of unconditional deletes and the updated `watermarks` are committed atomically, so
    rerunning after an interruption neither loses nor duplicates rows.
    """
    fleet = Fleet(spark, data_dir)
    store = Store(spark, out)
    closed_df = deletes.find_closed_logs(fleet["file_listings"], now, settle_minutes)
    watermarks_df = store.read("watermarks", _WATERMARKS_SCHEMA)
    pending_df = salted_join(
        closed_df, watermarks_df, ["instance_id"], spread="file_name"
    ).filter(col("watermark").isNull() | (col("modified_at") > col("watermark")))
    files_df = spool(pending_df.drop("watermark"))
    raw_lines_df = load_log_lines(
        spark, logs, files_df, deletes.is_delete_tracking_line()
    )
    lines_df = materialize(deletes.filter_delete_tracking_lines(raw_lines_df))
    processed_df = files_df.join(
        raw_lines_df.select(*FILE_KEY).distinct(), FILE_KEY, "left_semi"
    )
    new_watermarks_df = spool(
        processed_df.groupBy("instance_id").agg(F.max("modified_at").alias("watermark"))
    )
    with store.transaction() as txn:
        txn.append(
            "deletions", deletes.extract_tracked_deletes(lines_df, fleet["instances"])
        )
        txn.append("quarantine", deletes.find_unconditional_deletes(lines_df))
        txn.upsert("watermarks", new_watermarks_df, ["instance_id"])
    return store.read("deletions")


def general_log_thread_split(
    spark: SparkSession, logs: DataFrame | str, *, out: str | None = None
) -> DataFrame:
    """Split general logs into `threads` so each connection can be read separately and in order.

    Output is partitioned by instance and sorted by thread to enable data skipping on `thread_id`.
    """
    threads_df = materialize(general_log.split_by_thread(load_log_lines(spark, logs)))
    layout = Layout(by=["instance_id"], order=["thread_id", "thread_line_no"])
    return Store(spark, out).publish("threads", threads_df, layout)


def general_log_records(
    spark: SparkSession, data_dir: str, *, out: str | None = None
) -> DataFrame:
    """Parse general logs into the `records` table, with timestamp, user and current schema."""
    records_df = general_log.build_session_records(
        Fleet(spark, data_dir)["general_log_lines"]
    )
    return Store(spark, out).publish("records", records_df)


def statement_digest(
    spark: SparkSession, data_dir: str, *, starting_with: str = ""
) -> DataFrame:
    """Group the fleet's logged statements by fingerprint, with literals masked.

    `starting_with` filters statements by a case-insensitive prefix, such as SELECT.
    """
    records_df = general_log.records(Fleet(spark, data_dir)["general_log_lines"])
    if starting_with:
        records_df = records_df.filter(
            lower("argument").startswith(starting_with.lower())
        )
    return workload.digest(records_df)


def warm_up_workload(
    spark: SparkSession, data_dir: str, *, out: str | None = None
) -> DataFrame:
    """Write each instance's logged read queries to `warm_up_scripts` for replay on its standby."""
    records_df = general_log.build_session_records(
        Fleet(spark, data_dir)["general_log_lines"]
    )
    reads_df = materialize(workload.extract_replayable_reads(records_df))
    layout = build_text_layout(by=["instance_id"], order=["file_name", "line_no"])
    Store(spark, out).save(
        "warm_up_scripts", reads_df.withColumnRenamed("statement", "line"), layout
    )
    return reads_df


def column_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count how many logged statements filter on and assign to each column."""
    fleet = Fleet(spark, data_dir)
    records_df = general_log.build_session_records(fleet["general_log_lines"])
    return workload.count_column_usage(records_df, fleet["catalog_tables"])


def unindexed_filter_report(
    spark: SparkSession, data_dir: str, *, min_rows: int = workload.LARGE_TABLE_ROWS
) -> DataFrame:
    """Find filter columns on large tables that lack a selective index."""
    catalog_df = Fleet(spark, data_dir)["catalog_tables"]
    return workload.find_unindexed_filters(
        column_usage(spark, data_dir), catalog_df, min_rows
    )
