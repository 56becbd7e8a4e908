"""Replication lag, apply stalls and candidate sources for repointing replicas."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, min_by, struct, try_subtract, when

from opsight.functions.coordinates import coordinate, log_number
from opsight.functions.literals import quote
from opsight.functions.numbers import truncated_ratio, floor_div
from opsight.functions.text import concat, non_empty
from opsight.functions.times import timestamp_literal, micros_between, seconds_between
from opsight.operators.chains import count_descendants, find_cycle_nodes, trace_to_roots
from opsight.operators.joins import salted_join
from opsight.operators.logs.binlog import extract_transaction_texts
from opsight.operators.logs.lines import FILE_KEY, get_listed_logs
from opsight.operators.logs.positions import extract_commit_ids, locate_xids
from opsight.operators.monitoring.samples import (
    SAMPLE_KEY,
    SERIES_KEY,
    group_in_time_order,
    get_latest_values,
    probe,
)
from opsight.operators.ordered import lag, lead, position
from opsight.session import run_concurrently, materialize, spool

STALE_AFTER_SECS = 480
MIN_STALL_MS = 25
COMPRESS_AFTER_MINUTES = 60


def compute_lag_by_thread(samples: DataFrame) -> DataFrame:
    """Compute receive lag (`io_`) and apply lag (`sql_`) for each replica sample.

    Byte lag is null when it spans log files, because the file sizes are unknown.
    """

    def build_lag_columns(thread: str, upstream_log: str) -> list[Column]:
        files_behind = log_number(f"{upstream_log}.file") - log_number(
            f"{thread}_log.file"
        )
        bytes_behind = try_subtract(f"{upstream_log}.pos", f"{thread}_log.pos")
        return [
            files_behind.alias(f"{thread}_files_behind"),
            when(files_behind <= 0, bytes_behind).alias(f"{thread}_bytes_behind"),
        ]

    lag_columns = [
        *build_lag_columns("io", "source_log"),
        *build_lag_columns("sql", "io_log"),
    ]
    return (
        probe(samples, "replica")
        .select("instance_id", "sampled_at", *lag_columns)
        .distinct()
    )


def check_heartbeat_staleness(
    instances: DataFrame,
    samples: DataFrame,
    now: datetime,
    max_secs: int = STALE_AFTER_SECS,
) -> DataFrame:
    """Check the age of each replica's latest heartbeat. Replicas with no heartbeat are stale."""
    heartbeats = (
        probe(samples, "replica")
        .groupBy("instance_id")
        .agg(F.max("heartbeat_at").alias("last_heartbeat"))
    )
    return (
        _filter_replicas(instances)
        .select("instance_id")
        .join(heartbeats, "instance_id", "left")
        .withColumn(
            "delay_secs", seconds_between("last_heartbeat", timestamp_literal(now))
        )
        .withColumn("stale", coalesce(col("delay_secs") >= max_secs, lit(True)))
    )


def find_chain_roots(instances: DataFrame) -> DataFrame:
    """Find each instance's replication root, depth and number of downstream instances.

    Every member of a replication cycle is treated as a root.
    """
    valid_parents = instances.select(col("instance_id").alias("parent"))
    edges = materialize(
        instances.select(col("instance_id").alias("node"), "source_id")
        .join(valid_parents, col("source_id") == col("parent"), "left")
        .drop("source_id")
    )
    in_cycle = col("ring").isNotNull()
    forest = materialize(
        edges.join(
            find_cycle_nodes(edges).withColumn("ring", lit(True)), "node", "left"
        ).select(
            "node",
            when(~in_cycle, col("parent")).alias("parent"),
            in_cycle.alias("in_ring"),
        )
    )
    traversals = [trace_to_roots, count_descendants]
    paths, descendant_counts = run_concurrently(
        instances.sparkSession, lambda traverse: traverse(forest), traversals
    )
    return (
        forest.join(paths, "node")
        .join(descendant_counts, "node")
        .select(
            col("node").alias("instance_id"),
            col("root").alias("root_id"),
            col("depth").cast("int"),
            "in_ring",
            col("descendants").alias("downstream"),
        )
    )


def find_repoint_positions(
    instances: DataFrame, samples: DataFrame, lines: DataFrame
) -> DataFrame:
    """Find each replica's resume position on every other node in its cluster that has binlogs.

    Positions are matched by commit ID, which is the same on all nodes even though offsets differ.
    """
    commits = materialize(extract_commit_ids(lines))
    applied_commits = commits.groupBy(
        col("instance_id").alias("source_id"),
        col("file_name").alias("file"),
        col("end_log_pos").alias("pos"),
    ).agg(min_by("xid", "line_no").alias("xid"))
    replicas = (
        _filter_replicas(instances)
        .join(get_latest_values(probe(samples, "replica"), "sql_log"), "instance_id")
        .select(
            col("instance_id").alias("replica_id"),
            "cluster_id",
            "source_id",
            "sql_log.*",
        )
        .join(applied_commits, ["source_id", "file", "pos"], "left")
    )
    candidates = instances.join(lines.select("instance_id").distinct(), "instance_id")
    candidates = candidates.select("instance_id", "cluster_id")
    xid_lookups = materialize(
        salted_join(
            replicas, candidates, ["cluster_id"], spread="replica_id", how="inner"
        )
        .filter(~col("instance_id").isin(col("replica_id"), col("source_id")))
        .select("replica_id", "instance_id", "xid")
    )
    outcome = (
        when(col("xid").isNull(), "no_xid")
        .when(col("file_name").isNull(), "not_found")
        .otherwise("found")
    )
    return locate_xids(xid_lookups, commits).select(
        col("replica_id").alias("instance_id"),
        col("instance_id").alias("candidate_id"),
        "xid",
        col("file_name").alias("new_file"),
        col("end_log_pos").alias("new_pos"),
        outcome.alias("outcome"),
    )


def repoint_commands(
    positions: DataFrame, instances: DataFrame, port: int
) -> DataFrame:
    """Build a CHANGE MASTER TO `command` for each resolved repoint position."""
    hosts = instances.select(col("instance_id").alias("candidate_id"), "host_name")
    command = concat(
        "CHANGE MASTER TO MASTER_HOST=",
        quote("host_name"),
        f", MASTER_PORT={port}, MASTER_LOG_FILE=",
        quote("new_file"),
        ", MASTER_LOG_POS=",
        col("new_pos").cast("string"),
        ";",
    )
    resolved_positions = positions.dropna(subset=["new_pos"]).join(
        hosts, "candidate_id"
    )
    return resolved_positions.select(
        "instance_id", "candidate_id", command.alias("command")
    )


def find_apply_stalls(samples: DataFrame, min_ms: int = MIN_STALL_MS) -> DataFrame:
    """Find log positions where a replica stalled for multiple polls and at least `min_ms`.

    Thresholds below the 25 ms polling resolution are clamped to 25 ms.
    """
    polls = (
        probe(samples, "apply")
        .filter(col("sql_running"))
        .filter(col("sql_log.file").isNotNull() & col("sql_log.pos").isNotNull())
        .select(*SAMPLE_KEY, "sql_log")
    )
    series = group_in_time_order(polls)
    transitions = series.scan(polls, previous=lag("sql_log"), poll_no=position())
    transitions = transitions.filter(~col("sql_log").eqNullSafe(col("previous"))).drop(
        "previous"
    )
    return (
        series.scan(transitions, departure=lead(struct("sampled_at", "poll_no")))
        .select(
            *SERIES_KEY,
            col("sampled_at").alias("started_at"),
            col("sql_log.file").alias("file_name"),
            "sql_log.pos",
            (col("departure.poll_no") - col("poll_no")).alias("samples"),
            floor_div(micros_between("sampled_at", "departure.sampled_at"), 1000).alias(
                "duration_ms"
            ),
        )
        .filter(
            (col("samples") >= 2) & (col("duration_ms") >= max(min_ms, MIN_STALL_MS))
        )
        .withColumn(
            "avg_ms", truncated_ratio("duration_ms", "samples", 1).cast("decimal(20,1)")
        )
    )


def with_transaction_text(
    stalls: DataFrame, instances: DataFrame, lines: DataFrame
) -> DataFrame:
    """Add the text of the transaction being applied during each stall, from the source's binlog."""
    sources = instances.select("instance_id", "source_id")
    with_source = spool(
        salted_join(stalls, sources, ["instance_id"], spread="started_at")
    )
    start_positions = with_source.select(
        col("source_id").alias("instance_id"), "file_name", "pos"
    )
    texts = extract_transaction_texts(lines, start_positions).withColumnRenamed(
        "instance_id", "source_id"
    )
    with_text = with_source.join(texts, ["source_id", "file_name", "pos"], "left")
    return with_text.select(*stalls.columns, "captured_text")


def find_compressible_logs(
    listings: DataFrame,
    instances: DataFrame,
    samples: DataFrame,
    now: datetime,
    min_age_minutes: int = COMPRESS_AFTER_MINUTES,
) -> DataFrame:
    """Find old, uncompressed binlogs that precede the earliest file any replica still needs."""
    required_file = coalesce(non_empty("uploaded_log_file"), "io_log.file")
    min_required_logs = (
        _filter_replicas(instances)
        .join(
            get_latest_values(probe(samples, "replica"), "io_log"),
            "instance_id",
            "left",
        )
        .groupBy(col("source_id").alias("instance_id"))
        .agg(F.min(log_number(required_file)).alias("needed_number"))
    )
    old_logs = get_listed_logs(listings, now.date()).filter(
        (col("content_type") == "binlog")
        & (
            col("modified_at")
            < timestamp_literal(now - timedelta(minutes=min_age_minutes))
        )
    )
    return (
        salted_join(old_logs, min_required_logs, ["instance_id"], spread="file_name")
        .filter(coalesce(col("log_number") < col("needed_number"), lit(True)))
        .select(*FILE_KEY, "log_number", "size_bytes", "needed_number")
    )


def get_slowest_replica_positions(
    instances: DataFrame, samples: DataFrame
) -> DataFrame:
    """Return the binlog coordinate applied by each source's slowest replica, as `target`."""
    return (
        _filter_replicas(instances)
        .join(get_latest_values(probe(samples, "replica"), "sql_log"), "instance_id")
        .groupBy(col("source_id").alias("instance_id"))
        .agg(F.min(coordinate("sql_log.file", "sql_log.pos")).alias("target"))
        .filter(col("target").isNotNull())
    )


def _filter_replicas(instances: DataFrame) -> DataFrame:
    return instances.filter(col("source_id").isNotNull())
