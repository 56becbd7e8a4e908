"""Jobs that analyze replication state and topology."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from opsight.operators.monitoring import replication, throttle
from opsight.plans.defaults import AS_OF
from opsight.session import materialize
from opsight.sources.fleet import Fleet
from opsight.sources.layouts import Layout, build_text_layout
from opsight.sources.store import Store


def replication_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each replica's lag into receive lag and apply lag."""
    return replication.compute_lag_by_thread(Fleet(spark, data_dir)["monitor_samples"])


def heartbeat_staleness(
    spark: SparkSession,
    data_dir: str,
    *,
    now: datetime = AS_OF,
    max_secs: int = replication.STALE_AFTER_SECS,
) -> DataFrame:
    """Flag replicas whose replicated heartbeat is stale or missing."""
    fleet = Fleet(spark, data_dir)
    instances_df = fleet["instances"]
    samples_df = fleet["monitor_samples"]
    return replication.check_heartbeat_staleness(
        instances_df, samples_df, now, max_secs
    )


def replication_chain_roots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the root of each instance's replication chain to assess failover impact."""
    return replication.find_chain_roots(Fleet(spark, data_dir)["instances"])


def replica_repoint(
    spark: SparkSession, data_dir: str, *, out: str | None = None, port: int = 3306
) -> DataFrame:
    """Find each replica's position on the other nodes in its cluster and write repoint commands."""
    fleet = Fleet(spark, data_dir)
    instances_df = fleet["instances"]
    positions_df = materialize(
        replication.find_repoint_positions(
            instances_df, fleet["monitor_samples"], fleet["binlog_lines"]
        )
    )
    commands_df = replication.repoint_commands(positions_df, instances_df, port)
    layout = Layout(order=["instance_id", "candidate_id"], format="csv")
    Store(spark, out).save("repoint_commands", commands_df, layout)
    return positions_df


def slow_apply_capture(
    spark: SparkSession,
    data_dir: str,
    *,
    out: str | None = None,
    min_ms: int = replication.MIN_STALL_MS,
) -> DataFrame:
    """Find transactions that stalled a replica and save their binlog text to `captures`."""
    fleet = Fleet(spark, data_dir)
    stalls_df = replication.find_apply_stalls(fleet["monitor_samples"], min_ms)
    captures_df = replication.with_transaction_text(
        stalls_df, fleet["instances"], fleet["binlog_lines"]
    )
    return Store(spark, out).publish("captures", captures_df)


def binlog_compression_plan(
    spark: SparkSession,
    data_dir: str,
    *,
    out: str | None = None,
    now: datetime = AS_OF,
    min_age_minutes: int = replication.COMPRESS_AFTER_MINUTES,
) -> DataFrame:
    """Write a per-instance `work_list` of old binlogs that no replica still needs to fetch."""
    fleet = Fleet(spark, data_dir)
    input_dfs = fleet["file_listings"], fleet["instances"], fleet["monitor_samples"]
    plan_df = materialize(
        replication.find_compressible_logs(*input_dfs, now, min_age_minutes)
    )
    layout = build_text_layout(by=["instance_id"], order=["log_number", "file_name"])
    Store(spark, out).save(
        "work_list", plan_df.withColumn("line", col("file_name")), layout
    )
    return plan_df


def schema_change_throttle(
    spark: SparkSession, data_dir: str, *, max_latency: int = throttle.MAX_LATENCY_SECS
) -> DataFrame:
    """Decide at each poll whether an online schema change must pause due to replication lag."""
    latencies_df = throttle.compute_max_latencies(
        Fleet(spark, data_dir)["monitor_samples"]
    )
    return throttle.compute_decisions(latencies_df, max_latency)
