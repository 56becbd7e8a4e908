"""Jobs that analyze polled counters and disk probes and report on fleet health."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from opsight.operators.backups import inventory
from opsight.operators.capacity import catalog
from opsight.operators.monitoring import (
    health,
    io_latency,
    progress,
    replication,
    warm_up,
)
from opsight.operators.monitoring.samples import get_latest_values
from opsight.operators.partitions import layout
from opsight.operators.tables import ApplicationTable
from opsight.plans.defaults import AS_OF, BOOKINGS
from opsight.sources.fleet import Fleet
from opsight.sources.store import Store


def connection_limit_check(
    spark: SparkSession,
    data_dir: str,
    *,
    warning_percent: int = health.CONNECTION_WARNING_PERCENT,
) -> DataFrame:
    """Check each instance's connection usage against its limit."""
    return health.check_connection_usage(
        Fleet(spark, data_dir)["monitor_samples"], warning_percent
    )


def buffer_warm_detection(
    spark: SparkSession,
    data_dir: str,
    *,
    rule: warm_up.WarmUpRule = warm_up.WarmUpRule(),
) -> DataFrame:
    """Detect when slow queries stopped during a server's warm-up, or whether it timed out."""
    return warm_up.evaluate_warm_up(Fleet(spark, data_dir)["monitor_samples"], rule)


def alter_progress_eta(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the progress and remaining time of table rebuilds from rows read per minute."""
    return progress.compute_rebuild_progress(Fleet(spark, data_dir)["monitor_samples"])


def online_copy_eta(
    spark: SparkSession, data_dir: str, *, window: int = progress.SPEED_WINDOW
) -> DataFrame:
    """Estimate the remaining time of online table copies from their moving average throughput."""
    return progress.compute_copy_progress(
        Fleet(spark, data_dir)["monitor_samples"], window
    )


def io_latency_batches(
    spark: SparkSession, data_dir: str, *, batch_size: int = 100
) -> DataFrame:
    """Summarize disk latency per device in batches of `batch_size` requests."""
    return io_latency.summarize_by_batch(
        Fleet(spark, data_dir)["io_probes"], batch_size
    )


def io_latency_periods(
    spark: SparkSession, data_dir: str, *, period: str = "5 minutes"
) -> DataFrame:
    """Summarize disk latency per device in tumbling windows of length `period`."""
    return io_latency.summarize_by_period(Fleet(spark, data_dir)["io_probes"], period)


def io_array_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare disk latency by device, volume group and instance."""
    return io_latency.summarize_by_storage_level(Fleet(spark, data_dir)["io_probes"])


def io_latency_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the fleet's median and tail disk latency by hour and request size."""
    return io_latency.estimate_fleet_percentiles(Fleet(spark, data_dir)["io_probes"])


def fleet_health_report(
    spark: SparkSession,
    data_dir: str,
    *,
    out: str | None = None,
    now: datetime = AS_OF,
    key_range_percent: int = 80,
    table: ApplicationTable = BOOKINGS,
) -> DataFrame:
    """Combine the backup, replication, connection, partition and key range checks into `health`."""
    fleet = Fleet(spark, data_dir)
    instances_df = fleet["instances"]
    backups_df = fleet["backup_history"]
    samples_df = fleet["monitor_samples"]
    catalog_df = fleet["catalog_tables"]
    status = col("status")

    # Only check instances with a full backup, since most replicas are not expected to have any.
    full_backups_df = backups_df.filter(col("level") == inventory.FULL)
    backed_up_df = instances_df.join(
        full_backups_df.select("instance_id").distinct(), "instance_id"
    )
    freshness_df = inventory.freshness(backed_up_df, full_backups_df, now.date())
    connections_df = get_latest_values(
        health.check_connection_usage(samples_df), "status"
    )
    table_metadata_df = catalog_df.filter(table.is_named())
    key_usage_df = catalog.key_headroom(
        table_metadata_df, fleet[table.copy], table.integer_columns
    )
    findings = {
        "backup": freshness_df.filter(
            (col("backup_kind") == "full") & (status == "ERROR")
        ),
        "replication": replication.check_heartbeat_staleness(
            instances_df, samples_df, now
        ).filter("stale"),
        "connections": connections_df.filter(status.isin("WARNING", "CRITICAL")),
        "partitions": layout.coverage(catalog_df, now.date()).filter(
            status == "CRITICAL"
        ),
        "key_range": key_usage_df.filter(col("percent_used") >= key_range_percent),
    }
    return Store(spark, out).publish("health", health.summarize(instances_df, findings))
