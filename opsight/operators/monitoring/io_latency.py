"""Latency and throughput statistics for disk I/O requests."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    concat_ws,
    count,
    date_trunc,
    lit,
    percentile_approx,
    row_number,
    stddev_pop,
    try_divide,
    try_sum,
    when,
    window,
)

from opsight.functions.numbers import floor_div
from opsight.functions.times import MICROS
from opsight.operators.ordered import position, scan

DEVICE_KEY = ["instance_id", "device"]
REQUEST_KEY = [*DEVICE_KEY, "issued_at"]
NO_VOLUME_GROUP = "(none)"
QUANTILES = {"p50_us": 0.5, "p95_us": 0.95, "p99_us": 0.99}

# The relative rank error of an approximate quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000


def filter_completed_requests(probes: DataFrame, *extra_columns: str) -> DataFrame:
    """Return successful requests, without deduplicating."""
    columns = [*REQUEST_KEY, "elapsed_us", "size_bytes", *extra_columns]
    return probes.filter(col("elapsed_us").isNotNull()).select(*columns)


def build_latency_aggregates() -> list[Column]:
    """Build aggregates for request count, throughput per second of I/O wait and latency statistics.

    The total latency is null on bigint overflow, which only corrupt probe data can cause.
    """
    total_us = try_sum("elapsed_us")
    total_bytes = F.sum(col("size_bytes").cast("decimal(20,0)")).cast("double")
    return [
        count("*").alias("requests"),
        total_us.alias("total_us"),
        try_divide(count("*") * float(MICROS), total_us).alias("iops"),
        try_divide(total_bytes * MICROS, total_us).alias("bytes_per_sec"),
        F.min("elapsed_us").alias("min_us"),
        (total_us / count("*")).alias("avg_us"),
        F.max("elapsed_us").alias("max_us"),
        stddev_pop("elapsed_us").alias("stddev_us"),
    ]


def summarize_by_batch(probes: DataFrame, batch_size: int = 100) -> DataFrame:
    """Aggregate each device's requests in batches of `batch_size`; the last may be smaller."""
    if batch_size < 1:
        raise ValueError(f"a batch needs at least one request, not {batch_size}")
    numbered_requests = scan(
        filter_completed_requests(probes), DEVICE_KEY, ["issued_at"], no=position()
    )
    batch_no = floor_div(col("no") - 1, batch_size) + 1
    return numbered_requests.groupBy(*DEVICE_KEY, batch_no.alias("batch_no")).agg(
        F.min("issued_at").alias("started_at"), *build_latency_aggregates()
    )


def summarize_by_period(probes: DataFrame, period: str = "1 minute") -> DataFrame:
    """Aggregate requests by device and tumbling window. Supports streaming."""
    return (
        filter_completed_requests(probes)
        .distinct()
        .groupBy(*DEVICE_KEY, window("issued_at", period))
        .agg(*build_latency_aggregates())
        .withColumn("window", col("window.start"))
        .withColumnRenamed("window", "window_start")
    )


def summarize_by_storage_level(probes: DataFrame) -> DataFrame:
    """Roll up statistics by device, volume group and instance, each from individual requests."""
    grouping_sets = [
        ["instance_id", "volume_group", "device"][:depth] for depth in (1, 2, 3)
    ]
    summary = (
        filter_completed_requests(probes, "volume_group")
        .distinct()
        .fillna({"volume_group": NO_VOLUME_GROUP})
        .groupingSets(grouping_sets, *grouping_sets[-1])
        .agg(*build_latency_aggregates())
    )
    is_device = col("device").isNotNull()
    is_group = col("volume_group").isNotNull()
    group_window = Window.partitionBy(*grouping_sets[1]).orderBy(
        asc_nulls_last("device")
    )
    unbounded_window = group_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    stripe = concat_ws(
        "/", row_number().over(group_window), count("device").over(unbounded_window)
    )
    return summary.select(
        "instance_id",
        when(is_device, "device")
        .when(is_group, "group")
        .otherwise("instance")
        .alias("scope"),
        coalesce("volume_group", lit("*")).alias("volume_group"),
        coalesce("device", lit("*")).alias("device"),
        when(is_device, stripe).alias("stripe"),
        *summary.columns[3:],
    )


def estimate_fleet_percentiles(probes: DataFrame) -> DataFrame:
    """Estimate median and tail latency across all devices, by hour and request size."""
    percentiles = percentile_approx(
        "elapsed_us", list(QUANTILES.values()), QUANTILE_ACCURACY
    )
    return (
        filter_completed_requests(probes)
        .distinct()
        .groupBy(date_trunc("hour", "issued_at").alias("hour_start"), "size_bytes")
        .agg(
            count("*").alias("requests"),
            F.max("elapsed_us").alias("max_us"),
            *(percentiles[i].alias(name) for i, name in enumerate(QUANTILES)),
        )
    )
