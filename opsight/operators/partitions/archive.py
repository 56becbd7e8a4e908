"""Archive expired partitions by key and verify the archive before they are dropped.

All operators take `partitioned_rows`: a table's rows with the columns added by `layout.assign`.
`watermarks` holds each instance's `archived_key`, the highest key known to be in its archive.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, timedelta

from dateutil.relativedelta import relativedelta
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, struct, when

from opsight.functions.times import timestamp_literal
from opsight.operators.joins import salted_join
from opsight.operators.partitions.layout import PARTITION

RETENTION_UNITS = ("day", "week", "month", "year")


def compute_retention_start(today: date, retention: int, unit: str) -> date:
    """Return `today` minus the retention period."""
    if unit not in RETENTION_UNITS or retention < 0:
        raise ValueError(
            f"retention is a count of {RETENTION_UNITS}, not {retention} {unit}"
        )
    return today - relativedelta(**{f"{unit}s": retention})


def compute_archive_cutoff(today: date, retention: int, unit: str) -> date:
    """Like `compute_retention_start`, but align weekly retention to the most recent Monday."""
    monday = today - timedelta(days=today.weekday())
    return compute_retention_start(monday if unit == "week" else today, retention, unit)


def plan_archiving(
    partitioned_rows: DataFrame, watermarks: DataFrame, key: str, cutoff: date
) -> DataFrame:
    """Return the `last_key` to archive and the archiving `decision` for each instance.

    `last_key` is the highest key in the latest non-empty partition that ends before the cutoff.
    """
    archived_key = col("archived_key")
    last_key = col("last_key")
    decision = (
        when(last_key.isNull(), "nothing")
        .when(archived_key == last_key, "already_archived")
        .when(archived_key > last_key, "archive_ahead")
        .otherwise("archived")
    )
    return (
        _get_latest_expired_partition(
            partitioned_rows, key, col("upper_bound") < timestamp_literal(cutoff)
        )
        .join(watermarks, "instance_id", "left")
        .select("instance_id", "partition_name", last_key, decision.alias("decision"))
    )


def select_rows_to_archive(
    partitioned_rows: DataFrame,
    plan: DataFrame,
    archive: DataFrame,
    primary_key: Sequence[str],
) -> DataFrame:
    """Return unarchived rows up to each instance's planned `last_key`, across all partitions."""
    key = primary_key[0]
    key_bounds = plan.filter(col("decision") == "archived").select(
        "instance_id", "last_key"
    )
    return (
        salted_join(
            partitioned_rows, key_bounds, ["instance_id"], spread=key, how="inner"
        )
        .filter(col(key) <= col("last_key"))
        .join(archive, ["instance_id", *primary_key], "left_anti")
        .select(*partitioned_rows.columns)
    )


def verify_archive(
    partitioned_rows: DataFrame, watermarks: DataFrame, key: str, cutoff: date
) -> DataFrame:
    """Check whether each instance's archive watermark equals its last expired key."""
    status = (
        when(col("last_key").isNull(), "nothing")
        .when(col("archived_key") == col("last_key"), "ok")
        .otherwise("not_ok")
    )
    return (
        _get_latest_expired_partition(
            partitioned_rows, key, col("upper_bound") <= timestamp_literal(cutoff)
        )
        .join(watermarks, "instance_id", "left")
        .withColumn("verdict", status)
        .withColumn(
            "dropped_rows", when(status == "ok", col("expired_rows")).otherwise(0)
        )
        .withColumn("kept_rows", col("all_rows") - col("dropped_rows"))
        .select(
            "instance_id",
            "partition_name",
            "last_key",
            "verdict",
            "dropped_rows",
            "kept_rows",
        )
    )


def get_verified_partitions(
    partitioned_rows: DataFrame, verification: DataFrame, cutoff: date
) -> DataFrame:
    """Return the expired partitions of instances that passed archive verification."""
    expired_rows = partitioned_rows.filter(
        col("upper_bound") <= timestamp_literal(cutoff)
    )
    verified = verification.filter(col("verdict") == "ok")
    return (
        expired_rows.select(*PARTITION).distinct().join(verified, "instance_id", "semi")
    )


def _get_latest_expired_partition(
    partitioned_rows: DataFrame, key: str, is_expired: Column
) -> DataFrame:
    latest_expired = F.max(
        when(is_expired, struct("upper_bound", "partition_name", key))
    )
    return partitioned_rows.groupBy("instance_id").agg(
        latest_expired["partition_name"].alias("partition_name"),
        latest_expired[key].alias("last_key"),
        count_if(is_expired).alias("expired_rows"),
        count("*").alias("all_rows"),
    )
