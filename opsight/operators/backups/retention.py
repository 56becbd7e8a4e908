"""Backup retention policies: age-based, or tiered by daily, weekly and monthly full backups."""

from __future__ import annotations

from datetime import date, datetime, timedelta

from dateutil.relativedelta import relativedelta
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, date_trunc, dayofweek, lit, when

from opsight.functions.times import timestamp_literal
from opsight.operators.backups.inventory import (
    DUMP,
    FULL,
    INCREMENTAL,
    LOGS,
    in_start_order,
    start_sort_key,
    with_activity,
)
from opsight.operators.joins import salted_join
from opsight.operators.ordered import running_sum

_SUNDAY = 1


def apply_age_retention(
    backups: DataFrame, instances: DataFrame, now: datetime, retention_days: int
) -> DataFrame:
    """Assign each backup an `action`: `expired` by age, `cascaded` from its full backup, or `kept`.

    Incremental backups and backups created by the active process are only purged by cascade.
    """
    is_expired = col("expired")
    is_past_retention = col("start_time") < timestamp_literal(
        now - timedelta(days=retention_days)
    )
    flagged_backups = with_activity(backups, instances).select(
        "uuid",
        "instance_id",
        "start_time",
        "ref_full_backup",
        "backup_size",
        (
            is_past_retention & col("level").isin(FULL, DUMP, LOGS) & ~col("active")
        ).alias("expired"),
    )
    expired_parents = flagged_backups.filter(is_expired).select(
        col("uuid").alias("ref_full_backup"), lit(True).alias("orphaned")
    )
    action = (
        when(is_expired, "expired").when(col("orphaned"), "cascaded").otherwise("kept")
    )
    freed_bytes = coalesce(when(action != "kept", col("backup_size")), lit(0))
    joined = salted_join(
        flagged_backups, expired_parents, ["ref_full_backup"], spread="uuid"
    )
    numbered = in_start_order(backups).scan(
        joined, turn=running_sum(is_expired.cast("int"))
    )
    return numbered.select(
        "uuid",
        "instance_id",
        action.alias("action"),
        when(is_expired, col("turn")).cast("int").alias("purge_order"),
        freed_bytes.alias("freed_bytes"),
    )


def apply_tiered_retention(
    backups: DataFrame, today: date, retention_months: int
) -> DataFrame:
    """Assign each backup a `tier`, inherited from its full backup, and a `purged` flag.

    Full backups from the last week are `daily` and retain their incrementals. Sunday full backups
    from the preceding month are `weekly`, and the first Sunday full backup of each month is
    `monthly` for another `retention_months` months. Weekly and monthly full backups retain their
    log backups but not their incrementals.
    """
    start_time = col("start_time")
    tier = col("tier")
    daily_cutoff = timestamp_literal(today - timedelta(days=6))
    weekly_cutoff = timestamp_literal(today - relativedelta(months=1, days=5))
    monthly_cutoff = timestamp_literal(
        today - relativedelta(months=retention_months + 1, days=6)
    )
    is_sunday = dayofweek(start_time) == _SUNDAY

    full_backups = backups.filter(col("level") == FULL)
    monthly_backups = (
        full_backups.filter(is_sunday & (start_time >= monthly_cutoff))
        .groupBy("instance_id", date_trunc("month", start_time))
        .agg(F.min(start_sort_key())["uuid"].alias("uuid"))
        .select("uuid", lit(True).alias("opens_month"))
    )
    tiers = full_backups.join(monthly_backups, "uuid", "left").select(
        col("uuid").alias("full_uuid"),
        when(start_time >= daily_cutoff, "daily")
        .when(is_sunday & (start_time >= weekly_cutoff), "weekly")
        .when(col("opens_month"), "monthly")
        .otherwise("none")
        .alias("tier"),
    )
    full_uuid = when(col("level") == FULL, col("uuid")).otherwise(
        col("ref_full_backup")
    )
    should_purge = (tier == "none") | (
        (col("level") == INCREMENTAL) & (tier != "daily")
    )
    tiered_backups = salted_join(
        backups.withColumn("full_uuid", full_uuid), tiers, ["full_uuid"], spread="uuid"
    )
    return tiered_backups.select(
        "uuid",
        "instance_id",
        "level",
        tier,
        should_purge.eqNullSafe(True).alias("purged"),
    )


def backup_file_paths(backups: DataFrame) -> DataFrame:
    """Return each backup's data and log file paths, one `path` per row."""
    paths = backups.unpivot(
        ["instance_id", "uuid"], ["bulocation", "logfile"], "kind", "path"
    )
    return paths.filter(col("path") != "")
