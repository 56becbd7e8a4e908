"""Threshold checks and a per-instance summary of all health checks."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_intersect,
    array_position,
    col,
    collect_set,
    count_if,
    lit,
    size,
    try_subtract,
    when,
)

from opsight.functions.lists import or_empty
from opsight.functions.numbers import truncated_ratio, wide
from opsight.operators.joins import salted_join, union_by_name
from opsight.operators.monitoring.samples import get_latest_values, probe
from opsight.session import materialize

# Check statuses, indexed by the exit code that monitoring systems expect.
STATUSES = ["OK", "WARNING", "CRITICAL", "UNKNOWN"]
CONNECTION_WARNING_PERCENT = 80


def check_connection_usage(
    samples: DataFrame, warning_percent: int = CONNECTION_WARNING_PERCENT
) -> DataFrame:
    """Check each `connections` sample against the server's connection limit."""
    used = col("reading")
    limit = col("ceiling_value")
    is_valid = used.isNotNull() & (limit > 0).eqNullSafe(True)
    warn_at = when(
        is_valid, truncated_ratio(wide(limit) * warning_percent, 100)
    ).try_cast("bigint")
    percent_used = when(is_valid, truncated_ratio(wide(used) * 100, limit)).try_cast(
        "bigint"
    )
    status = (
        when(~is_valid, "UNKNOWN")
        .when(used >= limit, "CRITICAL")
        .when(used >= warn_at, "WARNING")
        .otherwise("OK")
    )
    return (
        probe(samples, "connections")
        .select(
            "instance_id",
            "sampled_at",
            warn_at.alias("warn_at"),
            percent_used.alias("percent_used"),
            status.alias("status"),
        )
        .distinct()
        .withColumn(
            "exit_code", array_position(lit(STATUSES), col("status")).cast("int") - 1
        )
    )


def get_latest_free_disk(samples: DataFrame) -> DataFrame:
    """Return each instance's `free_percent` from its latest successful disk poll."""
    readings = get_latest_values(
        probe(samples, "disk").dropna(subset=["reading"]), "reading"
    )
    free_percent = try_subtract(lit(100), "reading")
    return readings.select("instance_id", free_percent.alias("free_percent"))


def summarize(instances: DataFrame, findings: Mapping[str, DataFrame]) -> DataFrame:
    """List each instance's problems and count the unhealthy instances in its cluster.

    `findings` maps each problem name to a DataFrame with the affected `instance_id` values.
    """
    labeled_findings = [
        df.select("instance_id", lit(name).alias("name"))
        for name, df in findings.items()
    ]
    instance_findings = (
        union_by_name(*labeled_findings)
        .groupBy("instance_id")
        .agg(collect_set("name").alias("found"))
    )
    problems = array_intersect(lit(list(findings)), or_empty("found"))
    report = materialize(
        instances.join(instance_findings, "instance_id", "left").select(
            "instance_id", "cluster_id", problems.alias("problems")
        )
    )
    cluster_counts = report.groupBy("cluster_id").agg(
        count_if(size("problems") > 0).alias("troubled_in_cluster")
    )
    enriched_report = salted_join(
        report, cluster_counts, ["cluster_id"], spread="instance_id"
    )
    return enriched_report.select(*report.columns, "troubled_in_cluster")
