"""Detect buffer pool warm-up from a server's slow query counter."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    lag,
    least,
    lit,
    max_by,
    min_by,
    row_number,
    struct,
    when,
)

from opsight.functions.numbers import wide
from opsight.functions.times import MICROS, micros_between
from opsight.operators.joins import salted_join
from opsight.operators.monitoring.samples import SAMPLE_KEY, SERIES_KEY, probe


@dataclass(frozen=True)
class WarmUpRule:
    """A server is warm after `quiet_samples` consecutive samples with no new slow queries.

    The first `grace_samples` are skipped, and the next sample only sets the baseline.
    """

    grace_samples: int = 36
    quiet_samples: int = 3
    timeout_secs: int = 600
    tolerated_queries: int = 0


def get_slow_query_samples(samples: DataFrame) -> DataFrame:
    """Return the slow query counter samples, excluding failed polls."""
    return (
        probe(samples, "slow_queries")
        .select(*SAMPLE_KEY, "reading")
        .dropna(subset=["reading"])
    )


def evaluate_warm_up(samples: DataFrame, rule: WarmUpRule = WarmUpRule()) -> DataFrame:
    """Return each series' first warm or timed-out sample, or its last sample if unfinished."""
    readings = get_slow_query_samples(samples)
    start_times = readings.groupBy(*SERIES_KEY).agg(
        F.min("sampled_at").alias("started_at")
    )
    # Cap the elapsed time so all samples past the timeout form one row, bounding the window below.
    elapsed_cap = rule.timeout_secs * MICROS + 1
    elapsed = least(micros_between("started_at", "sampled_at"), lit(elapsed_cap))
    capped_readings = (
        salted_join(readings, start_times, SERIES_KEY, spread="sampled_at")
        .groupBy(*SERIES_KEY, elapsed.alias("elapsed"))
        .agg(F.min("sampled_at").alias("ended_at"), F.min("reading").alias("reading"))
    )

    window = Window.partitionBy(*SERIES_KEY).orderBy("elapsed")
    previous = lag("reading").over(window)
    sample_no = col("sample_no")
    is_quiet = col("quiet")
    is_eligible = (sample_no > rule.grace_samples + 1) & (previous > 0)
    new_queries = wide("reading") - wide(previous)
    streak_offset = coalesce(
        F.max(when(~is_quiet, col("quiet_total"))).over(window), lit(0)
    )
    outcome = when(col("elapsed") == elapsed_cap, "timeout").when(
        col("quiet_total") - streak_offset >= rule.quiet_samples, "warm"
    )
    result = struct(
        coalesce("verdict", lit("unfinished")).alias("outcome"), sample_no, "ended_at"
    )
    first_terminal_result = min_by(result, when(col("verdict").isNotNull(), sample_no))
    return (
        capped_readings.withColumn(
            "sample_no", row_number().over(window).cast("bigint")
        )
        .withColumn("quiet", when(is_eligible, new_queries <= rule.tolerated_queries))
        .withColumn("quiet_total", count_if(is_quiet).over(window))
        .withColumn("verdict", outcome)
        .groupBy(*SERIES_KEY)
        .agg(coalesce(first_terminal_result, max_by(result, sample_no)).alias("result"))
        .select(*SERIES_KEY, "result.*")
    )
