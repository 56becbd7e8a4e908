"""Track rebuild and copy progress from a stream that delivers each series in time order.

State is kept in a small table because Spark's per-key state would route all new samples for a
series through one task. Each batch prepends the stored samples to the new ones and reuses the
batch operators, so a series with a large backlog is distributed across the cluster.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, when

from opsight.functions.numbers import wide
from opsight.operators.joins import salted_join, union_by_name
from opsight.operators.monitoring import progress
from opsight.operators.ordered import OrderedGroups, lag, position, running_sum
from opsight.session import materialize
from opsight.sources.inbox import read_inbox
from opsight.sources.store import Store, Transaction
from opsight.streaming.batches import run_micro_batches

_SERIES_KEY = ["instance_id", "probe", "run_id"]
_SAMPLE_SCHEMA = "instance_id bigint, probe string, run_id bigint, sampled_at timestamp"
_RECENT_SAMPLES_SCHEMA = (
    f"{_SAMPLE_SCHEMA}, reading bigint, progress_ppm bigint, gain decimal(38,0)"
)
_PROGRESS_SCHEMA = (
    f"{_SAMPLE_SCHEMA}, percent_done decimal(24,2), eta_secs decimal(24,2)"
)


def stream_change_progress(
    spark: SparkSession, inbox: str, out: str, *, every: str | None = None
) -> DataFrame:
    """Append each sample's completion percentage and ETA in seconds to `progress`.

    The `recent` table persists the latest sample and last 120 gains per series between batches.
    """
    store = Store(spark, out)
    samples = progress.usable(read_inbox(spark, inbox, "monitor_samples"))
    copy_ppm = when(col("probe") == "copy", progress.progress_ppm()).alias(
        "progress_ppm"
    )
    polls = samples.filter(col("probe").isin("alter", "copy")).select(
        *_SERIES_KEY, "sampled_at", "reading", "ceiling_value", copy_ppm
    )

    def update_progress(txn: Transaction, batch: DataFrame) -> None:
        recent = store.read("recent", _RECENT_SAMPLES_SCHEMA)
        merged = materialize(_append_new_polls(recent, batch))
        series = OrderedGroups.of(merged, _SERIES_KEY, ["sampled_at"])
        with_lags = series.scan(
            merged, previous=lag("reading"), previous_ppm=lag("progress_ppm")
        )
        gain = when(col("is_new"), progress.gain()).otherwise(col("gain"))
        with_lags = materialize(with_lags.withColumn("gain", gain))
        txn.append("progress", _estimate_progress(with_lags, series))
        txn.replace(
            "recent", _get_recent_samples(with_lags, series).select(*recent.columns)
        )

    run_micro_batches(polls, store, "progress", update_progress, every=every)
    return store.read("progress", _PROGRESS_SCHEMA)


def _append_new_polls(recent: DataFrame, polls: DataFrame) -> DataFrame:
    """Union stored samples with newer polls, flagged `is_new`. Drop other polls as duplicates."""
    last_seen = recent.groupBy(*_SERIES_KEY).agg(
        F.max("sampled_at").alias("seen_until")
    )
    is_new = coalesce(col("sampled_at") > col("seen_until"), lit(True))
    flagged_polls = salted_join(
        polls, last_seen, _SERIES_KEY, spread="sampled_at"
    ).withColumn("is_new", is_new)
    return union_by_name(recent, flagged_polls.filter("is_new").drop("seen_until"))


def _estimate_progress(polls: DataFrame, series: OrderedGroups) -> DataFrame:
    copy_eta_secs = (wide(progress.estimate_copy_eta_minutes()) * 60).cast(
        progress.PERCENT_TYPE
    )
    eta_secs = when(
        col("probe") == "alter", progress.estimate_rebuild_eta_secs()
    ).otherwise(copy_eta_secs)
    return (
        progress.with_recent_gains(polls, series)
        .filter("is_new")
        .withColumns({"percent_done": progress.percent_done(), "eta_secs": eta_secs})
        .select(*_SERIES_KEY, "sampled_at", "percent_done", "eta_secs")
    )


def _get_recent_samples(polls: DataFrame, series: OrderedGroups) -> DataFrame:
    has_gain = col("gain").isNotNull()
    ranked_polls = series.scan(
        polls,
        from_end=position(backward=True),
        gains_from_end=running_sum(has_gain.cast("int"), backward=True),
    )
    is_recent_gain = has_gain & (col("gains_from_end") <= progress.SPEED_WINDOW)
    return ranked_polls.filter((col("from_end") == 1) | is_recent_gain)
