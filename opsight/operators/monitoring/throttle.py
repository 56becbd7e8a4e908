"""Throttle an online schema change while any node in its cluster exceeds the lag threshold."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, floor, struct, when

from opsight.functions.times import seconds_between
from opsight.operators.monitoring.samples import probe
from opsight.operators.ordered import OrderedGroups, lag, last_seen, lead

MAX_LATENCY_SECS = 600
POLL_KEY = ["run_id", "sampled_at"]


def compute_max_latencies(samples: DataFrame) -> DataFrame:
    """Compute each poll's maximum finite latency, truncated to whole seconds in bigint range."""
    max_latency = F.max("latency_secs")
    whole_secs = when(max_latency >= 0, floor(max_latency)).otherwise(ceil(max_latency))
    return (
        probe(samples, "latency")
        .filter(F.abs("latency_secs") < float("inf"))
        .groupBy(*POLL_KEY)
        .agg(whole_secs.alias("worst_latency"))
    )


def compute_decisions(
    polls: DataFrame, max_latency: int = MAX_LATENCY_SECS
) -> DataFrame:
    """Add each poll's throttle `event` and the `signal` to send when the state changes."""
    return _with_event_and_signal(polls, _group_by_run(polls), max_latency)


def compute_decisions_with_pauses(
    polls: DataFrame, max_latency: int = MAX_LATENCY_SECS
) -> DataFrame:
    """Return the output of `compute_decisions` with pause details for each poll.

    `paused_by` is the earlier poll that stopped the run, if the run was still paused. `paused_secs`
    is the duration of the pause ended by a `continue`. `is_newest` flags the run's latest poll.
    """
    runs = _group_by_run(polls)
    signal = col("signal")
    decisions = _with_event_and_signal(polls, runs, max_latency)
    stop_poll = when(signal == "stop", struct("sampled_at", "worst_latency")).alias(
        "stop"
    )
    previous_transition = last_seen(
        when(signal.isNotNull(), struct(stop_poll)), inclusive=False
    )
    paused_secs = seconds_between("earlier.stop.sampled_at", "sampled_at")
    return runs.scan(
        decisions, earlier=previous_transition, later=lead("sampled_at")
    ).select(
        *decisions.columns,
        col("earlier.stop").alias("paused_by"),
        when(signal == "continue", paused_secs).alias("paused_secs"),
        col("later").isNull().alias("is_newest"),
    )


def _group_by_run(polls: DataFrame) -> OrderedGroups:
    return OrderedGroups.of(polls, ["run_id"], ["sampled_at"])


def _with_event_and_signal(
    polls: DataFrame, runs: OrderedGroups, max_latency: int
) -> DataFrame:
    is_paused = col("worst_latency") > max_latency
    was_paused = col("was_paused").eqNullSafe(True)
    event = when(is_paused, "paused").when(was_paused, "resumed").otherwise("running")
    signal = when(is_paused & ~was_paused, "stop").when(
        ~is_paused & was_paused, "continue"
    )
    return runs.scan(polls, was_paused=lag(is_paused)).select(
        *polls.columns, event.alias("event"), signal.alias("signal")
    )
