"""Pause and resume signals from a stream of latency samples, ordered by time within each run."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from opsight.operators.joins import salted_join, union_by_name
from opsight.operators.monitoring import throttle
from opsight.operators.monitoring.throttle import POLL_KEY
from opsight.session import materialize
from opsight.sources.inbox import read_inbox
from opsight.sources.store import Store, Transaction
from opsight.streaming.batches import run_micro_batches

_SIGNAL_COLUMNS = [*POLL_KEY, "signal", "worst_latency", "paused_secs"]
_SIGNALS_SCHEMA = """
    run_id bigint, sampled_at timestamp, signal string, worst_latency bigint, paused_secs bigint"""
_RUNS_SCHEMA = (
    f"{_SIGNALS_SCHEMA}, paused_by struct<sampled_at: timestamp, worst_latency: bigint>"
)


def stream_throttle_signals(
    spark: SparkSession,
    inbox: str,
    out: str,
    *,
    max_latency: int = throttle.MAX_LATENCY_SECS,
    every: str | None = None,
) -> DataFrame:
    """Emit `stop` when a run's worst latency exceeds the limit, and `continue` when it recovers.

    A run's latest poll may still receive samples, so it is kept in `runs` along with the poll that
    paused the run. Additional samples cannot retract a `stop`, so it is written to `signals`
    immediately, where only its `worst_latency` may increase. A `continue` is provisional until a
    later poll confirms it. Returns the signals from both tables.
    """
    store = Store(spark, out)

    def update_signals(txn: Transaction, batch: DataFrame) -> None:
        polls = materialize(
            _get_polls_to_process(store.read("runs", _RUNS_SCHEMA), batch)
        )
        decisions = materialize(
            throttle.compute_decisions_with_pauses(polls, max_latency)
        )
        is_final = ~col("is_replayed") & (~col("is_newest") | (col("signal") == "stop"))
        signals = (
            decisions.filter(is_final)
            .dropna(subset=["signal"])
            .select(*_SIGNAL_COLUMNS)
        )
        txn.upsert("signals", signals, POLL_KEY)
        latest_polls = decisions.filter("is_newest").select(
            *_SIGNAL_COLUMNS, "paused_by"
        )
        txn.replace("runs", latest_polls)

    run_micro_batches(
        read_inbox(spark, inbox, "monitor_samples"),
        store,
        "signals",
        update_signals,
        every=every,
    )
    provisional = (
        store.read("runs", _RUNS_SCHEMA)
        .filter(col("signal") == "continue")
        .drop("paused_by")
    )
    return union_by_name(store.read("signals", _SIGNALS_SCHEMA), provisional)


def _get_polls_to_process(runs: DataFrame, samples: DataFrame) -> DataFrame:
    """Return each run's latest stored poll, any newer polls, and a replay of the poll that paused it."""
    last_seen = runs.select("run_id", col("sampled_at").alias("newest_at"))
    polls = throttle.compute_max_latencies(samples)
    new_polls = salted_join(polls, last_seen, ["run_id"], spread="sampled_at").filter(
        col("newest_at").isNull() | (col("sampled_at") >= col("newest_at"))
    )
    pause_polls = runs.select(
        "run_id", "paused_by.*", lit(True).alias("is_replayed")
    ).dropna()
    return (
        union_by_name(pause_polls, runs, new_polls)
        .groupBy(*POLL_KEY)
        .agg(
            F.max("worst_latency").alias("worst_latency"),
            (count("is_replayed") > 0).alias("is_replayed"),
        )
    )
