"""Track server warm-up state from a stream that delivers each series in time order."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import asdict, astuple, dataclass
from functools import partial

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import timestamp_micros, unix_micros
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from opsight.functions.times import MICROS
from opsight.operators.monitoring.samples import SERIES_KEY
from opsight.operators.monitoring.warm_up import WarmUpRule, get_slow_query_samples
from opsight.session import materialize
from opsight.sources.inbox import read_inbox
from opsight.sources.store import Store, Transaction
from opsight.streaming.batches import run_micro_batches

_UNFINISHED = "unfinished"
_READINGS_SCHEMA = "instance_id bigint, run_id bigint, micros bigint, reading bigint"
_STATE_SCHEMA = """
    started bigint, micros bigint, sample_no bigint, reading bigint, streak int, outcome string"""
_OUTPUT_SCHEMA = f"instance_id bigint, run_id bigint, {_STATE_SCHEMA}"


def stream_buffer_warm(
    spark: SparkSession,
    inbox: str,
    out: str,
    *,
    rule: WarmUpRule = WarmUpRule(),
    every: str | None = None,
) -> DataFrame:
    """Upsert one row per series into `warm_up` with its outcome: warm, timed out or unfinished."""
    store = Store(spark, out)
    outcomes = (
        get_slow_query_samples(read_inbox(spark, inbox, "monitor_samples"))
        .select(*SERIES_KEY, unix_micros("sampled_at").alias("micros"), "reading")
        .mapInPandas(
            lambda chunks: map(partial(_truncate_at_timeout, rule), chunks),
            _READINGS_SCHEMA,
        )
        .groupBy(*SERIES_KEY)
        .applyInPandasWithState(
            partial(_advance, rule),
            _OUTPUT_SCHEMA,
            _STATE_SCHEMA,
            "update",
            GroupStateTimeout.NoTimeout,
        )
        .select(
            *SERIES_KEY,
            "outcome",
            "sample_no",
            timestamp_micros("micros").alias("ended_at"),
        )
    )

    def upsert_outcomes(txn: Transaction, batch: DataFrame) -> None:
        txn.upsert("warm_up", materialize(batch), SERIES_KEY)

    run_micro_batches(
        outcomes, store, "warm_up", upsert_outcomes, every=every, mode="update"
    )
    return store.read("warm_up", outcomes.schema)


@dataclass
class _SeriesState:
    """Warm-up state for one series; `micros` and `reading` come from its last processed sample."""

    started: int
    micros: int
    sample_no: int = 0
    reading: int = 0
    streak: int = 0
    outcome: str = _UNFINISHED

    def observe(self, rule: WarmUpRule, micros: int, reading: int) -> None:
        self.sample_no += 1
        if self.sample_no > rule.grace_samples + 1 and self.reading > 0:
            within_tolerance = reading - self.reading <= rule.tolerated_queries
            self.streak = self.streak + 1 if within_tolerance else 0
        if micros - self.started > rule.timeout_secs * MICROS:
            self.outcome = "timeout"
        elif self.streak >= rule.quiet_samples:
            self.outcome = "warm"
        self.micros, self.reading = micros, reading


def _advance(
    rule: WarmUpRule, key: tuple, chunks: Iterator[pd.DataFrame], state: GroupState
) -> Iterator[pd.DataFrame]:
    samples = None
    for chunk in chunks:
        samples = _truncate_at_timeout(
            rule, pd.concat([samples, chunk], ignore_index=True)
        )
    first_micros = int(samples["micros"].iloc[0])
    series = (
        _SeriesState(*state.get)
        if state.exists
        else _SeriesState(started=first_micros, micros=first_micros - 1)
    )
    previous_sample_no = series.sample_no
    for micros, reading in zip(samples["micros"].tolist(), samples["reading"].tolist()):
        if series.outcome == _UNFINISHED and micros > series.micros:
            series.observe(rule, micros, reading)
    if series.sample_no > previous_sample_no:
        state.update(astuple(series))
        yield pd.DataFrame([dict(zip(SERIES_KEY, key)) | asdict(series)])


def _truncate_at_timeout(rule: WarmUpRule, samples: pd.DataFrame) -> pd.DataFrame:
    """Deduplicate, sort by time and truncate each series after its first sample past the timeout.

    A series starts no later than any of its samples, so this is safe on any subset of the stream.
    Applying it before the shuffle prevents a long series from overloading a single task.
    """
    samples = samples.drop_duplicates([*SERIES_KEY, "micros"]).sort_values("micros")
    group_keys = [samples[name] for name in SERIES_KEY]
    deadline = (
        samples["micros"].groupby(group_keys).transform("min")
        + rule.timeout_secs * MICROS
    )
    return samples[(samples["micros"] > deadline).groupby(group_keys).cumsum() <= 1]
