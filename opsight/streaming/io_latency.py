"""Disk latency statistics from a stream of probes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, collect_set, unix_seconds, window

from opsight.functions.numbers import floor_div
from opsight.operators.monitoring.io_latency import (
    DEVICE_KEY,
    REQUEST_KEY,
    filter_completed_requests,
    summarize_by_period,
)
from opsight.session import spool
from opsight.sources.inbox import read_inbox
from opsight.sources.layouts import Layout
from opsight.sources.store import Store, Transaction
from opsight.streaming.batches import run_micro_batches

_WINDOW_KEY = ["hour", *DEVICE_KEY, "window_start"]
_HOURLY_LAYOUT = Layout(by=_WINDOW_KEY[:1], order=_WINDOW_KEY[1:])


def stream_io_latency(
    spark: SparkSession,
    inbox: str,
    out: str,
    *,
    period: str = "1 minute",
    every: str | None = None,
) -> DataFrame:
    """Upsert statistics for each device and time window into `latency`.

    Each probe is counted exactly once, however late it arrives. Processed probes are stored in the
    `probes` table, partitioned by hour. A batch reads only the affected partitions and recomputes
    only the affected windows, so neither its cost nor Spark's state grows with the history.
    """
    store = Store(spark, out)
    probes = read_inbox(spark, inbox, "io_probes")

    def update_latency(txn: Transaction, batch: DataFrame) -> None:
        window_start = window("issued_at", period)["start"]
        requests = (
            filter_completed_requests(batch)
            .distinct()
            .withColumn("window_start", window_start)
        )
        incoming_probes = spool(requests.withColumn("hour", _epoch_hour()))
        hours = incoming_probes.agg(collect_set("hour")).first()[0]
        stored_probes = store.read("probes", incoming_probes.schema).filter(
            col("hour").isin(hours)
        )
        new_probes = spool(
            incoming_probes.join(stored_probes, REQUEST_KEY, "left_anti")
        )
        affected_probes = stored_probes.join(
            new_probes, _WINDOW_KEY, "left_semi"
        ).unionByName(new_probes)
        statistics = spool(
            summarize_by_period(affected_probes, period).withColumn(
                "hour", _epoch_hour()
            )
        )
        txn.append("probes", new_probes, _HOURLY_LAYOUT)
        txn.upsert("latency", statistics, _WINDOW_KEY, _HOURLY_LAYOUT)

    run_micro_batches(probes, store, "latency", update_latency, every=every)
    return store.read("latency", summarize_by_period(probes, period).schema).drop(
        "hour"
    )


def _epoch_hour() -> Column:
    return floor_div(unix_seconds("window_start"), 3600)
