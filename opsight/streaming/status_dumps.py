"""Streaming jobs for engine status dumps. A dump may be redelivered at any time."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, timestamp_micros, unix_micros

from opsight.operators.monitoring import transactions
from opsight.operators.monitoring.engine_status import DUMP_KEY
from opsight.plans.engine_status import record_new_errors
from opsight.session import materialize
from opsight.sources.inbox import read_inbox
from opsight.sources.store import Store, Transaction
from opsight.streaming.batches import run_micro_batches

_ERRORS_SCHEMA = """
    instance_id bigint, section_name string, sampled_at timestamp, error_stamp string,
    details string"""
_ALERTS_SCHEMA = """
    instance_id bigint, sampled_at timestamp, alert string, transactions bigint,
    worst_trx_id string"""


def stream_engine_errors(
    spark: SparkSession, inbox: str, out: str, *, every: str | None = None
) -> DataFrame:
    """Append new deadlocks and foreign key errors to `errors` as dumps arrive in time order."""
    store = Store(spark, out)

    def record_errors(txn: Transaction, batch: DataFrame) -> None:
        record_new_errors(store, txn, batch)

    run_micro_batches(
        read_inbox(spark, inbox, "status_dumps"),
        store,
        "errors",
        record_errors,
        every=every,
    )
    return store.read("errors", _ERRORS_SCHEMA)


def stream_transaction_alerts(
    spark: SparkSession, inbox: str, out: str, *, every: str | None = None
) -> DataFrame:
    """Append `alerts` for critical and waiting transactions. Dumps may arrive out of order.

    Dumps are deduplicated against the stored alerts, however late they are redelivered. Only alerts
    at or after the batch's earliest alert timestamp are read.
    """
    store = Store(spark, out)

    def append_new_alerts(txn: Transaction, batch: DataFrame) -> None:
        batch_alerts = materialize(transactions.alerts(batch))
        earliest_micros = batch_alerts.agg(unix_micros(F.min("sampled_at"))).first()[0]
        if earliest_micros is not None:
            is_recent = col("sampled_at") >= timestamp_micros(lit(earliest_micros))
            stored_alerts = store.read("alerts", _ALERTS_SCHEMA).filter(is_recent)
            txn.append(
                "alerts", batch_alerts.join(stored_alerts, DUMP_KEY, "left_anti")
            )

    run_micro_batches(
        read_inbox(spark, inbox, "status_dumps"),
        store,
        "alerts",
        append_new_alerts,
        every=every,
    )
    return store.read("alerts", _ALERTS_SCHEMA)
