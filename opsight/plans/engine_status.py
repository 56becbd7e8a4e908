"""Jobs that process engine status dumps sampled every few seconds."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, format_string

from opsight.operators.joins import union_by_name
from opsight.operators.monitoring import engine_status, transactions
from opsight.operators.monitoring.engine_status import DUMP_KEY, ERROR_SECTIONS
from opsight.session import materialize, spool
from opsight.sources.fleet import Fleet
from opsight.sources.layouts import build_text_layout
from opsight.sources.status_files import status_dumps
from opsight.sources.store import Store, Transaction


def status_sample_counters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the engine counters and transaction count from each dump."""
    return engine_status.parse_engine_counters(_load_status_dumps(spark, data_dir))


def status_transaction_table(
    spark: SparkSession, data_dir: str, *, out: str | None = None
) -> DataFrame:
    """Parse the dumps into the typed `transactions` table."""
    transactions_df = engine_status.transactions(_load_status_dumps(spark, data_dir))
    return Store(spark, out).publish("transactions", transactions_df)


def status_sample_report(
    spark: SparkSession,
    samples: DataFrame | str,
    *,
    out: str | None = None,
    include_idle: bool = False,
) -> DataFrame:
    """Classify statements in a directory of hourly sample files by runtime and locked rows."""
    report_df = transactions.classify_statements(
        status_dumps(spark, samples), include_idle
    )
    return Store(spark, out).publish("statement_grades", report_df)


def transaction_monitor(
    spark: SparkSession,
    data_dir: str,
    *,
    filters: tuple[str, ...] = (),
    user: str = "web_app",
    oldest_first: bool = True,
) -> DataFrame:
    """List each dump's open transactions in the five monitor views.

    If `filters` is set (any of `all`, `locking`, `waiting` and `user`), return a single view that
    combines those filters instead.
    """
    filter_sets = (
        [filters] if filters else [[name] for name in transactions.VIEW_FILTERS]
    )
    views = {"+".join(names): transactions.view(names, user) for names in filter_sets}
    return transactions.build_monitor_views(
        _load_status_dumps(spark, data_dir), views, oldest_first
    )


def kill_candidates(
    spark: SparkSession, data_dir: str, *, out: str | None = None, limit_secs: int = 30
) -> DataFrame:
    """Write threads that hit the runtime limit to `kill_log`. Dry run only: nothing is killed."""
    dumps_df = _load_status_dumps(spark, data_dir)
    candidates_df = materialize(transactions.find_kill_candidates(dumps_df, limit_secs))
    log_line = format_string(
        "%s instance %d: KILL %d (transaction %s of %s, %s for %d seconds, %d row locks)",
        col("first_seen_at").cast("string"),
        "instance_id",
        "thread_id",
        "trx_id",
        "user_name",
        "state",
        "runtime_secs",
        "row_locks",
    )
    layout = build_text_layout(order=["first_seen_at", "instance_id", "thread_id"])
    Store(spark, out).save(
        "kill_log", candidates_df.withColumn("line", log_line), layout
    )
    return candidates_df


def lock_wait_snapshots(
    spark: SparkSession,
    data_dir: str,
    *,
    out: str | None = None,
    wait_secs: int = transactions.LONG_WAIT_SECS,
    wait_count: int = transactions.LOCK_WAIT_COUNT_THRESHOLD,
) -> DataFrame:
    """Append dumps with long or many lock waits to `snapshots`. Use 0 to disable a threshold."""
    dumps_df = _load_status_dumps(spark, data_dir)
    store = Store(spark, out)
    triggers_df = spool(
        transactions.find_lock_wait_triggers(dumps_df, wait_secs, wait_count)
    )
    unsaved_df = triggers_df.join(
        store.read("snapshots", dumps_df.schema), DUMP_KEY, "left_anti"
    )
    with store.transaction() as txn:
        txn.append("snapshots", dumps_df.join(unsaved_df, DUMP_KEY, "semi").distinct())
    return triggers_df


def lock_wait_root_blockers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the root blocking transaction for each lock wait."""
    return transactions.find_root_blockers(_load_status_dumps(spark, data_dir))


def engine_error_watch(
    spark: SparkSession,
    data_dir: str,
    *,
    out: str | None = None,
    titles: tuple[str, ...] = ERROR_SECTIONS,
) -> DataFrame:
    """Append new deadlock and foreign key errors to `errors` and return them.

    The engine repeats its latest error in every dump, so `last_stamps` is persisted to deduplicate
    across runs. Empty dumps are recorded in `failed_fetches`. `titles` lists the sections to check.
    """
    dumps_df = _load_status_dumps(spark, data_dir)
    store = Store(spark, out)
    failed_df = dumps_df.filter(~engine_status.has_body()).select(*DUMP_KEY).distinct()
    with store.transaction() as txn:
        new_errors_df = record_new_errors(store, txn, dumps_df, titles)
        txn.upsert("failed_fetches", failed_df, DUMP_KEY)
    return new_errors_df


def record_new_errors(
    store: Store,
    txn: Transaction,
    dumps_df: DataFrame,
    titles: Sequence[str] = ERROR_SECTIONS,
) -> DataFrame:
    """Append new errors and update `last_stamps` within `txn`, then return the new errors."""
    sections_df = materialize(engine_status.extract_error_sections(dumps_df, titles))
    last_seen_df = store.read(
        "last_stamps", engine_status.last_stamps(sections_df).schema
    )
    new_errors_df = engine_status.find_new_errors(sections_df, last_seen_df)
    txn.append("errors", new_errors_df)
    txn.replace(
        "last_stamps",
        engine_status.last_stamps(union_by_name(last_seen_df, sections_df)),
    )
    return new_errors_df


def _load_status_dumps(spark: SparkSession, data_dir: str) -> DataFrame:
    return Fleet(spark, data_dir).spread("status_dumps")
