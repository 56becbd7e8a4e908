"""Backup inventory jobs.

Jobs that modify the inventory use the `inventory` table in `out`, which is seeded from the fleet's
`backup_history`.
"""

from __future__ import annotations

import uuid
from datetime import date, datetime

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, coalesce, col, lit

from opsight.functions.times import timestamp_literal
from opsight.operators.backups import durations, inventory, retention, runs
from opsight.operators.joins import union_by_name
from opsight.operators.logs.lines import FILE_KEY, get_listed_logs
from opsight.operators.monitoring import health, replication
from opsight.plans.defaults import AS_OF, TODAY
from opsight.session import materialize, spool, use_utc
from opsight.sources.fleet import Fleet
from opsight.sources.inventories import read_inventories
from opsight.sources.layouts import Layout
from opsight.sources.log_files import load_log_lines
from opsight.sources.store import Store, create_empty_df


def backup_inventory_listing(
    spark: SparkSession, data_dir: str, *, out: str | None = None, raw: bool = False
) -> DataFrame:
    """Write the inventory to `listing`, human-readable or, if `raw`, with all non-secret columns."""
    fleet = Fleet(spark, data_dir)
    if raw:
        listing = inventory.raw_listing(fleet["backup_history"])
    else:
        listing = inventory.readable_listing(
            fleet["backup_history"], fleet["instances"]
        )
    return Store(spark, out).publish("listing", listing)


def backup_binlog_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each backup's recovery point and binlog range."""
    fleet = Fleet(spark, data_dir)
    return inventory.point_in_time_listing(fleet["backup_history"], fleet["instances"])


def backup_latest_valid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest successful backup of each type, with its restore metadata."""
    return inventory.latest_valid(Fleet(spark, data_dir)["backup_history"])


def backups_since_last_full(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each instance's backups starting from its latest completed full backup."""
    return inventory.since_last_full(Fleet(spark, data_dir)["backup_history"])


def binlog_backup_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find files missing between binlog backups, which would block replay during a restore."""
    return inventory.log_gaps(Fleet(spark, data_dir)["backup_history"])


def backup_freshness_check(
    spark: SparkSession, data_dir: str, *, out: str | None = None, today: date = TODAY
) -> DataFrame:
    """Write a `freshness` report on each instance's full, incremental and dump backups."""
    fleet = Fleet(spark, data_dir)
    report = inventory.freshness(fleet["instances"], fleet["backup_history"], today)
    return Store(spark, out).publish("freshness", report)


def backup_preflight_check(
    spark: SparkSession,
    data_dir: str,
    *,
    now: datetime = AS_OF,
    min_free_percent: int = runs.MIN_FREE_PERCENT,
) -> DataFrame:
    """Check whether a backup can start now, for each instance and backup level."""
    fleet = Fleet(spark, data_dir)
    instances = fleet["instances"]
    samples = fleet["monitor_samples"]
    staleness = replication.check_heartbeat_staleness(instances, samples, now)
    return runs.preflight(
        instances,
        fleet["backup_history"],
        health.get_latest_free_disk(samples),
        staleness,
        min_free_percent,
    )


def backup_expire_purge(
    spark: SparkSession,
    data_dir: str,
    *,
    out: str | None = None,
    now: datetime = AS_OF,
    days: int = 15,
    dry_run: bool = False,
) -> DataFrame:
    """Purge backups older than `days`, along with their dependent backups."""
    fleet = Fleet(spark, data_dir)
    store = Store(spark, out)
    backups = _load_inventory(fleet, store, dry_run)
    plan = materialize(
        retention.apply_age_retention(backups, fleet["instances"], now, days)
    )
    if not dry_run:
        _purge_backups(store, backups, plan.filter(col("action") != "kept"))
    return plan


def backup_smart_purge(
    spark: SparkSession,
    data_dir: str,
    *,
    out: str | None = None,
    today: date = TODAY,
    months: int = 3,
    dry_run: bool = False,
) -> DataFrame:
    """Apply tiered retention: keep daily, weekly and `months` months of monthly full backups."""
    store = Store(spark, out)
    backups = _load_inventory(Fleet(spark, data_dir), store, dry_run)
    plan = materialize(retention.apply_tiered_retention(backups, today, months))
    if not dry_run:
        _purge_backups(store, backups, plan.filter("purged"))
    return plan


def backup_status_record(
    spark: SparkSession, data_dir: str, logs: DataFrame | str, *, out: str | None = None
) -> DataFrame:
    """Determine each backup's status from its log and upsert it into the inventory.

    `logs` is a directory of text logs or a DataFrame of numbered lines. Each log's name matches its
    backup's `logfile`.
    """
    fleet = Fleet(spark, data_dir)
    store = Store(spark, out)
    backups = _load_inventory(fleet, store)
    outcomes = materialize(
        runs.evaluate_runs(backups, fleet["instances"], load_log_lines(spark, logs))
    )
    updates = outcomes.withColumnRenamed("new_status", "status")
    _upsert_inventory(
        store, backups, updates, ["status", "binlog_file", "binlog_position"]
    )
    return outcomes


def backup_gtid_to_xid(
    spark: SparkSession, data_dir: str, *, out: str | None = None
) -> DataFrame:
    """Record the commit id of each backup's GTID so a restored copy can replicate from any node."""
    fleet = Fleet(spark, data_dir)
    store = Store(spark, out)
    backups = _load_inventory(fleet, store)
    commit_ids = materialize(runs.commit_ids(backups, fleet["binlog_lines"]))
    _upsert_inventory(store, backups, commit_ids, ["xid"])
    return commit_ids


def binlog_backup_run(
    spark: SparkSession,
    data_dir: str,
    *,
    out: str | None = None,
    now: datetime = AS_OF,
    reset: bool = False,
) -> DataFrame:
    """Copy closed binlogs that are not yet backed up to `saved_logs` and update the inventory.

    With `reset`, copying restarts from the last full backup. Instances that have binlogs but no
    base full backup are written to `instances_without_base`.
    """
    fleet = Fleet(spark, data_dir)
    store = Store(spark, out)
    backups = _load_inventory(fleet, store)
    logs = get_listed_logs(fleet["file_listings"], now.date())
    start_positions = runs.log_backup_starts(backups, reset)
    pending = spool(runs.pending_logs(logs, start_positions))
    lines = fleet["binlog_lines"].join(pending.select(*FILE_KEY), FILE_KEY, "left_semi")
    lines = materialize(lines.distinct())
    new_rows = runs.log_backup_rows(pending, lines, f"{store.root}/saved_logs", now)
    missing_base = (
        logs.select("instance_id")
        .distinct()
        .join(start_positions, "instance_id", "left_anti")
    )
    with store.transaction() as txn:
        txn.upsert(
            "saved_logs", lines, FILE_KEY, Layout(by=FILE_KEY, order=["line_no"])
        )
        txn.append(
            "inventory", union_by_name(create_empty_df(spark, backups.schema), new_rows)
        )
        txn.replace("instances_without_base", missing_base)
    return pending.join(lines.groupBy(*FILE_KEY).count(), FILE_KEY, "left").select(
        *FILE_KEY,
        "log_number",
        "start_number",
        "base_uuid",
        coalesce("count", lit(0)).alias("saved_lines"),
    )


def backup_inventory_upgrade(
    spark: SparkSession, folders: tuple[str, ...], *, out: str | None = None
) -> DataFrame:
    """Merge inventories with older schemas into one `inventory` table with the current schema.

    The returned rows also include `layout_columns`, the column count of their source schema.
    """
    use_utc(spark)
    merged = read_inventories(spark, folders)
    Store(spark, out).save("inventory", merged.drop("layout_columns"))
    return merged


def backup_duration_model(
    spark: SparkSession,
    data_dir: str,
    *,
    out: str | None = None,
    score_from: date = date(2024, 7, 1),
) -> DataFrame:
    """Train a duration model on backups started before `score_from` and score the rest.

    The model is saved and reloaded for scoring, and its path is recorded in the store's `model`
    note. Error metrics for the model and a geometric mean baseline are written to `model_errors`.
    """
    store = Store(spark, out)
    dataset = durations.timed_backups(Fleet(spark, data_dir)["backup_history"])
    is_training = col("start_time") < timestamp_literal(score_from)
    baseline = dataset.filter(is_training).agg(avg("log_secs")).first()[0]
    model = model_path = None
    if baseline is not None:
        model_path = f"{store.root}/models/{uuid.uuid4().hex}"
        durations.fit(dataset.filter(is_training)).save(model_path)
        model = PipelineModel.load(model_path)
    predictions = materialize(durations.predict(model, dataset.filter(~is_training)))
    with store.transaction() as txn:
        txn.replace("predictions", predictions)
        txn.replace("model_errors", durations.errors(predictions, baseline))
        txn.set_note("model", model_path)
    return predictions


def _load_inventory(fleet: Fleet, store: Store, dry_run: bool = False) -> DataFrame:
    if dry_run and "inventory" not in store:
        return fleet["backup_history"]
    return store.seed("inventory", fleet["backup_history"])


def _purge_backups(store: Store, backups: DataFrame, to_purge: DataFrame) -> None:
    """Atomically delete inventory rows and queue their files for removal by the hosts."""
    with store.transaction() as txn:
        txn.delete("inventory", to_purge.select("uuid"))
        txn.append(
            "files_to_remove",
            retention.backup_file_paths(backups.join(to_purge, "uuid", "semi")),
        )


def _upsert_inventory(
    store: Store, backups: DataFrame, updates: DataFrame, columns: list[str]
) -> None:
    with store.transaction() as txn:
        txn.upsert(
            "inventory", inventory.apply_updates(backups, updates, columns), ["uuid"]
        )
