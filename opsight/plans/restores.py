"""Jobs that plan restores and rebuild an application table from its snapshot and binlogs."""

from __future__ import annotations

import logging
from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat_ws, date_format, lit

from opsight.functions.times import as_utc, timestamp_literal
from opsight.operators.backups import replay, restore_points, trials
from opsight.operators.backups.restore_points import FOUND, REQUEST
from opsight.operators.capacity.catalog import TABLE
from opsight.operators.joins import salted_join, union_by_name
from opsight.operators.logs.lines import LINE_KEY
from opsight.operators.logs.positions import locate_times
from opsight.operators.monitoring import replication
from opsight.operators.tables import (
    ROW_KEY,
    ApplicationTable,
    matches_any_table,
    merge_changes,
)
from opsight.plans.defaults import AS_OF, BOOKINGS, COPIED_TABLES, TODAY
from opsight.session import materialize, measured_broadcasts, spool, spool_all
from opsight.sources.fleet import Fleet
from opsight.sources.layouts import Layout
from opsight.sources.store import Store

_LOG = logging.getLogger(__name__)


def restore_point_by_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check if each requested time is reachable from its full backup, and via which piece."""
    checked_df = restore_points.check_times(
        *_load_requests_and_backups(spark, data_dir)
    )
    return checked_df.select(*REQUEST, "outcome", "piece_uuid", "better_full")


def restore_point_by_position(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check if each requested position is reachable from its full backup, and via which piece."""
    checked_df = restore_points.check_positions(
        *_load_requests_and_backups(spark, data_dir)
    )
    return checked_df.select(*REQUEST, "outcome", "piece_uuid")


def binlog_file_at_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the last binlog file needed to restore to each requested time."""
    fleet = Fleet(spark, data_dir)
    requests_df = restore_points.restore_requests(fleet["instances"])
    return locate_times(
        requests_df.select(*REQUEST, "requested_at").dropna(), fleet["binlog_lines"]
    )


def restore_chain_plan(
    spark: SparkSession, data_dir: str, *, out: str | None = None
) -> DataFrame:
    """Write each valid request's backup chain to `plans` and invalid ones to `refused_requests`."""
    requests_df, backups_df = _load_requests_and_backups(spark, data_dir)
    with measured_broadcasts(spark):
        checked_df = materialize(
            restore_points.validate_requests(requests_df, backups_df)
        )
        return _write_plans(Store(spark, out), checked_df, backups_df)


def restore_drill_plan(
    spark: SparkSession, data_dir: str, *, out: str | None = None
) -> DataFrame:
    """Write `plans` for a test restore of each instance's latest full backup and its incrementals.

    A backup is only verified once it has been restored, so teams run these drills on a schedule.
    """
    backups_df = Fleet(spark, data_dir)["backup_history"]
    with measured_broadcasts(spark):
        checked_df = materialize(restore_points.drill_requests(backups_df))
        return _write_plans(Store(spark, out), checked_df, backups_df).drop(
            "request_no"
        )


def requested_backup_attributes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the attributes needed to unpack the backup named in each restore request."""
    return restore_points.with_requested_backup(
        *_load_requests_and_backups(spark, data_dir)
    )


def point_in_time_restore(
    spark: SparkSession,
    data_dir: str,
    *,
    out: str | None = None,
    point: datetime | str = datetime(2024, 7, 10, 6, tzinfo=UTC),
    now: datetime = AS_OF,
    table: ApplicationTable = BOOKINGS,
) -> DataFrame:
    """Restore a table to its state just before `point` and write it to `restored`.

    Changes incompatible with the table go to `quarantine`. Instances whose snapshot is newer than
    `point`, or whose logs end before it, are restored as closely as possible and listed in
    `unreachable`. Raises `ValueError` if `point` is not a valid timestamp or is in the future.
    """
    point = as_utc(point)
    if point > as_utc(now):
        raise ValueError(f"cannot restore to {point}, which is in the future")
    fleet = Fleet(spark, data_dir)
    store = Store(spark, out)
    snapshots_df = replay.snapshots(fleet["instances"])
    changelog_df = replay.changes_since(
        table, fleet["binlog_lines"], snapshots_df
    ).drop("before")
    changelog_df, unreachable_df = spool_all(
        changelog_df, _filter_unreachable(_check_reachability(fleet, point))
    )
    changes_df = replay.stop_before(changelog_df, point)
    with store.transaction() as txn:
        txn.replace("restored", _replay_changes(fleet, table, snapshots_df, changes_df))
        txn.replace("quarantine", replay.skipped_changes(changes_df))
        txn.replace("unreachable", unreachable_df)
    if not unreachable_df.isEmpty():
        _LOG.warning(
            "some instances cannot reach %s; see unreachable in %s", point, store.root
        )
    return store.read("restored")


def restore_copy_reach(
    spark: SparkSession,
    data_dir: str,
    *,
    out: str | None = None,
    point: datetime | None = None,
) -> DataFrame:
    """Check that each requested time falls between an instance's snapshot and the end of its logs.

    If `point` is set, check that time for every instance instead. Requests outside this recovery
    window are written to `unreachable`.
    """
    checked_df = spool(_check_reachability(Fleet(spark, data_dir), point))
    Store(spark, out).save("unreachable", _filter_unreachable(checked_df))
    return checked_df


def replay_conflict_check(
    spark: SparkSession,
    data_dir: str,
    *,
    out: str | None = None,
    tables: tuple[ApplicationTable, ...] = COPIED_TABLES,
) -> DataFrame:
    """Dry-run binlog replay on table snapshots to find data drift or where a restore would abort.

    Conflicting changes go to `conflicts`, and each instance's first fatal conflict to `aborts`.
    """
    fleet = Fleet(spark, data_dir)
    lines_df = fleet["binlog_lines"]
    known_tables_df = (
        fleet["catalog_tables"].filter(matches_any_table(tables)).select(*TABLE)
    )
    files_df = replay.required_log_files(lines_df, replay.snapshots(fleet["instances"]))
    changes_df = replay.logged_changes(tables, lines_df, files_df)
    changes_df = spool(
        salted_join(changes_df, known_tables_df, TABLE, spread="line_no", how="semi")
    )
    outcome_dfs = [
        trials.conflicts(t, fleet[t.copy], replay.typed_changes(t, changes_df))
        for t in tables
    ]
    with measured_broadcasts(spark):
        outcomes_df = spool(union_by_name(*outcome_dfs))
    with Store(spark, out).transaction() as txn:
        txn.replace("conflicts", outcomes_df.filter(col("outcome") != trials.CLEAN))
        txn.replace("aborts", trials.first_aborts(outcomes_df))
    return outcomes_df.select(*LINE_KEY, "table_name", "row_key", "outcome")


def restore_to_position(
    spark: SparkSession,
    data_dir: str,
    *,
    out: str | None = None,
    table: ApplicationTable = BOOKINGS,
) -> DataFrame:
    """Restore a table to the position of each source's slowest replica and write it to `restored`.

    `positions` records the binlog coordinates reached. A snapshot cannot be rolled back, so
    instances whose snapshot is ahead of that replica are listed in `unreachable` instead.
    """
    fleet = Fleet(spark, data_dir)
    store = Store(spark, out)
    targets_df = replication.get_slowest_replica_positions(
        fleet["instances"], fleet["monitor_samples"]
    )
    ranges_df = spool(
        replay.snapshots(fleet["instances"]).join(targets_df, "instance_id")
    )
    is_reachable = col("target") >= col("snapshot")
    snapshots_df = ranges_df.filter(is_reachable)
    changes_df = _load_changes(fleet, table, snapshots_df)
    with store.transaction() as txn:
        txn.replace("restored", _replay_changes(fleet, table, snapshots_df, changes_df))
        txn.replace("positions", replay.positions_reached(snapshots_df, changes_df))
        txn.replace("unreachable", ranges_df.filter(~is_reachable))
        txn.replace("quarantine", replay.skipped_changes(changes_df))
    return store.read("restored")


def layered_delta_restore(
    spark: SparkSession,
    data_dir: str,
    *,
    out: str | None = None,
    today: date = TODAY,
    full_only: bool = False,
    table: ApplicationTable = BOOKINGS,
) -> DataFrame:
    """Compact logs into daily and hourly `deltas` and merge them with the snapshot into `restored`.

    If `full_only` is set, restore only the snapshot without reading any logs.
    """
    fleet = Fleet(spark, data_dir)
    store = Store(spark, out)
    snapshots_df = replay.snapshots(fleet["instances"])
    restored_df = replay.as_full_layer(
        replay.table_rows_on_instances(table, fleet[table.copy], snapshots_df)
    )
    if not full_only:
        deltas_df = materialize(
            replay.layered_deltas(_load_changes(fleet, table, snapshots_df), today)
        )
        delta_name = concat_ws(
            "-", "layer", date_format("layer_start", "yyyy-MM-dd-HH")
        )
        layout = Layout(by=["delta"], order=ROW_KEY)
        published_df = store.publish(
            "deltas", deltas_df.withColumn("delta", delta_name), layout
        )
        restored_df = replay.merge_deltas(restored_df, published_df)
    return store.publish("restored", restored_df)


def _load_requests_and_backups(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    fleet = Fleet(spark, data_dir)
    return restore_points.restore_requests(fleet["instances"]), fleet["backup_history"]


def _check_reachability(fleet: Fleet, point: datetime | None) -> DataFrame:
    instances_df = fleet["instances"]
    requests_df = restore_points.restore_requests(instances_df)
    if point is not None:
        requests_df = instances_df.withColumns(
            {"request_no": lit(1), "requested_at": timestamp_literal(point)}
        )
    requested_times_df = requests_df.select(*REQUEST, "requested_at").dropna()
    return trials.with_recovery_window(
        requested_times_df, instances_df, fleet["binlog_lines"]
    )


def _filter_unreachable(checked_df: DataFrame) -> DataFrame:
    return checked_df.filter(col("outcome") != trials.REACHABLE)


def _write_plans(
    store: Store, checked_df: DataFrame, backups_df: DataFrame
) -> DataFrame:
    """Write `plans` and `refused_requests` for checked requests and return the restore steps."""
    steps_df = restore_points.plan_chains(checked_df, backups_df)
    plans_df = materialize(
        steps_df.join(backups_df.select("uuid", "bulocation"), "uuid")
    )
    rejected_df = checked_df.filter(col("outcome") != FOUND).select(
        *REQUEST, "backup_id", "point", col("outcome").alias("reason"), "better_full"
    )
    with store.transaction() as txn:
        txn.replace(
            "plans", plans_df, Layout(by=REQUEST, order=["step_no"], format="csv")
        )
        txn.replace("refused_requests", rejected_df)
    return plans_df.select(*steps_df.columns)


def _load_changes(
    fleet: Fleet, table: ApplicationTable, snapshots_df: DataFrame
) -> DataFrame:
    return spool(
        replay.changes_since(table, fleet["binlog_lines"], snapshots_df).drop("before")
    )


def _replay_changes(
    fleet: Fleet,
    table: ApplicationTable,
    snapshots_df: DataFrame,
    changes_df: DataFrame,
) -> DataFrame:
    base_df = replay.table_rows_on_instances(table, fleet[table.copy], snapshots_df)
    return merge_changes(base_df, replay.compact_changes(changes_df))
