"""Tests for backup job outputs, dry runs, idempotency and recovery from interrupted commits."""

from __future__ import annotations

import math
import statistics
from datetime import date

import pytest

from opsight.plans import backups
from opsight.sources.inventories import get_layout_schema
from opsight.sources.store import Store
from tests.support.fixtures import stopped_before_commit_of
from tests.support.tables import (
    assert_same_rows,
    backup,
    create_df,
    instance,
    make_line_rows,
    collect_sorted_rows,
    utc,
    write_fleet,
)

# June 4 was a Tuesday, so neither retention policy keeps that full backup.
BACKUP_HISTORY = [
    backup("old", "2024-06-04", bulocation="/backups/old", logfile="old.log"),
    backup(
        "on-old", "2024-07-09", 1, ref_full_backup="old", bulocation="/backups/incr"
    ),
    backup("new", "2024-07-08", logfile="new.log", binlog_file="db.000002"),
]


@pytest.mark.parametrize(
    "purge", [backups.backup_expire_purge, backups.backup_smart_purge]
)
def test_purge_is_atomic_and_idempotent(spark, tmp_path, out, purge):
    data_dir = write_fleet(
        tmp_path, backup_history=BACKUP_HISTORY, instances=[instance()]
    )

    dry_run_rows = collect_sorted_rows(purge(spark, data_dir, out=out, dry_run=True))
    assert "inventory" not in Store(spark, out)

    with stopped_before_commit_of("files_to_remove"):
        purge(spark, data_dir, out=out)
    assert Store(spark, out).read("inventory").count() == len(BACKUP_HISTORY)

    assert collect_sorted_rows(purge(spark, data_dir, out=out)) == dry_run_rows
    assert collect_sorted_rows(purge(spark, data_dir, out=out), "uuid") == [("new",)]
    files = collect_sorted_rows(Store(spark, out).read("files_to_remove"), "path")
    assert files == [("/backups/incr",), ("/backups/old",), ("old.log",)]


def test_longer_monthly_retention_keeps_older_full_backups(spark, tmp_path):
    data_dir = write_fleet(tmp_path, backup_history=[backup("sunday", "2024-01-07")])
    for months, tier in [(3, "none"), (6, "monthly")]:
        plan_df = backups.backup_smart_purge(
            spark, data_dir, months=months, dry_run=True
        )
        assert collect_sorted_rows(plan_df, "tier") == [(tier,)]


def test_status_record_updates_only_the_matching_backup(spark, tmp_path, out):
    crashed_backup = BACKUP_HISTORY[2] | {"status": None}
    data_dir = write_fleet(
        tmp_path, backup_history=[*BACKUP_HISTORY[:2], crashed_backup]
    )
    log = [
        "binlog position: filename 'db.000007', position '42'",
        "240708 01:00:00: completed OK!",
    ]
    lines_df = create_df(spark, "binlog_lines", make_line_rows(log, "new.log"))

    for changed in (True, False):
        outcomes_df = backups.backup_status_record(spark, data_dir, lines_df, out=out)
        assert collect_sorted_rows(outcomes_df, "uuid", "new_status", "changed") == [
            ("new", 0, changed)
        ]
    updated_backup = BACKUP_HISTORY[2] | {
        "binlog_file": "db.000007",
        "binlog_position": "42",
    }
    expected_df = create_df(
        spark, "backup_history", [*BACKUP_HISTORY[:2], updated_backup]
    )
    assert_same_rows(Store(spark, out).read("inventory"), expected_df)


def test_gtid_to_xid_updates_only_matched_backups(spark, tmp_path, out):
    history = [
        backup("logged", "2024-07-09", gtid_binlog_pos="0-1-8"),
        backup("older", "2024-06-01", gtid_binlog_pos="0-1-2", xid=5),
    ]
    header = "#240709  1:00:00 server id 1  end_log_pos 9 \t"
    lines = make_line_rows(
        [f"{header}GTID 0-1-8 trans", f"{header}Xid = 77"], "db.000001"
    )
    data_dir = write_fleet(tmp_path, backup_history=history, binlog_lines=lines)
    backups.backup_gtid_to_xid(spark, data_dir, out=out)
    expected_df = create_df(
        spark, "backup_history", [history[0] | {"xid": 77}, history[1]]
    )
    assert_same_rows(Store(spark, out).read("inventory"), expected_df)


def test_binlog_backup_saves_each_closed_file_once(spark, tmp_path, out):
    names = [f"db.00000{number}" for number in range(1, 5)]
    listings = [
        {
            "instance_id": instance_id,
            "listed_on": date(2024, 7, 10),
            "path": f"logs/{name}",
        }
        for instance_id in (1, 2)
        for name in names
    ]
    lines = [row for name in names for row in make_line_rows(["text"], name)] * 2
    data_dir = write_fleet(
        tmp_path,
        backup_history=BACKUP_HISTORY,
        file_listings=listings,
        binlog_lines=lines,
    )

    saved_df = backups.binlog_backup_run(spark, data_dir, out=out)
    assert collect_sorted_rows(saved_df, "file_name", "saved_lines") == [
        (names[1], 1),
        (names[2], 1),
    ]
    assert backups.binlog_backup_run(spark, data_dir, out=out).isEmpty()

    store = Store(spark, out)
    binlog_backups_df = store.read("inventory").filter("level = 3")
    assert collect_sorted_rows(
        binlog_backups_df, "binlog_first", "binlog_last", "binlog_file"
    ) == [tuple(names[1:])]
    assert collect_sorted_rows(store.read("saved_logs"), "file_name") == [
        (names[1],),
        (names[2],),
    ]
    assert collect_sorted_rows(store.read("instances_without_base")) == [(2,)]


def test_raw_inventory_listing_does_not_expose_secrets(spark, tmp_path):
    # Both secrets are dummy test values.
    secrets = {"cryptkey": "made-up-key", "kubernetes_bucket_secret": "made-up-secret"}
    data_dir = write_fleet(tmp_path, backup_history=[BACKUP_HISTORY[0] | secrets])
    [row] = collect_sorted_rows(
        backups.backup_inventory_listing(spark, data_dir, raw=True)
    )
    assert "/backups/old" in row
    assert not set(secrets.values()) & set(row)


def test_inventory_upgrade_accepts_only_known_schemas(spark, tmp_path, out):
    history_df = create_df(spark, "backup_history", BACKUP_HISTORY)
    input_dirs = tuple(str(tmp_path / name) for name in ("narrow", "wide", "unknown"))
    history_df.filter("uuid != 'new'").select(
        get_layout_schema(18).names
    ).write.parquet(input_dirs[0])
    history_df.filter("uuid = 'new'").select(get_layout_schema(25).names).write.parquet(
        input_dirs[1]
    )
    history_df.select(get_layout_schema(20).names).write.parquet(input_dirs[2])

    merged_df = backups.backup_inventory_upgrade(spark, input_dirs[:2], out=out)
    assert collect_sorted_rows(merged_df, "uuid", "layout_columns") == [
        ("new", 25),
        ("old", 18),
        ("on-old", 18),
    ]
    backups.backup_inventory_upgrade(
        spark, tuple(Store(spark, out).folders("inventory")), out=out
    )
    with pytest.raises(ValueError, match="unknown inventory layout"):
        backups.backup_inventory_upgrade(spark, input_dirs, out=out)
    assert_same_rows(Store(spark, out).read("inventory"), history_df)


def test_duration_model_halves_baseline_error_on_holdout_set(spark, sample, out):
    predictions_df = backups.backup_duration_model(spark, sample.folder, out=out)
    scored_rows = collect_sorted_rows(predictions_df, "actual_secs", "predicted_secs")
    [(mean_log_secs,)] = sample.query(
        """SELECT avg(ln(floor(epoch(end_time - start_time)))) FROM backup_history
        WHERE status = 0 AND datadir_size > 0 AND start_time < '2024-07-01'
            AND end_time >= start_time + INTERVAL 1 SECOND"""
    )
    model_error = statistics.fmean(
        abs(math.log(predicted / actual)) for actual, predicted in scored_rows
    )
    baseline_error = statistics.fmean(
        abs(mean_log_secs - math.log(actual)) for actual, _ in scored_rows
    )
    assert model_error <= baseline_error / 2
    assert_same_rows(
        Store(spark, out).read("model_errors"),
        [(len(scored_rows), model_error, baseline_error)],
    )


def test_duration_model_avoids_leakage_and_handles_unseen_categories(spark, tmp_path):
    def make_timed_backup(uuid: str, day: str, minutes: int, **overrides) -> dict:
        return backup(
            uuid, day, end_time=utc(f"{day} 00:{minutes}"), datadir_size=9, **overrides
        )

    holdout = [
        make_timed_backup("quick", "2024-07-02", 11),
        make_timed_backup("slow", "2024-07-02", 59, compressor="new"),
    ]
    data_dir = write_fleet(
        tmp_path,
        backup_history=[make_timed_backup("known", "2024-06-01", 10), *holdout],
    )
    predictions_df = backups.backup_duration_model(spark, data_dir).select(
        "predicted_secs"
    )
    assert_same_rows(predictions_df, [(600.0,), (600.0,)])

    untrained_predictions_df = backups.backup_duration_model(
        spark, data_dir, score_from=date(2024, 1, 1)
    )
    assert (
        collect_sorted_rows(untrained_predictions_df, "predicted_secs") == [(None,)] * 3
    )
