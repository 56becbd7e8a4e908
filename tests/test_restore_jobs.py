"""Tests for restoring a small table from its snapshot and a binlog."""

from __future__ import annotations

from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from opsight.operators.tables import ApplicationTable
from opsight.plans import restores
from opsight.sources.store import Store
from tests.support.fixtures import stopped_before_commit_of
from tests.support.tables import (
    backup,
    make_catalog_entry,
    instance,
    make_line_rows,
    collect_sorted_rows,
    read_stored_lines,
    utc,
    write_fleet,
)

SEATS = ApplicationTable(
    "hall",
    "seats",
    {"guest": "string", "row": "string", "seat": "int"},
    key=["row", "seat"],
)


def transaction(
    time: str, end: int, operation: str, **row_images: list[str]
) -> list[str]:
    lines = ["BEGIN", f"### {operation} `hall`.`seats`"]
    for clause, values in row_images.items():
        lines += [
            f"### {clause}",
            *(f"###   @{n}={value}" for n, value in enumerate(values, 1)),
        ]
    return [
        *lines,
        f"#{time} server id 1  end_log_pos {end} \tXid = {end}",
        "COMMIT/*!*/;",
    ]


@pytest.fixture
def data(tmp_path) -> str:
    """Write a snapshot and a binlog with a key update (Ann), an invalid insert and a delete (Bo)."""
    ann = ["'Ann'", "'A'", "1"]
    ann_updated = ["'Ann'", "'A'", "3"]
    bo = ["'Bo'", "'A'", "2"]
    log = [
        *transaction("240709  8:00:00", 10, "DELETE FROM", WHERE=bo),
        *transaction("240709  9:00:00", 20, "UPDATE", WHERE=ann, SET=ann_updated),
        *transaction(
            "240709 10:00:00", 30, "INSERT INTO", SET=["'Cy'", "'A'", "'aisle'"]
        ),
        *transaction("240710  7:30:00", 40, "DELETE FROM", WHERE=bo),
    ]
    snapshot_position = {"file": "db.000001", "pos": 10}
    sources = [
        instance(1, snapshot_log=snapshot_position),
        instance(2, snapshot_log=snapshot_position),
    ]
    samples = [
        {
            "instance_id": replica,
            "probe": "replica",
            "run_id": 1,
            "sampled_at": utc("2024-07-10"),
        }
        | {"sql_log": {"file": "db.000001", "pos": pos}}
        for replica, pos in [(3, 25), (4, 5)]
    ]
    snapshot = {"instance_id": [1, 1], "guest": ["Ann", "Bo"], "row": ["A", "A"]}
    seats = pa.table(snapshot | {"seat": pa.array([1, 2], pa.int32())})
    pq.write_table(seats, tmp_path / "seats.parquet")
    return write_fleet(
        tmp_path,
        instances=[*sources, instance(3, source_id=1), instance(4, source_id=2)],
        binlog_lines=make_line_rows(log, "db.000001"),
        monitor_samples=samples,
    )


def test_restore_is_visible_only_after_commit(spark, data, out):
    options = {"out": out, "table": SEATS, "point": "2024-07-10 07:30:00"}
    with stopped_before_commit_of("restored"):
        restores.point_in_time_restore(spark, data, **options)
    assert "restored" not in Store(spark, out)

    restored = restores.point_in_time_restore(spark, data, **options)
    assert collect_sorted_rows(restored) == [(1, "Ann", "A", 3), (1, "Bo", "A", 2)]
    quarantined = Store(spark, out).read("quarantine")
    assert collect_sorted_rows(quarantined, "after_values") == [(["Cy", "A", "aisle"],)]


@pytest.mark.parametrize(
    "point", ["yesterday", "2024-02-30 00:00:00", "2031-01-01 00:00:00"]
)
def test_invalid_restore_point_is_rejected(spark, data, point):
    with pytest.raises(ValueError):
        restores.point_in_time_restore(spark, data, point=point)


def test_restore_point_before_snapshot_is_reported_as_unreachable(spark, data, out):
    restores.point_in_time_restore(
        spark, data, out=out, table=SEATS, point="2020-01-01 00:00:00"
    )
    unreachable = collect_sorted_rows(
        Store(spark, out).read("unreachable"), "instance_id", "outcome"
    )
    assert unreachable == [
        (1, "too_early"),
        *((instance_id, "unknown_copy") for instance_id in (2, 3, 4)),
    ]


@pytest.mark.parametrize(
    ("point", "outcome"),
    [
        ("2024-07-09 08:00:00", "too_early"),
        ("2024-07-09 08:00:01", "reachable"),
        ("2024-07-10 07:30:01", "reachable"),
        ("2024-07-10 07:30:02", "not_available"),
    ],
)
def test_snapshot_recovery_window_boundaries(spark, data, point, outcome):
    result = restores.restore_copy_reach(spark, data, point=utc(point))
    assert collect_sorted_rows(result.filter("instance_id = 1"), "outcome") == [
        (outcome,)
    ]


def test_conflict_detection_accounts_for_earlier_changes(spark, data, out):
    ann = ["'Ann'", "'A'", "1"]
    bo = ["'Bo'", "'A'", "2"]
    null_guest = ["NULL", "'A'", "2"]
    cases = [
        ("clean", "UPDATE", {"WHERE": bo, "SET": null_guest}),
        ("drifted", "UPDATE", {"WHERE": bo, "SET": null_guest}),
        ("clean", "UPDATE", {"WHERE": null_guest, "SET": null_guest}),
        ("duplicate_key", "UPDATE", {"WHERE": ann, "SET": bo}),
        ("missing_row", "DELETE FROM", {"WHERE": ann}),
        ("bad_image", "INSERT INTO", {"SET": ["'Di'", "NULL", "4"]}),
    ]
    log = sum(
        (
            transaction("240709  9:00:00", 9, operation, **row_images)
            for _, operation, row_images in cases
        ),
        [],
    )
    write_fleet(
        Path(data),
        instances=[instance(snapshot_log={"file": "db.1", "pos": 4})],
        binlog_lines=make_line_rows(log, "db.1"),
        catalog_tables=[make_catalog_entry("hall.seats", SEATS.columns, SEATS.key)],
    )
    result = restores.replay_conflict_check(spark, data, out=out, tables=(SEATS,))
    assert [row[1] for row in collect_sorted_rows(result, "line_no", "outcome")] == [
        row[0] for row in cases
    ]
    aborts = Store(spark, out).read("aborts")
    assert collect_sorted_rows(aborts, "row_key", "outcome") == [
        ("A:1", "duplicate_key")
    ]
    assert Store(spark, out).read("conflicts").count() == 4


def test_restore_to_position_reports_position_reached(spark, data, out):
    restored = restores.restore_to_position(spark, data, out=out, table=SEATS)
    assert collect_sorted_rows(restored, "guest", "seat") == [("Ann", 3), ("Bo", 2)]
    assert collect_sorted_rows(
        Store(spark, out).read("positions"), "instance_id", "position.pos"
    ) == [(1, 20)]
    assert collect_sorted_rows(
        Store(spark, out).read("unreachable"), "instance_id"
    ) == [(2,)]


def test_layered_restore_writes_one_partition_per_delta(spark, data, out):
    snapshot = restores.layered_delta_restore(
        spark, data, out=out, table=SEATS, full_only=True
    )
    assert collect_sorted_rows(snapshot, "guest", "seat", "layer") == [
        ("Ann", 1, "full"),
        ("Bo", 2, "full"),
    ]

    restored = restores.layered_delta_restore(spark, data, out=out, table=SEATS)
    assert collect_sorted_rows(restored, "guest", "seat", "layer") == [
        ("Ann", 3, "daily")
    ]
    [folder] = Store(spark, out).folders("deltas")
    partitions = sorted(path.name for path in Path(folder).glob("delta=*"))
    assert partitions == ["delta=daily-2024-07-09-00", "delta=hourly-2024-07-10-07"]


def test_each_restore_request_gets_a_plan_or_rejection_reason(spark, tmp_path, out):
    history = [
        backup(
            "full", "2024-07-01", bulocation="/b/full", binlog_last_ts=utc("2024-07-01")
        ),
        backup("incr", "2024-07-02", 1, bulocation="/b/incr", ref_full_backup="full"),
    ]
    targets = [
        ("incr", None),
        ("gone", None),
        ("full", "2024-06-01 00:00:00"),
        ("full", "soon"),
    ]
    requests = [
        {"backup_id": backup_id, "point": point} for backup_id, point in targets
    ]
    instances = [instance(restore_requests=requests)]
    data = write_fleet(tmp_path, backup_history=history, instances=instances)
    restores.restore_chain_plan(spark, data, out=out)

    store = Store(spark, out)
    plan = read_stored_lines(store, "plans", "instance_id=1/request_no=1")
    assert plan == [
        "uuid,step_no,level,bulocation",
        "full,1,0,/b/full",
        "incr,2,1,/b/incr",
    ]
    reasons = collect_sorted_rows(
        store.read("refused_requests"), "request_no", "reason"
    )
    assert reasons == [(2, "bad_backup"), (3, "too_early"), (4, "malformed")]
