"""Edge case tests for reports, using small synthetic inputs and hand-calculated results."""

from __future__ import annotations

from datetime import timedelta
from decimal import Decimal

import pytest

from opsight.plans import backups, capacity, monitoring, replication, restores
from tests.models.common import NOW
from tests.support.tables import (
    assert_same_rows,
    backup,
    make_booking,
    make_catalog_entry,
    instance,
    collect_sorted_rows,
    utc,
    write_fleet,
)


@pytest.fixture
def run(spark, tmp_path):
    return lambda job, **tables: job(spark, write_fleet(tmp_path, **tables))


def sample(probe: str, instance_id: int = 1, minute: int = 0, **overrides) -> dict:
    key = {"instance_id": instance_id, "probe": probe, "run_id": 1}
    return key | {"sampled_at": NOW + timedelta(minutes=minute - 60)} | overrides


def at(log_number: int, offset: int | None = 4) -> dict:
    return {"file": f"db.{log_number:06d}", "pos": offset}


def collect_ordered_values(df, *columns: str) -> list[tuple]:
    """Collect rows sorted by the first column, omitting that column from the result."""
    return [row[1:] for row in collect_sorted_rows(df, *columns)]


def test_heartbeat_becomes_stale_at_480_seconds(run):
    ages = {2: 479.9, 3: 480, 4: -1.5}
    heartbeats = [
        sample("replica", n, heartbeat_at=NOW - timedelta(seconds=ages[n]))
        for n in ages
    ]
    instances = [
        instance(1),
        *(instance(instance_id, source_id=1) for instance_id in (2, 3, 4, 5)),
    ]
    result = run(
        replication.heartbeat_staleness, instances=instances, monitor_samples=heartbeats
    )
    expected = [(2, 479, False), (3, 480, True), (4, -1, False), (5, None, True)]
    assert collect_sorted_rows(result, "instance_id", "delay_secs", "stale") == expected


def test_lag_in_bytes_is_unknown_across_files(run):
    samples = [
        sample(
            "replica", 1, source_log=at(7, 900), io_log=at(7, 500), sql_log=at(5, 100)
        ),
        sample(
            "replica", 2, source_log=at(7, 10), io_log=at(8, 50), sql_log=at(8, None)
        ),
    ]
    result = run(replication.replication_lag, monitor_samples=samples * 2).drop(
        "sampled_at"
    )
    assert collect_sorted_rows(result) == [(1, 0, 400, 2, None), (2, -1, -40, 0, None)]


def test_throttle_truncates_latency_before_checking_pause_threshold(run):
    latencies = [600.5, 601, float("nan"), 700, 600.9, 0]
    samples = [
        sample("latency", 1, n, latency_secs=secs) for n, secs in enumerate(latencies)
    ]
    result = run(replication.schema_change_throttle, monitor_samples=samples)
    assert collect_ordered_values(
        result, "sampled_at", "worst_latency", "event", "signal"
    ) == [
        (600, "running", None),
        (601, "paused", "stop"),
        (700, "paused", None),
        (600, "resumed", "continue"),
        (0, "running", None),
    ]


def test_connection_warning_threshold_is_80_percent_rounded_down(run):
    readings = enumerate([(119, 151), (120, 151), (151, 151), (5, 0), (None, 10)])
    samples = [
        sample("connections", n, reading=count, ceiling_value=limit)
        for n, (count, limit) in readings
    ]
    result = run(monitoring.connection_limit_check, monitor_samples=samples)
    assert collect_ordered_values(result.drop("sampled_at")) == [
        (120, 78, "OK", 0),
        (120, 79, "WARNING", 1),
        (120, 100, "CRITICAL", 2),
        *[(None, None, "UNKNOWN", 3)] * 2,
    ]


def test_alter_eta_is_truncated_before_scaling(run):
    readings = enumerate([0, 100, None, 400, 400, 601])
    samples = [
        sample("alter", 1, n, reading=row_count, ceiling_value=600)
        for n, row_count in readings
    ]
    result = run(monitoring.alter_progress_eta, monitor_samples=samples)
    assert collect_ordered_values(result.drop("instance_id", "run_id")) == [
        (0, None, None),
        (Decimal("16.66"), 100, None),
        (Decimal("66.66"), 300, Decimal("39.60")),
        (Decimal("66.66"), 0, None),
        (Decimal("100.16"), 201, None),
    ]


def make_disk_probes() -> list[dict]:
    requests = [("sda", "04:59", 100), ("sda", "05:00", 300), ("sdb", "05:00", 800)]
    return [
        {"instance_id": 1, "device": device, "elapsed_us": elapsed, "size_bytes": 12}
        | {"issued_at": utc(f"2024-07-10 00:{time}")}
        for device, time, elapsed in [*requests, *requests, ("sdb", "05:01", None)]
    ]


def test_volume_group_averages_over_requests_not_devices(run):
    combined_stats = (3, 1200, 2500.0, 30000.0, 100, 400.0, 800, (260000 / 3) ** 0.5)
    expected = [
        (
            1,
            "device",
            "(none)",
            "sda",
            "1/2",
            2,
            400,
            5000.0,
            60000.0,
            100,
            200.0,
            300,
            100.0,
        ),
        (
            1,
            "device",
            "(none)",
            "sdb",
            "2/2",
            1,
            800,
            1250.0,
            15000.0,
            800,
            800.0,
            800,
            0.0,
        ),
        (1, "group", "(none)", "*", None, *combined_stats),
        (1, "instance", "*", "*", None, *combined_stats),
    ]
    assert_same_rows(
        run(monitoring.io_array_report, io_probes=make_disk_probes()), expected
    )


def test_latency_windows_align_to_clock_boundaries(run):
    result = run(monitoring.io_latency_periods, io_probes=make_disk_probes())
    first_window = utc("2024-07-10 00:00")
    second_window = utc("2024-07-10 00:05")
    expected = [
        ("sda", first_window, 1, 100),
        ("sda", second_window, 1, 300),
        ("sdb", second_window, 1, 800),
    ]
    assert (
        collect_sorted_rows(result, "device", "window_start", "requests", "total_us")
        == expected
    )


def make_log_backup(
    uuid: str, day: int, first_log: int, last_log: int, **overrides
) -> dict:
    binlog_range = {
        "binlog_first": at(first_log)["file"],
        "binlog_last": at(last_log)["file"],
    }
    return backup(uuid, f"2024-07-0{day}", 3, **binlog_range, **overrides)


def test_adjacent_and_nested_binlog_ranges_leave_no_gap(run):
    history = [
        make_log_backup("a", 1, 1, 9),
        make_log_backup("b", 2, 2, 3),
        make_log_backup("c", 3, 10, 11),
    ]
    history += [
        make_log_backup("failed", 4, 12, 13, status=1),
        make_log_backup("reversed", 4, 13, 12),
    ]
    history += [make_log_backup("later", 6, 14, 20), make_log_backup("next", 5, 14, 14)]
    result = run(backups.binlog_backup_gaps, backup_history=history)
    assert collect_sorted_rows(result) == [(1, 12, 13, 2, "next")]


def test_point_in_time_backup_listing(run):
    history = [
        backup(
            "full",
            "2024-07-01",
            binlog_file="db.7",
            binlog_position="40",
            binlog_last_ts=NOW,
        ),
        make_log_backup(
            "logs", 2, 7, 12, binlog_last_ts=NOW, status=None, runtime_id=5
        ),
        backup("crashed", "2024-07-03", 1, status=None, runtime_id=4),
    ]
    tables = {"backup_history": history, "instances": [instance(active_runtime_id=5)]}
    assert collect_sorted_rows(run(backups.backup_binlog_listing, **tables)) == [
        ("crashed", 1, 3, False, None, None, None, "failed"),
        ("full", 1, 2, True, "db.7:40", None, NOW, "succeeded"),
        ("logs", 1, 1, False, "", "000007-000012", NOW, "running"),
    ]


def make_two_backup_generations() -> list[dict]:
    attributes = {"encryptor": "cat", "compressor": "gzip"}
    attributes |= {"binlog_file": "db.7", "binlog_position": "4"}
    return [
        backup("old", "2024-07-01", end_time=NOW),
        backup("new", "2024-07-02", end_time=NOW, gtid_binlog_pos="", **attributes),
        backup("of old", "2024-07-03", 1, ref_full_backup="old"),
        backup("of new", "2024-07-04", 1, ref_full_backup="new", encryptor=""),
        backup("broken", "2024-07-05", status=1),
    ]


def test_returns_latest_valid_backups(run):
    result = run(
        backups.backup_latest_valid, backup_history=make_two_backup_generations()
    )
    columns = ["uuid", "encrypted", "compressed", "replication_info", "restore_default"]
    assert collect_sorted_rows(result, *columns) == [
        ("new", False, True, "position db.7:4, GTID N/A", True),
        ("of new", None, None, None, False),
    ]


def test_incomplete_backup_does_not_count_as_last_full(run):
    result = run(
        backups.backups_since_last_full, backup_history=make_two_backup_generations()
    )
    expected_uuids = ["broken", "of new", "of old", "new"]
    assert collect_sorted_rows(result, "list_position", "uuid") == list(
        enumerate(expected_uuids, 1)
    )


def test_restore_drill_uses_latest_valid_full_backup_and_its_incrementals(run):
    result = run(
        restores.restore_drill_plan, backup_history=make_two_backup_generations()
    )
    assert collect_sorted_rows(result, "step_no", "uuid") == [(1, "new"), (2, "of new")]


def test_restore_request_matches_only_backups_from_same_instance(run):
    instances = [
        instance(instance_id, restore_requests=[{"backup_id": "new"}])
        for instance_id in (1, 2)
    ]
    tables = {"backup_history": make_two_backup_generations(), "instances": instances}
    result = run(restores.requested_backup_attributes, **tables)
    assert collect_ordered_values(result, "instance_id", "known", "compressed") == [
        (True, True),
        (False, None),
    ]


def test_preflight_reports_first_failing_check(run):
    disk_usage = {1: 80, 2: 81, 3: 100, 4: None}
    tools = {1: "mariabackup", 2: "xtrabackup", 3: "mariabackup", 4: "mariabackup"}
    result = run(
        backups.backup_preflight_check,
        instances=[instance(1), instance(2), instance(3), instance(4, source_id=1)],
        monitor_samples=[
            sample("disk", instance_id, reading=disk_usage[instance_id])
            for instance_id in disk_usage
        ],
        backup_history=[
            backup(f"b{n}", "2024-07-01", instance_id=n, backup_tool=tools[n])
            for n in tools
        ],
    )
    assert [outcome for *_, outcome in collect_sorted_rows(result)] == [
        *["ok"] * 4,
        *["low_disk", "no_base", "ok", "ok"],
        *["disk_full"] * 4,
        *["stale_replica"] * 3 + ["ok"],
    ]


def listing(path: str, days_ago: int = 0, **overrides) -> dict:
    day = (NOW - timedelta(days=days_ago)).date()
    return {"instance_id": 1, "listed_on": day, "path": path} | overrides


def test_compression_plan_selects_binlogs_before_slowest_replica_position(run):
    ages = {999_998: 61, 999_999: 60, 1_000_000: 61, 1_000_001: 61}
    logs = [
        listing(
            f"logs/db.{n}",
            content_type="binlog",
            modified_at=NOW - timedelta(minutes=ages[n]),
        )
        for n in ages
    ]
    result = run(
        replication.binlog_compression_plan,
        file_listings=logs,
        instances=[
            instance(1),
            instance(2, source_id=1, uploaded_log_file="db.1000001"),
        ],
        monitor_samples=[sample("replica", 2, io_log=at(5))],
    )
    assert collect_sorted_rows(result, "log_number") == [(999_998,), (1_000_000,)]


def test_growth_forecast_requires_seven_days_and_clamps_at_zero(run):
    def make_history(
        table: str, current_mib: int, daily_growth_mib: int, day_offsets: list[int]
    ) -> list[dict]:
        sizes = {
            days_ago: (current_mib - daily_growth_mib * days_ago) * 2**20
            for days_ago in day_offsets
        }
        return [
            listing(f"data/shop/{table}.ibd", days_ago, size_bytes=sizes[days_ago])
            for days_ago in day_offsets
        ]

    sample_days = [0, 1, 2, 3, 4, 5, 20]
    rows = (
        make_history("a", 100, 2, sample_days)
        + make_history("b", 10, -1, sample_days)
        + make_history("c", 5, 0, sample_days[:6])
    )
    result = run(capacity.table_growth_forecast, file_listings=rows)
    assert_same_rows(
        result, [(1, "shop", "a", 7, 2.0, 160.0), (1, "shop", "b", 7, -1.0, 0.0)]
    )


def test_table_sizes_round_half_up_and_sort_nulls_last(run):
    sizes = {"shop.bookings": 2**27, "crm.tags": 2**27, "mysql.user": None}
    entries = [
        make_catalog_entry(name, [], [], data_length=sizes[name], index_length=0)
        for name in sizes
    ]
    result = run(
        capacity.largest_tables,
        catalog_tables=entries,
        bookings=[make_booking(1), make_booking(2)],
    )
    assert collect_ordered_values(
        result, "rank_no", "table_name", "size_gib", "counted_rows"
    ) == [
        ("tags", Decimal("0.13"), None),
        ("bookings", Decimal("0.13"), 2),
        ("user", None, None),
    ]
