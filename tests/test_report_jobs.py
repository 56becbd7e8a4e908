"""Tests for capacity and privilege job reports and scripts, and for the estimation jobs."""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections import defaultdict
from datetime import date
from decimal import Decimal
from random import Random

import pytest

from opsight.plans import capacity, grants, monitoring
from opsight.plans.defaults import BOOKINGS
from opsight.sources.store import Store
from tests import models
from tests.support.tables import (
    Tables,
    make_booking,
    make_catalog_entry,
    make_line_rows,
    collect_sorted_rows,
    read_stored_lines,
    utc,
    write_fleet,
)


def make_data_file_row(day: int, name: str, size_mib: int) -> dict:
    base_row = {"instance_id": 1, "listed_on": date(2024, 7, day)}
    return base_row | {"path": f"data/{name}.ibd", "size_bytes": size_mib * 2**20 + 1}


def test_key_headroom_prefers_snapshot_and_warns_about_skipped_checks(
    spark, tmp_path, out
):
    def make_entry(name: str, *columns: str) -> dict:
        column_defs = [
            {"name": c, "data_type": "bigint", "column_type": "unsigned"}
            for c in columns
        ]
        return make_catalog_entry(name, [], list(columns), column_list=column_defs)

    dump = ["CREATE TABLE `bookings` (", "  `booking_id` bigint", ");"]
    dump += [
        "CREATE TABLE `logins` (",
        "  `note` text,",
        "  `id` bigint unsigned",
        ");",
    ]
    dump += ["INSERT INTO `bookings` VALUES (900);"]
    dump += [f"INSERT INTO `logins` VALUES (1,{2**63}),(2,1.5),(3,{10**20}),(4);"]
    data = write_fleet(
        tmp_path,
        catalog_tables=[
            make_entry("shop.bookings", "booking_id", "venue_id"),
            make_entry("shop.logins", "id"),
            make_entry("shop.unseen", "id"),
            make_entry("mysql.user", "id"),
        ],
        bookings=[make_booking(7)],
        tool_lines=make_line_rows(
            [*dump, "-- Dump completed"], "shop.sql", kind="dump"
        ),
    )
    report = capacity.fleet_key_headroom(spark, data, out=out)
    assert collect_sorted_rows(
        report, "column_name", "source", "max_value", "percent_used"
    ) == [
        ("booking_id", "copy", 7, 0),
        ("id", "dump", 2**63, 50),
        ("venue_id", "copy", None, None),
    ]
    assert len(read_stored_lines(Store(spark, out), "headroom")) == 3
    assert sorted(read_stored_lines(Store(spark, out), "warnings")) == [
        "WARNING 1.shop.bookings: venue_id leads no index",
        "WARNING 1.shop.unseen: neither a copy nor a complete dump",
    ]


def test_reloading_a_day_overwrites_only_that_day(spark, tmp_path, out):
    initial_rows = [
        make_data_file_row(9, "shop/a", 1),
        make_data_file_row(10, "shop/a", 2),
        make_data_file_row(10, "shop/gone", 2),
    ]
    initial_rows += [
        make_data_file_row(9, "mysql/user", 1),
        make_data_file_row(9, "shop/sub/a", 1),
        initial_rows[0],
    ]
    reload_rows = [make_data_file_row(day, "shop/a", 5) for day in (9, 10)]
    reload_rows += [
        make_data_file_row(10, "tmp/a", 1),
        make_data_file_row(10, "shop/skipped", 1),
    ]
    capacity.growth_sample_load(
        spark, write_fleet(tmp_path / "a", file_listings=initial_rows), out=out
    )
    history = capacity.growth_sample_load(
        spark,
        write_fleet(tmp_path / "b", file_listings=reload_rows),
        out=out,
        day=date(2024, 7, 10),
        skip_schemas=("tmp",),
        skip_tables=("shop.skipped",),
    )
    assert collect_sorted_rows(history) == [
        (date(2024, 7, 9), 1, "shop", "a", 1),
        (date(2024, 7, 10), 1, "shop", "a", 5),
    ]
    report = capacity.schema_growth_report(
        spark, write_fleet(tmp_path / "empty"), out=out
    )
    assert collect_sorted_rows(report, "schema_name", "growth_mib") == [("shop", 4)]


def test_growth_report_distinguishes_unsampled_day_from_new_table(spark, tmp_path, out):
    listings = [
        make_data_file_row(9, "shop/a", 30),
        make_data_file_row(8, "shop/a", 20),
        make_data_file_row(2, "shop/b", 1),
    ]
    data = write_fleet(tmp_path, file_listings=listings)
    capacity.table_growth_report(
        spark, data, out=out, today=date(2024, 7, 9), modes=("percent",)
    )
    _, line = read_stored_lines(
        Store(spark, out), "growth_reports", "report_mode=percent"
    )
    assert line.split("\t") == [
        "1",
        "shop",
        "a",
        "30",
        "33.3%",
        "NULL",
        "N/A",
        "N/A",
        "N/A",
    ]
    with pytest.raises(ValueError, match="report modes"):
        capacity.table_growth_report(spark, data, modes=("ratio",))


def test_key_headroom_reports_and_auto_increment_scripts(spark, tmp_path, out):
    entry = make_catalog_entry(
        "shop.bookings", [], ["booking_id", "venue_id"], auto_increment=100
    )
    entry["column_list"] = [
        {"name": "booking_id", "data_type": "tinyint", "extra": "auto_increment"},
        {"name": "venue_id", "data_type": "int"},
    ]
    data = write_fleet(tmp_path, catalog_tables=[entry], bookings=[make_booking(99)])
    capacity.integer_key_headroom(spark, data, out=out)
    capacity.auto_increment_bump(spark, data, out=out, percent=Decimal(10))

    store = Store(spark, out)
    assert read_stored_lines(store, "headroom") == [
        "instance_id,column_name,data_type,is_unsigned,is_auto,type_limit,max_value,percent_used",
        "1,booking_id,tinyint,false,true,127,99,77.95",
    ]
    assert read_stored_lines(store, "warnings") == [
        "WARNING instance 1: venue_id leads no index and was not checked"
    ]
    bump_script = read_stored_lines(store, "bump_scripts", "instance_id=1")
    assert bump_script == ["ALTER TABLE shop.bookings AUTO_INCREMENT=111;"]


def test_privilege_scripts(spark, tmp_path, out):
    # Synthetic test account.
    account = "'web_app'@'192.0.2.%'"
    current_grants = [f"GRANT SELECT, DELETE, DROP ON `shop`.* TO {account}"]
    desired_grants = [f"GRANT UPDATE, SELECT, INSERT ON `shop`.* TO {account}"]
    lines = make_line_rows(current_grants, "current.sql") + make_line_rows(
        desired_grants, "wanted.sql"
    )
    data = write_fleet(
        tmp_path, tool_lines=[line | {"kind": "grants"} for line in lines]
    )

    grants.grants_sync(spark, data, out=out)
    assert read_stored_lines(Store(spark, out), "sync_scripts", "instance_id=1") == [
        f"GRANT INSERT, UPDATE ON `shop`.* TO {account};",
        f"REVOKE DELETE ON `shop`.* FROM {account};",
    ]
    cloned_grant = "GRANT SELECT, DELETE, DROP ON `shop`.* TO 'web_app'@'203.0.113.%';"
    for drop_old, script in [
        (False, [cloned_grant]),
        (True, [cloned_grant, f"DROP USER {account};"]),
    ]:
        grants.grants_rehost(spark, data, out=out, drop_old=drop_old)
        assert (
            read_stored_lines(Store(spark, out), "rehost_scripts", "instance_id=1")
            == script
        )


def test_corrupt_probe_affects_only_its_own_batch(spark, tmp_path):
    probes = [
        {"instance_id": 1, "device": "sda", "size_bytes": 1, "elapsed_us": elapsed}
        | {"issued_at": utc(f"2024-07-10 00:00:0{second}")}
        for second, elapsed in enumerate([2**63 - 1, 5, 6, 7])
    ]
    data = write_fleet(tmp_path, io_probes=probes)
    batches = monitoring.io_latency_batches(spark, data, batch_size=2)
    assert collect_sorted_rows(batches, "batch_no", "total_us", "min_us") == [
        (1, None, 5),
        (2, 13, 6),
    ]


def assert_estimates_are_close(spark, tables: Tables) -> None:
    exact = sorted(models.catalog.index_selectivity(tables))
    estimates = collect_sorted_rows(
        capacity.index_cardinality_estimate(spark, tables.folder)
    )
    assert [row[:4] for row in estimates] == [row[:4] for row in exact]
    for (_, index, _, row_count, estimate, _, usable), (
        *_,
        distinct_count,
        _,
        _,
    ) in zip(estimates, exact):
        assert abs(estimate - distinct_count) <= 0.05 * distinct_count + 2
        assert 1 <= estimate <= row_count
        assert usable == (
            index == "PRIMARY" or models.common.percent(estimate, row_count) >= 5
        )


def test_cardinality_estimates_are_within_tolerance(spark, fleet):
    assert_estimates_are_close(spark, fleet)


def test_high_cardinality_estimates_are_within_tolerance(spark, tmp_path):
    rng = Random(0)
    rows = [
        make_booking(key, customer_id=rng.randrange(30_000)) for key in range(60_000)
    ]
    entry = make_catalog_entry(
        "shop.bookings", BOOKINGS.columns, ["customer_id", "booking_id"]
    )
    data = write_fleet(tmp_path, bookings=rows, catalog_tables=[entry])
    assert_estimates_are_close(spark, Tables(data))


def test_latency_percentiles_are_within_rank_tolerance(spark, fleet):
    groups = defaultdict(list)
    for request in models.monitoring.get_completed_requests(fleet):
        hour = request.issued_at.replace(minute=0, second=0, microsecond=0)
        groups[hour, request.size_bytes].append(request.elapsed_us)

    report = collect_sorted_rows(monitoring.io_latency_percentiles(spark, fleet.folder))
    assert [row[:2] for row in report] == sorted(groups)
    for hour, size, count, max_latency, *estimates in report:
        latencies = sorted(groups[hour, size])
        assert (count, max_latency) == (len(latencies), latencies[-1])
        for quantile, estimate in zip([0.5, 0.95, 0.99], estimates, strict=True):
            assert estimate in latencies
            assert bisect_left(latencies, estimate) <= (quantile + 0.001) * count + 1
            assert bisect_right(latencies, estimate) >= (quantile - 0.001) * count - 1
