"""Tests for the persisted state and options of the log and status dump jobs."""

from __future__ import annotations

from datetime import date

import pytest

from opsight.plans import engine_status, logs, replication
from opsight.sources.store import Store
from tests import models
from tests.support.fixtures import stopped_before_commit_of
from tests.support.tables import (
    assert_same_rows,
    create_df,
    instance,
    make_line_rows,
    collect_sorted_rows,
    read_stored_lines,
    utc,
    write_fleet,
)

# Synthetic status dump with one transaction holding locks and two in lock wait.
STATUS = """---TRANSACTION 1, ACTIVE 45 sec
2 lock struct(s), 9 row lock(s)
MySQL thread id 11, OS thread handle 1, query id 1 host batch
---TRANSACTION 2, ACTIVE 12 sec
LOCK WAIT 2 lock struct(s), 1 row lock(s)
MySQL thread id 12, OS thread handle 2, query id 2 host batch updating
UPDATE t SET a = 1
---TRANSACTION 3, ACTIVE 4 sec
LOCK WAIT 2 lock struct(s), 1 row lock(s)
MySQL thread id 13, OS thread handle 3, query id 3 host web_app updating
UPDATE t SET a = 2"""
DUMP = {"instance_id": 1, "sampled_at": utc("2024-07-10 11:00:00"), "body": STATUS}


def test_delete_tracker_processes_each_stable_file_exactly_once(spark, tmp_path, out):
    table_map = (
        "#240710  1:00:00 server id 1  end_log_pos 9 \tTable_map: `shop`.`members`"
    )
    rows, listings = [], []
    for number, modified_time in [(1, "11:00"), (2, "11:55")]:
        log = [
            "# DELETE FROM members",
            f"# DELETE FROM members WHERE id = {number}",
            table_map,
        ]
        rows += make_line_rows(log, f"db.{number}")
        file_entry = {
            "path": f"logs/db.{number}",
            "modified_at": utc(f"2024-07-10 {modified_time}"),
        }
        listings.append({"instance_id": 1, "listed_on": date(2024, 7, 10)} | file_entry)
    instances = [instance(tracked_tables=["shop.members"])]
    data_dir = write_fleet(tmp_path, instances=instances, file_listings=listings)

    def run_tracker(time: str) -> list[tuple]:
        lines_df = create_df(spark, "binlog_lines", rows)
        now = utc(f"2024-07-10 {time}")
        return collect_sorted_rows(
            logs.delete_tracker(spark, data_dir, lines_df, out=out, now=now),
            "where_condition",
        )

    with stopped_before_commit_of("deletions"):
        run_tracker("12:00")
    assert run_tracker("12:00") == [("id = 1",)]
    assert run_tracker("12:05") == [("id = 1",), ("id = 2",)]
    quarantined = collect_sorted_rows(
        Store(spark, out).read("quarantine"), "file_name", "line_no"
    )
    assert quarantined == [("db.1", 1), ("db.2", 1)]


def test_thread_split_groups_lines_by_thread_and_is_idempotent(spark, out):
    log = [
        "banner",
        "\t\t     7 Query\tSELECT",
        "  1",
        "\t\t     8 Quit\t",
        "\t\t     7 Quit\t",
    ]
    lines_df = create_df(spark, "general_log_lines", make_line_rows(log, "general.log"))
    for _ in range(2):
        logs.general_log_thread_split(spark, lines_df, out=out)
    [threads_dir] = Store(spark, out).folders("threads")
    stored_df = spark.read.parquet(f"{threads_dir}/instance_id=1")
    rows_in_file_order = stored_df.select(
        "thread_id", "thread_line_no", "line"
    ).collect()
    assert rows_in_file_order == [
        (7, 1, log[1]),
        (7, 2, log[2]),
        (7, 3, log[4]),
        (8, 1, log[3]),
    ]


def test_warm_up_script_is_read_only(spark, tmp_path, out):
    records = [
        "Init DB\tshop",
        "Query\tSELECT 'for update;'",
        "Query\tSELECT a FROM t FOR UPDATE",
    ]
    records += [
        "Query\tSELECT 1; DROP TABLE t",
        "Query\tDELETE FROM t",
        "Query\tselect 2",
    ]
    lines = make_line_rows(
        [f"\t\t     7 {record}" for record in records], "general.log"
    )
    logs.warm_up_workload(
        spark, write_fleet(tmp_path, general_log_lines=lines), out=out
    )
    script = read_stored_lines(Store(spark, out), "warm_up_scripts", "instance_id=1")
    assert script == ["USE `shop`; SELECT 'for update;';", "USE `shop`; select 2;"]


def test_warm_up_workload_excludes_selects_with_side_effects(spark, tmp_path):
    # The unsafe statements are synthetic test inputs.
    unsafe = [
        '"\'"; DROP TABLE t; SELECT "\'"',
        "`'`; DROP TABLE t; SELECT `'`",
        '"open',
    ]
    unsafe += [
        "GET_LOCK('a', 9)",
        "NEXTVAL(s)",
        "SLEEP (999)",
        "`sleep`(9)",
        "shop . count(1)",
    ]
    unsafe += [
        "NEXT VALUE FOR s",
        "@a := 1",
        "1 \\! ls",
        "écount(1)",
        "max(BENCHMARK(9, 1))",
    ]
    safe = ['COUNT(*), "it\'s;" FROM `a;b` WHERE a IN (1, 2) AND (b=(1))', "'SLEEP(1)'"]
    lines = make_line_rows(
        [f"\t\t     7 Query\tSELECT {text}" for text in unsafe + safe], "general.log"
    )
    workload_df = logs.warm_up_workload(
        spark, write_fleet(tmp_path, general_log_lines=lines)
    )
    assert_same_rows(
        workload_df.select("statement"), [(f"SELECT {text};",) for text in safe]
    )


def test_statement_digest_and_error_watch_apply_filters(spark, messy):
    expected_selects = [
        row for row in models.general_logs.statement_digest(messy) if row[-1]
    ]
    assert_same_rows(
        logs.statement_digest(spark, messy.folder, starting_with="Select"),
        expected_selects,
    )

    titles = ("LATEST DETECTED DEADLOCK",)
    expected_deadlocks = [
        row
        for row in models.engine_status.engine_error_watch(messy)
        if row[1] in titles
    ]
    errors_df = engine_status.engine_error_watch(spark, messy.folder, titles=titles)
    assert_same_rows(errors_df, expected_deadlocks)


def test_engine_errors_are_deduplicated_across_runs(spark, messy, out):
    engine_status.engine_error_watch(spark, messy.folder, out=out)
    assert engine_status.engine_error_watch(spark, messy.folder, out=out).isEmpty()

    store = Store(spark, out)
    assert_same_rows(
        store.read("errors"), models.engine_status.engine_error_watch(messy)
    )
    failed_fetches = {
        (d.instance_id, d.sampled_at) for d in messy["status_dumps"] if not d.body
    }
    assert_same_rows(store.read("failed_fetches"), failed_fetches)


def test_snapshots_are_deduplicated_and_zero_threshold_disables_trigger(
    spark, tmp_path, out
):
    data_dir = write_fleet(tmp_path, status_dumps=[DUMP, DUMP])

    def collect_triggers(**thresholds) -> list[tuple]:
        snapshots_df = engine_status.lock_wait_snapshots(
            spark, data_dir, out=out, **thresholds
        )
        return collect_sorted_rows(snapshots_df, "by_time", "by_count")

    assert collect_triggers(wait_secs=0, wait_count=0) == []
    assert collect_triggers(wait_secs=0, wait_count=2) == [(False, True)]
    assert collect_triggers(wait_secs=12, wait_count=0) == [(True, False)]
    assert collect_sorted_rows(Store(spark, out).read("snapshots"), "body") == [
        (STATUS,)
    ]


def test_transaction_monitor_applies_filters_and_sort_order(spark, tmp_path):
    data_dir = write_fleet(tmp_path, status_dumps=[DUMP])
    transactions_df = engine_status.transaction_monitor(
        spark, data_dir, filters=("locking", "user"), user="batch", oldest_first=False
    )
    assert collect_sorted_rows(transactions_df, "list_position", "trx_id") == [
        (1, "2"),
        (2, "1"),
    ]
    with pytest.raises(ValueError, match="filters"):
        engine_status.transaction_monitor(spark, data_dir, filters=("sleeping",))


def test_include_idle_assigns_runtime_levels_to_idle_transactions(spark):
    dumps_df = create_df(spark, "status_dumps", [DUMP])
    report_df = engine_status.status_sample_report(spark, dumps_df, include_idle=True)
    runtime_levels = collect_sorted_rows(report_df, "trx_id", "runtime_level")
    assert runtime_levels == [
        ("1", "RT_CRITICAL"),
        ("2", "RT_CRITICAL"),
        ("3", "RT_WARNING"),
    ]


def test_kill_candidates_validates_limit_and_writes_kill_log(spark, tmp_path, out):
    data_dir = write_fleet(tmp_path, status_dumps=[DUMP])
    for limit in (29, 1_801):
        with pytest.raises(ValueError, match="kill limit"):
            engine_status.kill_candidates(spark, data_dir, limit_secs=limit)
    engine_status.kill_candidates(spark, data_dir, out=out, limit_secs=44)
    assert read_stored_lines(Store(spark, out), "kill_log") == [
        "2024-07-10 11:00:00 instance 1: KILL 11 "
        "(transaction 1 of batch, RUNNING for 45 seconds, 9 row locks)"
    ]


def test_capture_threshold_is_clamped_to_at_least_25_ms(spark, messy, out):
    replication.slow_apply_capture(spark, messy.folder, out=out, min_ms=1)
    assert_same_rows(
        Store(spark, out).read("captures"), models.binlogs.slow_apply_capture(messy)
    )


def test_matched_binlog_position_generates_repoint_command(spark, tmp_path, out):
    commit_template = "#240710  1:00:00 server id 1  end_log_pos {} \tXid = 5"
    lines = make_line_rows([commit_template.format(90)], "a.1", 1) + make_line_rows(
        [commit_template.format(40)], "b.7", 2
    )
    replica_status = {
        "sql_log": {"file": "a.1", "pos": 90},
        "sampled_at": utc("2024-07-10"),
    }
    data_dir = write_fleet(
        tmp_path,
        instances=[instance(1), instance(2), instance(3, source_id=1)],
        binlog_lines=lines,
        monitor_samples=[
            {"instance_id": 3, "probe": "replica", "run_id": 1} | replica_status
        ],
    )
    replication.replica_repoint(spark, data_dir, out=out, port=3307)
    expected_command = (
        "CHANGE MASTER TO MASTER_HOST='db2.example', MASTER_PORT=3307, "
        "MASTER_LOG_FILE='b.7', MASTER_LOG_POS=40;"
    )
    assert collect_sorted_rows(Store(spark, out).read("repoint_commands")) == [
        (3, 2, expected_command)
    ]
