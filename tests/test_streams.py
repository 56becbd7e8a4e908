"""Tests that streams match batch results across micro-batches, duplicates, restarts and a crash."""

from __future__ import annotations

from datetime import timedelta
from functools import partial
from pathlib import Path
from random import Random

import pytest

from opsight.sources.inbox import write_to_inbox
from opsight.sources.log_files import read_log_folder
from opsight.sources.store import Store
from opsight.streaming import (
    binlogs,
    io_latency,
    progress,
    status_dumps,
    throttle,
    warm_up,
)
from opsight.streaming.text_logs import stream_log_ingest
from tests import models
from tests.models import common
from tests.support.fixtures import stopped_before_commit_of
from tests.support.tables import (
    Tables,
    assert_same_rows,
    create_df,
    collect_sorted_rows,
    utc,
    write_fleet,
)


def by_time(rows: list[dict]) -> list[list[dict]]:
    return [[row] for row in sorted(rows, key=lambda row: row["sampled_at"])]


def as_shipped(rows: list[dict]) -> list[list[dict]]:
    return [[row] for row in rows]


def files_in_log_order(rows: list[dict]) -> list[list[dict]]:
    rows_by_file = {}
    for row in sorted(rows, key=lambda row: common.log_order(row["file_name"])):
        rows_by_file.setdefault((row["instance_id"], row["file_name"]), []).append(row)
    return list(rows_by_file.values())


def files_last_first(rows: list[dict]) -> list[list[dict]]:
    return files_in_log_order(rows)[::-1]


def run_with_duplicates_and_crash(
    spark, stream, table: str, record_groups: list[list[dict]], out: str
):
    """Stream record groups in thirds with duplicates, crashing and retrying the second batch."""
    rng = Random(0)
    inbox = f"{out}-inbox"
    batch_size = len(record_groups) // 3 + 1
    for start in range(0, len(record_groups), batch_size):
        batch = record_groups[start : start + batch_size] + rng.sample(
            record_groups[:start], start // 3
        )
        write_to_inbox(
            create_df(spark, table, [row for group in batch for row in group]), inbox
        )
        if start == batch_size:
            with stopped_before_commit_of(None):
                stream(inbox, out)
        result = stream(inbox, out)
    return result


@pytest.mark.parametrize(
    ("stream", "table", "arrange", "model"),
    [
        (
            status_dumps.stream_engine_errors,
            "status_dumps",
            by_time,
            models.engine_status.engine_error_watch,
        ),
        (
            status_dumps.stream_transaction_alerts,
            "status_dumps",
            as_shipped,
            models.engine_status.stream_transaction_alerts,
        ),
        (
            io_latency.stream_io_latency,
            "io_probes",
            as_shipped,
            models.monitoring.stream_io_latency,
        ),
        (
            progress.stream_change_progress,
            "monitor_samples",
            by_time,
            models.monitoring.stream_change_progress,
        ),
        (
            throttle.stream_throttle_signals,
            "monitor_samples",
            by_time,
            models.monitoring.stream_throttle_signals,
        ),
        (
            warm_up.stream_buffer_warm,
            "monitor_samples",
            by_time,
            models.monitoring.buffer_warm_detection,
        ),
    ],
)
def test_sample_streams_match_reference_models(
    spark, messy, out, stream, table, arrange, model
):
    record_groups = arrange(messy.records(table))
    result = run_with_duplicates_and_crash(
        spark, partial(stream, spark), table, record_groups, out
    )
    assert_same_rows(result, model(messy))


@pytest.mark.parametrize(
    ("stream", "arrange", "model"),
    [
        (
            binlogs.stream_delete_tracker,
            files_last_first,
            models.binlogs.delete_tracker,
        ),
        (
            binlogs.stream_binlog_apply,
            files_in_log_order,
            models.binlogs.stream_binlog_apply,
        ),
    ],
)
def test_binlog_streams_match_reference_models(
    spark, messy, out, stream, arrange, model
):
    record_groups = arrange(messy.records("binlog_lines"))
    run = partial(stream, spark, messy.folder)
    assert_same_rows(
        run_with_duplicates_and_crash(spark, run, "binlog_lines", record_groups, out),
        model(messy),
    )


def test_file_too_recent_to_process_is_deferred_to_later_batch(
    spark, messy, tmp_path, out
):
    lines = messy.records("binlog_lines")
    inbox = str(tmp_path / "inbox")
    write_to_inbox(create_df(spark, "binlog_lines", lines), inbox)
    early_result = binlogs.stream_delete_tracker(
        spark, messy.folder, inbox, out, now=utc("2024-01-01")
    )
    assert early_result.isEmpty()

    write_to_inbox(create_df(spark, "binlog_lines", lines[:1]), inbox)
    deletions = binlogs.stream_delete_tracker(spark, messy.folder, inbox, out)
    assert_same_rows(deletions, models.binlogs.delete_tracker(messy))


def test_long_running_copy_retains_only_recent_progress_deltas(
    spark, tmp_path, out, hot_groups
):
    base_sample = {
        "instance_id": 1,
        "probe": "copy",
        "run_id": 1,
        "ceiling_value": 10**6,
    }
    samples = [
        base_sample
        | {"sampled_at": utc("2024-07-10") + timedelta(seconds=n), "reading": n * n}
        for n in range(400)
    ]
    inbox = str(tmp_path / "inbox")
    for batch in (samples[:250], samples[200:]):
        write_to_inbox(create_df(spark, "monitor_samples", batch), inbox)
        result = progress.stream_change_progress(spark, inbox, out)

    tables = Tables(write_fleet(tmp_path / "data", monitor_samples=samples))
    assert_same_rows(result, models.monitoring.stream_change_progress(tables))
    assert Store(spark, out).read("recent").count() == 120


def test_temporary_log_file_is_ingested_only_after_rename(spark, tmp_path, out):
    folder = tmp_path / "logs" / "5"
    folder.mkdir(parents=True)
    (folder / "db.1").write_text("a\n\n")
    (folder / "_db.2").write_text("b\nhal")
    first_file_rows = [(5, "db.1", 1, "a"), (5, "db.1", 2, "")]
    assert (
        collect_sorted_rows(stream_log_ingest(spark, str(folder.parent), out))
        == first_file_rows
    )

    (folder / "_db.2").write_text("b\nhalf\n")
    (folder / "_db.2").rename(folder / "db.2")
    second_file_rows = [(5, "db.2", 1, "b"), (5, "db.2", 2, "half")]
    assert (
        collect_sorted_rows(stream_log_ingest(spark, str(folder.parent), out))
        == first_file_rows + second_file_rows
    )


def test_log_part_files_can_arrive_out_of_order_across_batches(spark, tmp_path, out):
    logs_dir = tmp_path / "logs"
    folder = logs_dir / "instance_id=5" / "file_name=db.1"
    folder.mkdir(parents=True)
    for part_no, text in [(0, "a\nb\n"), (2, "d\n"), (1, "c\n")]:
        (folder / f"part-{part_no}.txt").write_text(text)
        lines = stream_log_ingest(spark, str(logs_dir), out)
    assert collect_sorted_rows(lines, "line_no", "line") == list(enumerate("abcd", 1))
    assert_same_rows(lines, read_log_folder(spark, str(logs_dir)))


def test_stop_signal_is_stored_immediately_without_duplicates(spark, tmp_path, out):
    inbox = str(tmp_path / "inbox")
    base_sample = {"probe": "latency", "run_id": 1, "sampled_at": common.NOW}
    for instance_id, latency in [(1, 900), (2, 950)]:
        sample = base_sample | {"instance_id": instance_id, "latency_secs": latency}
        write_to_inbox(create_df(spark, "monitor_samples", [sample]), inbox)
        throttle.stream_throttle_signals(spark, inbox, out)
        signals = Store(spark, out).read("signals")
        assert collect_sorted_rows(signals, "signal", "worst_latency") == [
            ("stop", latency)
        ]


def test_late_probe_updates_only_its_window_without_state_store(spark, tmp_path, out):
    inbox = str(tmp_path / "inbox")
    base_probe = {"instance_id": 1, "device": "sda", "size_bytes": 1}
    for times in (
        ["01-01 00:00:01", "07-10 00:00:00"],
        ["01-01 00:00:01", "01-01 00:00:02"],
    ):
        probes = [
            base_probe | {"issued_at": utc(f"2024-{time}"), "elapsed_us": 5}
            for time in times
        ]
        write_to_inbox(create_df(spark, "io_probes", probes), inbox)
        latency = io_latency.stream_io_latency(spark, inbox, out)
    counts = collect_sorted_rows(latency, "window_start", "requests")
    assert counts == [(utc("2024-01-01"), 2), (utc("2024-07-10"), 1)]
    assert "written=0000000001" in Store(spark, out).folders("latency")[0]
    assert not list(Path(out).glob("_streams/*/state"))
