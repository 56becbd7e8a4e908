"""Scalability tests for job memory and runtime on fleets with many instances, logs and partitions.

All logs and scripts here are synthetic test data.
"""

from __future__ import annotations

import os
from collections import Counter
from pathlib import Path
from unittest.mock import Mock

import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, struct, timestamp_seconds, when

from opsight.functions.text import is_among
from opsight.plans import loads, restores
from opsight.plans.defaults import BOOKINGS
from opsight.sources import log_files
from opsight.sources.files import Files
from opsight.sources.layouts import Layout
from opsight.sources.log_files import read_log_folder, write_log_folder
from opsight.sources.store import Store
from opsight.streaming import text_logs
from tests.support.plans import get_job_broadcast_columns, computed_frames, stage_widths
from tests.support.tables import (
    assert_same_rows,
    backup,
    make_booking,
    make_catalog_entry,
    create_df,
    instance,
    make_line_rows,
    collect_sorted_rows,
    script,
    write_fleet,
)


def write_script_fleet(data_dir: Path, script_text: str) -> str:
    entry = make_catalog_entry("shop.bookings", BOOKINGS.columns, ["booking_id"])
    tables = {
        "instances": [instance()],
        "bookings": [make_booking(1)],
        "catalog_tables": [entry],
    }
    return write_fleet(data_dir, change_scripts=[script(1, script_text)], **tables)


def test_partition_delete_is_metadata_only(spark, out):
    partition_values = ["p1", "p#2", "a/b", None]
    rows = [(i, value, i) for i in (1, 2) for value in partition_values]
    df = spark.createDataFrame(rows, "i long, p string, n long")
    store = Store(spark, out)
    store.save("rows", df, Layout(by=["i", "p"]))
    original_contents = {file: file.read_bytes() for file in Path(out).rglob("part-*")}
    for file in original_contents:
        # Corrupt the file so that any attempt to read it fails the job.
        file.write_bytes(b"not Parquet")
    with store.transaction() as txn:
        txn.delete("rows", df.filter("i = 1").select("p", "i"))
    for file, content in original_contents.items():
        file.write_bytes(content)
    assert_same_rows(store.read("rows"), df.filter("i = 2 OR p IS NULL"))
    assert set(Path(out).rglob("part-*")) == set(original_contents)


@pytest.mark.parametrize("format", ["parquet", "csv", "text"])
def test_partitioned_output_matches_across_file_systems(
    spark, tmp_path, monkeypatch, format
):
    texts = ["plain", "", None, "a/b=c%#'", ' "雲", \\ ', "two\nlines"]
    df = spark.createDataFrame([*enumerate(texts * 2)], "n long, line string")
    df = df.withColumns({"name": col("line"), "at": timestamp_seconds("n")})
    if format == "parquet":
        df = df.withColumn("pair", when(col("n") > 3, struct(lit(1).alias("one"))))
    layout = Layout(["name"], ["n"], format)

    def write_and_snapshot(output_dir: Path) -> list:
        layout.write(df, str(output_dir))
        files = sorted(output_dir.rglob("part-*"))
        if format != "parquet":
            return [(file.parent.name, file.read_bytes()) for file in files]
        stored_df = layout.read(spark.read, [str(output_dir)], df.schema)[df.columns]
        assert stored_df.orderBy("n").collect() == df.orderBy("n").collect()
        return [file.parent.name for file in files]

    mounted_output = write_and_snapshot(tmp_path / "mounted")
    monkeypatch.setattr(Files, "mounted", lambda fs, path: None)
    assert write_and_snapshot(tmp_path / "remote") == mounted_output


def count_files_per_partition(root_dir: str) -> set[int]:
    """Return the distinct file counts of the leaf directories, including hidden files."""
    return {len(files) for _, subdirs, files in os.walk(root_dir) if not subdirs}


def create_many_logs(spark, log_dir: str) -> DataFrame:
    rows = [
        row
        for instance_id in range(600)
        for row in make_line_rows(["a", "b"], "it's", instance_id)
    ]
    write_log_folder(lines_df := create_df(spark, "binlog_lines", rows), log_dir)
    return lines_df


def test_many_small_logs_are_listed_and_read_with_bounded_task_count(spark, out):
    session = spark.newSession()
    session.conf.unset("spark.sql.sources.parallelPartitionDiscovery.parallelism")
    session.conf.set("spark.sql.files.maxPartitionBytes", "4m")
    lines_df = create_many_logs(session, out)
    with stage_widths(session) as task_counts:
        assert_same_rows(read_log_folder(session, out), lines_df)
    assert max(task_counts) <= max(64, spark.sparkContext.defaultParallelism)


@pytest.mark.parametrize("wanted", [0, 1, 599, 600])
def test_log_filter_uses_shorter_of_include_and_exclude_lists(
    spark, out, monkeypatch, wanted
):
    selected_df = create_many_logs(spark, out).filter(col("instance_id") < wanted)
    monkeypatch.setattr(
        log_files, "is_among", spy_is_among := Mock(wraps=log_files.is_among)
    )
    assert_same_rows(read_log_folder(spark, out, selected_df), selected_df)
    assert len(spy_is_among.call_args.args[1]) == min(wanted, 600 - wanted)


@pytest.mark.parametrize("compression", ["none", "gzip"])
def test_long_log_is_written_as_a_single_file(spark, out, compression):
    lines_df = create_df(
        spark, "binlog_lines", make_line_rows(list(map(str, range(25_000))), "db.1")
    )
    write_log_folder(lines_df, out, compression)
    assert count_files_per_partition(out) == {1}
    assert_same_rows(read_log_folder(spark, out), lines_df)


def test_migrated_dump_is_written_as_a_single_file(spark, out):
    lines_df = create_df(
        spark, "binlog_lines", make_line_rows(["-- nothing to rewrite"], "crm.sql")
    )
    loads.dump_engine_migration(spark, lines_df, out=out)
    assert count_files_per_partition(f"{out}/dumps") == {1}


def test_replay_conflict_check_does_not_broadcast_snapshots_or_catalog(spark, tmp_path):
    snapshot_instance = instance(snapshot_log={"file": "db.000001", "pos": 4})
    entry = make_catalog_entry("shop.bookings", BOOKINGS.columns, ["booking_id"])
    tables = {
        "instances": [snapshot_instance],
        "bookings": [make_booking(1)],
        "catalog_tables": [entry],
    }
    data_dir = write_fleet(
        tmp_path, binlog_lines=make_line_rows(["BEGIN"], "db.000001"), **tables
    )
    assert not get_job_broadcast_columns(
        spark, restores.replay_conflict_check, data_dir
    ) & {"copied", "table_name"}


def test_restore_plan_is_written_as_a_single_file(spark, tmp_path, out):
    requesting_instance = instance(restore_requests=[{"backup_id": "full"}] * 2)
    data_dir = write_fleet(
        tmp_path,
        instances=[requesting_instance],
        backup_history=[backup("full", "2024-07-01")],
    )
    steps_df = restores.restore_chain_plan(spark, data_dir, out=out)
    assert collect_sorted_rows(steps_df, "request_no", "uuid") == [
        (1, "full"),
        (2, "full"),
    ]
    assert count_files_per_partition(f"{out}/plans") == {1}


def test_large_log_batch_is_spooled_to_few_files_and_not_broadcast(
    spark, tmp_path, out
):
    lines_df = create_many_logs(spark, log_dir := str(tmp_path / "logs"))
    with computed_frames(spark) as frames:
        assert_same_rows(text_logs.stream_log_ingest(spark, log_dir, out), lines_df)
    assert not any("line" in columns for columns, _ in frames)
    spool_files = {
        file for _, input_files in frames for file in input_files if log_dir not in file
    }
    files_per_spool = Counter(file.rpartition("/")[0] for file in spool_files)
    assert max(files_per_spool.values()) <= max(
        8, spark.sparkContext.defaultParallelism
    )


def test_delete_across_all_instances_leaves_one_file_per_partition(spark, out):
    df = spark.range(200).withColumn("instance_id", col("id") % 100)
    store = Store(spark, out)
    store.save("rows", df, Layout(by=["instance_id"]))
    with store.transaction() as txn:
        txn.delete("rows", spark.range(100))
    assert_same_rows(store.read("rows"), df.filter("id >= 100"))
    assert count_files_per_partition(f"{out}/rows") == {1}


def test_is_among_matches_strings_with_special_characters(spark):
    texts = ["plain", "", "it's", "back\\slash", "${spark.master}", "雲"]
    df = spark.createDataFrame([(text,) for text in [*texts, "other"]], "text string")
    assert_same_rows(df.filter(is_among("text", texts)), [(text,) for text in texts])
