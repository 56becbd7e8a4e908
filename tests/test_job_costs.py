"""Tests that bound job overhead per table, log, directory and file in a large fleet.

All logs, dumps and scripts here are synthetic test data.
"""

from __future__ import annotations

import stat
from collections import Counter
from pathlib import Path
from urllib.parse import urlparse

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, length, udf
from opsight.operators.loads import migration
from opsight.plans import loads, restores
from opsight.sources import log_files
from opsight.sources.files import Files
from opsight.sources.layouts import Layout
from opsight.sources.store import Store
from opsight.streaming import text_logs
from tests.support import plans, tables


def test_write_sets_permissions_without_a_subprocess_per_partition(spark, out):
    session = spark.newSession()
    session.conf.set("fs.permissions.umask-mode", "027")
    # Hadoop starts a stderr reader thread per subprocess, so thread IDs bound the process count.
    thread_class = spark._jvm.java.lang.Thread
    initial_thread_id = thread_class().getId()
    Layout(by=["part"]).write(session.range(400).withColumn("part", col("id")), out)
    assert thread_class().getId() - initial_thread_id < 400
    mode_counts = Counter(
        stat.S_IMODE(path.stat().st_mode) for path in Path(out).rglob("part*")
    )
    assert mode_counts == {0o750: 400, 0o640: 400}


def test_partition_delete_lists_only_affected_parent_partitions(
    spark, out, monkeypatch
):
    df = spark.range(20).withColumns({"outer": col("id") % 5, "inner": col("id") % 2})
    store = Store(spark, out)
    listed_dirs = []
    original_subfolders = Files.subfolders
    store.save("rows", df, Layout(by=["outer", "inner"]))

    def spy_subfolders(fs: Files, folder: str, paths, name: str) -> list[str]:
        listed_dirs.extend(Path(path).name for path in paths if name == "inner")
        return original_subfolders(fs, folder, paths, name)

    monkeypatch.setattr(Files, "subfolders", spy_subfolders)
    for predicate in ["id = 3", "id IN (4, 8)"]:
        with store.transaction() as txn:
            txn.delete("rows", df.filter(predicate).select("outer", "inner"))
    assert listed_dirs == ["outer=3", "outer=4"]
    tables.assert_same_rows(store.read("rows"), df.filter("id % 10 NOT IN (3, 4, 8)"))


def test_each_outer_partition_is_written_by_at_most_two_tasks(spark, out):
    df = spark.range(400).withColumns({"outer": col("id") % 20, "inner": col("id")})
    Layout(by=["outer", "inner"]).write(df, out)
    partition_dirs = Path(out).glob("outer=*")
    task_ids = [
        {file.name.split("-")[1] for file in path.rglob("part-*")}
        for path in partition_dirs
    ]
    assert len(task_ids) == 20 and max(map(len, task_ids)) <= 2
    assert len(set().union(*task_ids)) == 8


def test_skewed_log_files_are_balanced_across_read_tasks(spark, tmp_path):
    for instance_id in range(300):
        (instance_dir := tmp_path / str(instance_id)).mkdir()
        (instance_dir / "db.1").write_text(
            f"{'x' * 99}\n" * (10_000 if instance_id < 16 else 1)
        )
    lines_df = log_files.read_log_folder(spark, str(tmp_path))
    spool_row_counts = [
        pq.read_metadata(urlparse(url).path).num_rows for url in lines_df.inputFiles()
    ]
    assert lines_df.count() == 160_284
    assert max(spool_row_counts) <= 160_284 * 3 / min(
        8, spark.sparkContext.defaultParallelism
    )
    assert spark.conf.get("spark.sql.files.openCostInBytes", None) is None


@pytest.mark.parametrize("is_mounted", [True, False])
def test_logs_round_trip_despite_path_hash_collisions(
    spark, out, monkeypatch, is_mounted
):
    monkeypatch.setattr(F, "xxhash64", lambda path, start: length(path) * 0)
    monkeypatch.setattr(log_files, "LINES_PER_STRETCH", 2)
    if not is_mounted:
        monkeypatch.setattr(Files, "mounted", lambda fs, path: None)
    rows = [
        row
        for n in range(20)
        for row in tables.make_line_rows([f"c{n}", "b", "a"], f"db.{n}")
    ]
    log_files.write_log_folder(
        tables.create_df(spark, "binlog_lines", rows[::-1] * 2), out
    )
    expected_df = tables.create_df(spark, "binlog_lines", rows)
    tables.assert_same_rows(log_files.read_log_folder(spark, out), expected_df)


def test_dump_rewrites_are_computed_once(spark, out, monkeypatch):
    udf_calls = spark.sparkContext.accumulator(0)
    original_plan_rewrites = migration.plan_rewrites
    counting_udf = udf(lambda action: udf_calls.add(1) or action).asNondeterministic()

    def spy_plan_rewrites(*args):
        return original_plan_rewrites(*args).withColumn(
            "action", counting_udf("action")
        )

    monkeypatch.setattr(migration, "plan_rewrites", spy_plan_rewrites)
    dump = ["CREATE TABLE `notes` (", "  `body` varchar(300)", ") ENGINE=InnoDB;"]
    lines_df = tables.create_df(
        spark, "binlog_lines", tables.make_line_rows(dump, "crm.sql")
    )
    loads.dump_engine_migration(spark, lines_df, out=out)
    assert tables.read_stored_lines(Store(spark, out), "dumps") == [
        dump[0],
        "  `body` text",
        dump[2],
    ]
    assert udf_calls.value == 1


@pytest.mark.parametrize(
    "job", [restores.restore_chain_plan, restores.restore_drill_plan]
)
def test_restore_planning_broadcasts_only_data_of_known_size(spark, tmp_path, job):
    requesting_instance = tables.instance(restore_requests=[{"backup_id": "full"}])
    history = [tables.backup("full", "2024-07-01")]
    data_dir = tables.write_fleet(
        tmp_path, instances=[requesting_instance], backup_history=history
    )
    assert not plans.get_job_broadcast_columns(spark, job, data_dir)


def test_log_ingestion_broadcasts_only_data_of_known_size(spark, tmp_path, out):
    log_dir = str(tmp_path / "logs")
    for name in ["db.1", "db.2"]:
        lines_df = tables.create_df(
            spark, "binlog_lines", tables.make_line_rows(["a", "b"], name)
        )
        log_files.write_log_folder(lines_df, log_dir)
        assert not plans.get_job_broadcast_columns(
            spark, text_logs.stream_log_ingest, log_dir, out
        )
    assert Store(spark, out).read("lines").count() == 4
