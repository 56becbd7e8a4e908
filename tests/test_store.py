"""Tests for the job output store and its atomic multi-table transactions."""

from __future__ import annotations

from pathlib import Path

import pytest
from pyspark.sql.functions import col, lit

from opsight.sources.layouts import Layout, build_text_layout
from opsight.sources.store import Store
from tests.support.fixtures import stopped_before_commit_of
from tests.support.tables import collect_sorted_rows, read_stored_lines


def create_versioned_df(spark, version: str, start: int, stop: int):
    return spark.range(start, stop, numPartitions=1).withColumn("version", lit(version))


def test_crash_before_commit_leaves_tables_unchanged(spark, out):
    Store(spark, out).save("rows", create_versioned_df(spark, "old", 0, 1))
    with stopped_before_commit_of("undo"), Store(spark, out).transaction() as txn:
        txn.replace("rows", create_versioned_df(spark, "new", 0, 2))
        txn.append("undo", create_versioned_df(spark, "old", 0, 1))

    store = Store(spark, out)
    assert collect_sorted_rows(store.read("rows")) == [(0, "old")]
    assert "undo" not in store
    assert [Path(folder).parent.name for folder in store.unused_folders()] == [
        "rows",
        "undo",
    ]


def test_deleted_keys_can_be_reinserted_without_affecting_earlier_snapshots(spark, out):
    store = Store(spark, out)
    snapshot = store.publish("rows", create_versioned_df(spark, "a", 0, 3))
    with store.transaction() as txn:
        txn.delete("rows", spark.range(2))
    with store.transaction() as txn:
        txn.upsert("rows", create_versioned_df(spark, "b", 1, 4), ["id"])

    assert collect_sorted_rows(Store(spark, out).read("rows")) == [
        (1, "b"),
        (2, "b"),
        (3, "b"),
    ]
    assert collect_sorted_rows(snapshot) == [(0, "a"), (1, "a"), (2, "a")]


def test_second_concurrent_writer_fails(spark, out):
    first_writer = Store(spark, out)
    second_writer = Store(spark, out)
    first_writer.save("rows", create_versioned_df(spark, "first", 0, 1))
    with pytest.raises(FileExistsError):
        second_writer.save("rows", create_versioned_df(spark, "second", 0, 1))
    assert collect_sorted_rows(Store(spark, out).read("rows")) == [(0, "first")]


def test_append_rejects_schema_mismatch(spark, out):
    store = Store(spark, out)
    store.save("rows", create_versioned_df(spark, "a", 0, 1))
    with pytest.raises(ValueError, match="does not fit"), store.transaction() as txn:
        txn.append("rows", spark.range(1))


def test_delete_rewrites_only_files_with_matching_keys(spark, tmp_path):
    store = Store(spark, str(tmp_path / "a b%+"))
    df = create_versioned_df(spark, "a", 0, 9)
    store.save("rows", df.withColumn("part", col("id") % 3), Layout(by=["part"]))
    [original_dir] = store.folders("rows")
    with store.transaction() as txn:
        txn.delete("rows", spark.range(1).withColumnRenamed("id", "part"))
    with store.transaction() as txn:
        txn.delete("rows", spark.range(4, 5))

    untouched_dir, rewritten_dir = store.folders("rows")
    assert untouched_dir == f"{original_dir}/part=2"
    assert collect_sorted_rows(spark.read.parquet(rewritten_dir), "id") == [(1,), (7,)]
    assert collect_sorted_rows(store.read("rows"), "id") == [
        (1,),
        (2,),
        (5,),
        (7,),
        (8,),
    ]
    assert len(list(Path(original_dir).rglob("part-*.parquet"))) == 3


def test_upsert_succeeds_after_deleting_all_rows(spark, out):
    store = Store(spark, out)
    store.save("rows", create_versioned_df(spark, "a", 0, 3), Layout(by=["version"]))
    with store.transaction() as txn:
        txn.delete("rows", spark.range(5))
    assert collect_sorted_rows(store.read("rows")) == []
    with store.transaction() as txn:
        txn.upsert("rows", create_versioned_df(spark, "b", 0, 1), ["id"])
    assert collect_sorted_rows(Store(spark, out).read("rows")) == [(0, "b")]
    with pytest.raises(KeyError, match="has no table"):
        store.read("others")


@pytest.mark.parametrize("is_hot", [False, True])
def test_text_output_preserves_order_and_splits_only_hot_partitions(
    spark, out, request, is_hot
):
    if is_hot:
        request.getfixturevalue("hot_groups")
    lines = spark.range(500).withColumns(
        {"part": lit(1), "line": col("id").cast("string")}
    )
    store = Store(spark, out)
    store.save(
        "script", lines.repartition(4), build_text_layout(by=["part"], order=["id"])
    )
    assert read_stored_lines(store, "script", "part=1") == [
        str(number) for number in range(500)
    ]
    assert (len(list(Path(out).rglob("part-*"))) > 1) == is_hot


@pytest.mark.parametrize("groups", [3, 450])
def test_layout_does_not_depend_on_partition_count(spark, out, groups):
    df = spark.range(groups).withColumns({"outer": col("id") % 3, "inner": col("id")})
    Store(spark, out).save("rows", df, Layout(by=["outer", "inner"], order=["id"]))
    assert len(list(Path(out).glob("rows/*/outer=*/inner=*"))) == groups


def test_partitions_with_edge_case_values_can_be_written_and_deleted(spark, out):
    names = ["007", "", None, "雲" * 120, "a/b={c}", "__HIVE_DEFAULT_PARTITION__"]
    store = Store(spark, out)
    df = spark.createDataFrame([*enumerate(names)], "id long, name string")
    assert collect_sorted_rows(store.publish("rows", df, Layout(by=["name"]))) == list(
        enumerate(names)
    )
    assert len(list(Path(out).glob("rows/*/name=*"))) == len(names)
    with store.transaction() as txn:
        txn.delete("rows", df.filter("id >= 3").select("name"))
    assert collect_sorted_rows(store.read("rows")) == list(enumerate(names[:3]))
