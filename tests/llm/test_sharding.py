"""Test shard balance, row numbering within shards and rebalancing."""

from __future__ import annotations

import re
from collections import Counter
from zlib import crc32

from opsight.llm import sharding
from opsight.llm.queries import balanced_shards
from opsight.sources.files import Files
from tests.llm.corpora import (
    collect_by_id,
    create_docs_df,
    make_edge_case_rows,
    random_text,
    read_rows,
    get_table_folder,
    with_conflicting_columns,
)


def compute_shard_skew(docs_df, slot_map) -> float:
    shard_sizes = Counter(dict.fromkeys(range(slot_map.shards), 0))
    for row in sharding.assign_shards(docs_df, slot_map).collect():
        shard_sizes[row.shard] += len(row.text) + 8
    return max(
        abs(size * len(shard_sizes) / shard_sizes.total() - 1)
        for size in shard_sizes.values()
    )


def is_contiguous(positions: list[tuple[int, int]]) -> bool:
    row_counts = Counter(shard for shard, _ in positions)
    return sorted(positions) == [
        (shard, n) for shard in sorted(row_counts) for n in range(row_counts[shard])
    ]


def test_rebalance_reassigns_few_slots(spark, out):
    docs_df = create_docs_df(
        spark, [(n, random_text(n, 5 + n % 40)) for n in range(6000)]
    )
    initial, unchanged, scaled_up, scaled_down = (
        sharding.rebalance(docs_df, out, shards=n) for n in (8, 8, 9, 5)
    )
    reassignments = [
        new
        for old, new in zip(initial.shard_of_slot, scaled_up.shard_of_slot)
        if old != new
    ]
    assert unchanged.shard_of_slot == initial.shard_of_slot
    assert set(reassignments) == {8} and len(reassignments) < 4096 / 9
    assert (
        max(
            compute_shard_skew(docs_df, slot_map)
            for slot_map in (initial, scaled_up, scaled_down)
        )
        < 0.011
    )
    assert sharding.read_slot_map(Files(spark), out, version=3) == scaled_up
    assert sharding.read_slot_map(Files(spark), out) == scaled_down


def test_colocates_duplicates_unless_they_exceed_shard_size(spark, out):
    docs_df = create_docs_df(
        spark, [(n, random_text(n // 4 if n % 3 else -1, 20)) for n in range(9, 6000)]
    )
    slot_map = sharding.rebalance(docs_df, out, shards=24)
    assigned_df = (
        sharding.assign_shards(docs_df, slot_map).select("text", "shard").distinct()
    )
    multi_shard_rows = assigned_df.groupBy("text").count().where("count > 1").collect()
    assert [row.text for row in multi_shard_rows] == [random_text(-1, 20)]
    assert compute_shard_skew(docs_df, slot_map) < 0.011


def test_numbers_and_writes_edge_case_rows(spark, out):
    docs_df = with_conflicting_columns(create_docs_df(spark, make_edge_case_rows()))
    slot_map = sharding.rebalance(docs_df, f"{out}/map", shards=3)
    numbered_rows = sharding.number_within_shards(
        sharding.assign_shards(docs_df, slot_map)
    ).collect()
    sharding.write_shards(docs_df, slot_map, f"{out}/shards")
    written_rows = spark.read.parquet(f"{out}/shards").collect()
    assert len(numbered_rows) == len(make_edge_case_rows())
    assert is_contiguous([(row.shard, row.position) for row in numbered_rows])
    assignments = [
        Counter((row.text, row.shard) for row in rows)
        for rows in (written_rows, numbered_rows)
    ]
    assert assignments[0] == assignments[1]


def test_handles_empty_input(spark, out):
    slot_map = sharding.rebalance(create_docs_df(spark, []), out, shards=4)
    assigned_df = sharding.assign_shards(create_docs_df(spark, []), slot_map)
    assert set(Counter(slot_map.shard_of_slot).values()) == {1024}
    assert sharding.number_within_shards(assigned_df).collect() == []


def test_balances_sample_corpus_without_python_udfs(spark):
    result_df = balanced_shards(spark, get_table_folder("sf0.1"))
    rows_by_id = collect_by_id(result_df)
    shard_sizes = Counter()
    for row in read_rows("documents", "sf0.1"):
        text_bytes = row["text"].encode()
        assignment = rows_by_id[row["doc_id"]]
        assert (assignment.size, assignment.text_crc32) == (
            len(text_bytes) + 8,
            crc32(text_bytes),
        )
        shard_sizes[assignment.shard] += assignment.size
    assert sorted(shard_sizes) == list(range(24)) and max(
        shard_sizes.values()
    ) < 1.01 * min(shard_sizes.values())
    assert is_contiguous([(row.shard, row.slot) for row in rows_by_id.values()])
    assert not re.search(
        "Python|Arrow|Pandas|RDD", result_df._jdf.queryExecution().toString()
    )
