"""Test substring deduplication against a brute-force sliding-window implementation."""

from __future__ import annotations

import random
import re
from hashlib import sha256

import pytest

from opsight.llm import relays
from opsight.llm.queries import suffix_array_dedup
from opsight.llm.substring_dedup import remove_duplicate_substrings
from tests.llm.corpora import (
    collect_by_id,
    create_docs_df,
    make_edge_case_rows,
    random_text,
    read_rows,
    get_table_folder,
    with_conflicting_columns,
)


def brute_force(rows: list[tuple], min_bytes: int) -> dict[int, tuple[list, bytes]]:
    seen, results = set(), {}
    for doc_id, text in sorted(rows):
        data = (text or "").encode()
        duplicate_mask = bytearray(len(data))
        for start in range(len(data) - min_bytes + 1):
            if data[start : start + min_bytes] in seen:
                duplicate_mask[start : start + min_bytes] = b"x" * min_bytes
            seen.add(data[start : start + min_bytes])
        kept_bytes = bytes(
            byte for byte, is_duplicate in zip(data, duplicate_mask) if not is_duplicate
        )
        results[doc_id] = (
            [match.span() for match in re.finditer(b"x+", duplicate_mask)],
            kept_bytes,
        )
    return results


def run_substring_dedup(spark, rows, **options) -> dict[int, tuple[list, bytes]]:
    rows_by_id = collect_by_id(
        remove_duplicate_substrings(create_docs_df(spark, rows), **options)
    )
    return {
        key: ([*map(tuple, row.removed_spans)], row.kept_bytes)
        for key, row in rows_by_id.items()
    }


@pytest.mark.parametrize(
    ("size", "alphabet"), [(5, "abcdé"), (13, "ab"), (100, "abcdefgh")]
)
def test_deduplicates_spliced_texts_across_shards(spark, size, alphabet):
    rng, texts = random.Random(size), [""]
    for _ in range(60):
        source = rng.choice(texts) + rng.choice(texts)
        start = rng.randrange(len(source) + 1)
        padding = [
            "".join(rng.choices(alphabet, k=rng.randrange(150))) for _ in range(2)
        ]
        texts.append(source[start : start + rng.randrange(400)].join(padding))
    rows = list(zip(rng.sample(range(-50, 500), len(texts)), texts))
    assert run_substring_dedup(
        spark, rows, min_bytes=size, shard_bytes=400
    ) == brute_force(rows, size)


def test_frequent_passage_splits_skewed_partition(spark):
    rows = [
        (n, f"{random_text(n, 5)} {random_text(0, 80)} {random_text(-n, 5)}")
        for n in range(1, 80)
    ]
    assert run_substring_dedup(spark, rows, shard_bytes=500) == brute_force(rows, 100)


def test_passage_in_every_shard_is_deduplicated_through_relays(spark, monkeypatch):
    monkeypatch.setattr(relays, "FAN_IN", 4)
    rows = [
        (n, f"{random_text(n, 5)} {random_text(0, 40)} {random_text(-n % 7, 40)}")
        for n in range(1, 30)
    ]
    assert sum(len(text) for _, text in rows) > 500 * relays.FAN_IN**2
    assert run_substring_dedup(spark, rows, shard_bytes=500) == brute_force(rows, 100)


def test_duplicate_span_boundaries(spark):
    text = random_text(7, 100)
    rows = enumerate(
        [text[:60], text[60:160], text[:120], text[60:159], text[60:160]], 1
    )
    results = run_substring_dedup(
        spark, [*rows, (6, "a" * 100), (7, "b" * 101), (8, "c" * 3000)]
    )
    spans = {doc_id: result[0] for doc_id, result in results.items() if result[0]}
    assert spans == {5: [(0, 100)], 7: [(1, 101)], 8: [(1, 3000)]}


def test_handles_edge_case_rows_and_conflicting_columns(spark):
    results = remove_duplicate_substrings(
        with_conflicting_columns(create_docs_df(spark, make_edge_case_rows())),
        shard_bytes=50_000,
    ).collect()
    assert len(results) == len(make_edge_case_rows())
    for row in results:
        _, single_doc_bytes = brute_force([(0, row.text)], 100)[0]
        assert row.kept_bytes == (b"" if row.doc_id == 5 else single_doc_bytes)
        assert row.shard == row.variant == "mine"


def test_handles_empty_input(spark):
    assert run_substring_dedup(spark, []) == {}


def test_sample_corpus_matches_brute_force(spark):
    rows = [(row["doc_id"], row["text"]) for row in read_rows("documents")]
    actual = collect_by_id(suffix_array_dedup(spark, get_table_folder()))
    for doc_id, (spans, kept_bytes) in brute_force(rows, 100).items():
        num_removed = sum(end - start for start, end in spans)
        expected = (
            doc_id,
            len(kept_bytes) + num_removed,
            num_removed,
            len(spans),
            sha256(kept_bytes).hexdigest(),
        )
        assert tuple(actual[doc_id]) == expected
