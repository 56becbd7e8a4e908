"""Test benchmark contamination detection against brute-force n-gram matching."""

from __future__ import annotations

import re
from os.path import commonprefix

import pytest

from opsight.llm.decontamination import (
    drop_contaminated,
    find_contamination,
    longest_matches,
)
from opsight.llm.queries import benchmark_contamination
from opsight.llm.sql import BENCHMARK_CONTAMINATION
from tests.llm.corpora import (
    collect_by_id,
    create_docs_df,
    make_edge_case_rows,
    random_text,
    get_table_folder,
    with_conflicting_columns,
)


def split_words(text: str | None) -> tuple[str, ...]:
    lowercased = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    return tuple(re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowercased))


def brute_force(
    rows: list[tuple], items: list[tuple], window_size: int
) -> dict[int, tuple]:
    ngram_index = {}
    for item_id, text in items:
        words = split_words(text)
        for start in range(max(len(words) - window_size + 1, bool(words))):
            ngram_index.setdefault(words[start : start + window_size], set()).add(
                str(item_id)
            )
    results = {}
    for doc_id, text in rows:
        words = split_words(text)
        matched_positions = set()
        matched_ids = set()
        for length in set(map(len, ngram_index)):
            for start in range(len(words) - length + 1):
                if words[start : start + length] in ngram_index:
                    matched_positions.update(range(start, start + length))
                    matched_ids |= ngram_index[words[start : start + length]]
        results[doc_id] = (
            len(words),
            sorted(matched_positions),
            sorted(matched_ids - {"None"}),
        )
    return results


@pytest.mark.parametrize("block_bytes", [10**6, 600])
def test_finds_dense_matches_regardless_of_block_size(spark, block_bytes):
    rows = [(n, random_text(n, 3 * n, vocabulary=5)) for n in range(40)] + [
        (40, "É é, Q-q_Q 7up")
    ]
    items = [(n, random_text(-n, n % 9, vocabulary=4).upper()) for n in range(3, 14)]
    items += [
        (20, "é q"),
        (20, "7UP"),
        (None, "q q q"),
        (21, None),
        (22, "?!"),
        items[0],
    ]
    benchmark = create_docs_df(spark, items, "item_id")
    result = find_contamination(
        create_docs_df(spark, rows), benchmark, window=4, block_bytes=block_bytes
    )
    actual = {
        key: (row.n_words, row.hit_words, row.item_ids)
        for key, row in collect_by_id(result).items()
    }
    assert actual == brute_force(rows, items, 4)


def test_ngrams_do_not_cross_document_boundaries(spark):
    words = random_text(1, 10).split()
    docs = create_docs_df(
        spark, [(1, " ".join(words[:5])), (2, " ".join(words[5:]))]
    ).orderBy("doc_id")
    benchmark = create_docs_df(spark, [(1, " ".join(words))], "item_id")
    assert drop_contaminated(docs.coalesce(1), benchmark).count() == 2


def test_longest_matches_returns_lengths_and_offsets(spark):
    rows = {n: random_text(n, 80, vocabulary=4) for n in range(20)}
    items = {n: random_text(-n, 25, vocabulary=5) for n in range(1, 6)} | {
        6: "unseen",
        7: None,
    }
    benchmark = create_docs_df(spark, [*items.items()], "item_id")
    result = longest_matches(create_docs_df(spark, [*rows.items()]), benchmark)
    suffixes = [
        split_words(text)[start:] for text in rows.values() for start in range(80)
    ]
    assert result.count() == 5
    for row in result.collect():
        item_words, length = split_words(items[int(row.item_id)]), row.n_matched
        assert length == max(
            len(commonprefix([item_words[n:], s])) for n in range(25) for s in suffixes
        )
        assert (
            item_words[row.item_word :][:length]
            == split_words(rows[row.doc_id])[row.doc_word :][:length]
        )


def test_handles_edge_cases_and_conflicting_columns(spark):
    docs = with_conflicting_columns(create_docs_df(spark, make_edge_case_rows()))
    clean_docs = drop_contaminated(
        docs,
        with_conflicting_columns(
            create_docs_df(spark, [(1, random_text(1, 12))], "item_id")
        ),
    )
    assert clean_docs.columns == docs.columns
    assert sorted(row.doc_id for row in docs.exceptAll(clean_docs).collect()) == [
        4,
        4,
        5,
    ]


def test_handles_empty_input(spark):
    docs, items = [(1, "some text")], [(1, "text")]
    assert (
        drop_contaminated(
            create_docs_df(spark, docs), create_docs_df(spark, [], "item_id")
        ).count()
        == 1
    )
    assert (
        find_contamination(
            create_docs_df(spark, []), create_docs_df(spark, items, "item_id")
        ).collect()
        == []
    )


def test_sample_corpus_matches_reference_sql(spark, database):
    actual = benchmark_contamination(spark, get_table_folder()).collect()
    assert any(row.contaminated for row in actual)
    assert sorted(map(tuple, actual)) == sorted(
        database.sql(BENCHMARK_CONTAMINATION).fetchall()
    )
