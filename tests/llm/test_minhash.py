"""Test MinHash near-duplicate grouping against a brute-force pairwise comparison."""

from __future__ import annotations

import random
from itertools import combinations

import pytest

from opsight.llm.components import connected_components
from opsight.llm.minhash import drop_near_duplicates, near_duplicate_groups
from opsight.llm.queries import minhash_components
from tests.llm.corpora import (
    collect_by_id,
    create_docs_df,
    make_edge_case_rows,
    random_text,
    read_rows,
    get_table_folder,
    with_conflicting_columns,
)


def find_connected_components(nodes, edges) -> dict[int, int]:
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components |= dict.fromkeys(merged, merged)
    return {node: min(component) for node, component in components.items()}


def brute_force(rows: list[tuple], percent: int) -> dict[int, tuple]:
    shingles = {}
    for doc_id, text in rows:
        words = (text or "").encode().lower().split()
        starts = range(max(len(words) - 4, bool(words)))
        shingles[doc_id] = {b" ".join(words[start : start + 5]) for start in starts}

    def meets_jaccard_threshold(left: set, right: set) -> bool:
        sizes = sorted([len(left), len(right)])
        is_candidate = 100 * sizes[0] >= percent * sizes[1] > 0
        return is_candidate and 100 * (overlap := len(left & right)) >= percent * (
            sum(sizes) - overlap
        )

    edges = [
        (a, b)
        for a, b in combinations(shingles, 2)
        if meets_jaccard_threshold(shingles[a], shingles[b])
    ]
    component_ids = find_connected_components(shingles, edges)
    return {
        key: (key, len(shingles[key]), component_ids[key], key == component_ids[key])
        for key in shingles
    }


def run_minhash(spark, rows, **options) -> dict[int, tuple]:
    result_df = near_duplicate_groups(create_docs_df(spark, rows), **options).drop(
        "variant"
    )
    return {key: tuple(row) for key, row in collect_by_id(result_df).items()}


def apply_random_edits(rng: random.Random, text: str, num_edits: int) -> str:
    words = text.split()
    for index in rng.sample(range(len(words)), num_edits):
        words[index] = f"x{rng.random()}"
    return " ".join(words)


@pytest.mark.parametrize(
    ("percent", "tile_shingles"), [(85, 300_000), (85, 3_000), (80, 6_000)]
)
def test_large_cluster_and_transitive_chain_match_brute_force(
    spark, percent, tile_shingles
):
    rng = random.Random(percent)
    texts = [random_text(1, 150)]
    for _ in range(150):
        texts.append(apply_random_edits(rng, rng.choice(texts[:20]), rng.randrange(5)))
    texts.append(random_text(2, 150))
    for _ in range(25):
        texts.append(apply_random_edits(rng, texts[-1], 2))
    rows = list(zip(rng.sample(range(1000), len(texts)), texts))
    actual = run_minhash(
        spark, rows, similarity=percent / 100, tile_shingles=tile_shingles
    )
    assert actual == brute_force(rows, percent)


def test_handles_threshold_boundary_short_texts_and_letter_case(spark):
    def make_prefix(seed: int, num_words: int) -> str:
        return " ".join(random_text(seed, 200).split()[:num_words])

    rows = [
        (1, make_prefix(1, 24)),
        (2, make_prefix(1, 21)),
        (3, make_prefix(2, 104)),
        (4, make_prefix(2, 88)),
    ]
    rows += [
        (5, "A b\tC"),
        (6, "a B c\n"),
        (7, "a b"),
        (8, "É"),
        (9, "é"),
        (10, ""),
        (11, None),
    ]
    actual = run_minhash(spark, rows, similarity=0.85)
    assert actual == brute_force(rows, 85)
    assert sorted(key for key, row in actual.items() if not row[3]) == [2, 6]


def test_handles_edge_case_rows_and_conflicting_columns(spark):
    docs_df = with_conflicting_columns(create_docs_df(spark, make_edge_case_rows()))
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert sorted(
        row.doc_id for row in docs_df.exceptAll(deduplicated_df).collect()
    ) == [4, 5]


def test_handles_empty_input(spark):
    assert run_minhash(spark, []) == {}


def test_connected_components_on_path_and_star_graphs(spark):
    path = random.Random(1).sample(range(100), 60)
    edges = [
        *zip(path, path[1:]),
        *((999, node) for node in range(200, 260)),
        (500, 500),
    ]
    edges_df = spark.createDataFrame([*edges, (None, 3)], "a long, b long")
    component_ids = find_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    expected = sorted(
        (node, root) for node, root in component_ids.items() if node != root
    )
    assert sorted(map(tuple, connected_components(edges_df).collect())) == expected


def test_sample_corpus_matches_brute_force(spark):
    rows = [(row["doc_id"], row["text"]) for row in read_rows("documents")]
    actual = collect_by_id(minhash_components(spark, get_table_folder()))
    assert {key: tuple(row) for key, row in actual.items()} == brute_force(rows, 85)
