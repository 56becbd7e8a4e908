"""Test nearest-neighbour search against a brute-force search."""

from __future__ import annotations

import numpy as np
import pytest

from opsight.llm.neighbours import build_index, measure_recall, search
from opsight.llm.queries import nearest_neighbours
from tests.llm.corpora import read_rows, get_table_folder, with_conflicting_columns


def create_vectors_df(spark, rows):
    return with_conflicting_columns(
        spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    )


def check_and_compute_recall(results: list, matrix: np.ndarray) -> float:
    """Validate scores, order and count, then return recall@20. Matrix row `i` has ID `i`."""
    hits, query_ids = 0, range(0, len(matrix), 20)
    for query_id in query_ids:
        scores, neighbours = matrix @ matrix[query_id], sorted(
            row for row in results if row.query_id == query_id
        )
        scores[query_id] = -np.inf
        assert [row.rank for row in neighbours] == list(range(1, 21))
        assert all(
            row.score == pytest.approx(scores[row.vec_id], 1e-12) for row in neighbours
        )
        assert neighbours == sorted(
            neighbours, key=lambda row: (-row.score, row.vec_id)
        )
        hits += len({row.vec_id for row in neighbours} & set(np.argsort(-scores)[:20]))
    return hits / (20 * len(query_ids))


def test_recall_across_shards_with_unnormalized_vectors(spark):
    rng = np.random.default_rng(1)
    matrix = rng.standard_normal((6000, 16)) * rng.uniform(0.5, 2, (6000, 1))
    vectors_df = create_vectors_df(spark, [*enumerate(matrix.tolist())])
    index_df = build_index(vectors_df, shard_components=40_000)
    queries_df = vectors_df.filter("vec_id % 20 = 0")
    shard_sizes = [row.n_vectors for row in index_df.select("n_vectors").collect()]
    recall = check_and_compute_recall(search(index_df, queries_df).collect(), matrix)
    assert (len(shard_sizes), sum(shard_sizes)) == (3, 6000)
    assert recall >= 0.9
    assert measure_recall(index_df, queries_df) == pytest.approx(recall)


def test_breaks_ties_between_duplicate_vectors_by_id(spark):
    rows = [(n, [1.0, 1.0] if n % 3 == 0 else [1.0, n / 1000]) for n in range(900)]
    vectors_df = create_vectors_df(spark, rows)
    result_df = search(
        build_index(vectors_df, shard_components=700), vectors_df.filter("vec_id = 3")
    )
    assert [row.vec_id for row in sorted(result_df.collect())] == [0, *range(6, 63, 3)]


def test_ignores_invalid_and_duplicate_rows(spark):
    invalid_embeddings = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [float("nan"), 1.0],
        [1.0, float("-inf")],
    ]
    rows = [
        (1, [1.0, 0.0]),
        (2, [-2.0, 0.0]),
        (2, [-2.0, 0.0]),
        (3, [1.0]),
        (None, [5.0, 0.0]),
    ]
    vectors_df = create_vectors_df(spark, [*rows, *enumerate(invalid_embeddings, 10)])
    results = search(build_index(vectors_df), vectors_df).collect()
    assert sorted(map(tuple, results)) == [(1, 1, 2, -2.0), (2, 1, 1, -2.0)]


def test_handles_empty_input(spark):
    assert (
        search(
            build_index(create_vectors_df(spark, [])), create_vectors_df(spark, [])
        ).collect()
        == []
    )


def test_recall_on_sample_embeddings(spark):
    rows = sorted(read_rows("embeddings", "sf0.1"), key=lambda row: row["vec_id"])
    results = nearest_neighbours(spark, get_table_folder("sf0.1")).collect()
    assert (
        check_and_compute_recall(results, np.array([row["embedding"] for row in rows]))
        >= 0.9
    )
