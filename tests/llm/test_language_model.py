"""Test the interpolated n-gram model against a brute-force reference and on held-out text."""

from __future__ import annotations

import random
from collections import Counter
from math import log2, log10

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from opsight.llm import relays
from opsight.llm.language_model import InterpolatedModel, learn_weights, score_documents
from opsight.llm.queries import language_model_scores
from opsight.llm.sql import UNIGRAM_BASELINE
from tests.llm.corpora import (
    collect_by_id,
    create_docs_df,
    make_edge_case_rows,
    get_table_folder,
    with_conflicting_columns,
)


def make_markov_text(seed: int) -> str:
    """Generate text from a noisy second-order Markov chain."""
    rng = random.Random(seed)
    words = [seed % 7, seed % 5]
    for _ in range(rng.randrange(60)):
        likely_word = (words[-1] + 2 * words[-2]) % 12
        words.append(likely_word if rng.random() < 0.8 else rng.randrange(12))
    return " ".join(f"W{word}" for word in words)


def ngrams(text: str | None, order: int) -> list[tuple]:
    tokens = [None] * (order - 1) + (text or "").encode().lower().split() + ["end"]
    return list(zip(*(tokens[offset:] for offset in range(order))))


def brute_force(train_texts: list[str], texts: list[str], weights) -> list[float]:
    orders = range(1, len(weights) + 1)
    counts = Counter(
        ngram
        for order in orders
        for text in train_texts
        for ngram in ngrams(text, order)
    )
    context_counts = Counter(ngram[:-1] for ngram in counts.elements())
    uniform_prob = 1 / (sum(len(ngram) == 1 for ngram in counts) + 1)

    def compute_probability(full_ngram: tuple) -> float:
        prob = uniform_prob
        for ngram in (full_ngram[-order:] for order in orders):
            if context_count := context_counts[ngram[:-1]]:
                weight = weights[len(ngram) - 1][int(2 * log2(context_count)) + 1]
                prob = weight * counts[ngram] / context_count + (1 - weight) * prob
        return prob

    return [
        sum(log10(compute_probability(ngram)) for ngram in ngrams(text, len(weights)))
        for text in texts
    ]


def test_scores_match_reference_across_blocks_and_buckets(spark):
    texts = [make_markov_text(seed) for seed in range(400)] + ["never seen", None, "w1"]
    docs = create_docs_df(spark, [*enumerate(texts)])
    is_training = col("doc_id") < 300
    model = InterpolatedModel.fit(docs, is_training, order=3, block_tokens=700)
    actual = sorted(model.scores().collect())
    expected = brute_force(texts[:300], texts, model.mixture.weights)
    assert [row.score for row in actual] == pytest.approx(expected)
    assert sum(row.score for row in actual[300:]) > 0.7 * sum(
        row.base_score for row in actual[300:]
    )
    single_block_scores = sorted(score_documents(docs, is_training).collect())
    assert [row.score for row in single_block_scores] == pytest.approx(expected)


def test_scores_are_unchanged_with_two_relay_levels(spark, monkeypatch):
    docs = create_docs_df(
        spark, [(seed, make_markov_text(seed)) for seed in range(200)]
    )
    is_training = col("doc_id") < 150
    expected = sorted(score_documents(docs, is_training, order=2).collect())
    monkeypatch.setattr(relays, "FAN_IN", 4)
    model = InterpolatedModel.fit(docs, is_training, order=2, block_tokens=150)
    assert model.blocks.count() > relays.FAN_IN**2
    assert np.array(sorted(model.scores().collect())) == pytest.approx(
        np.array(expected)
    )


def test_weights_maximize_held_out_likelihood():
    buckets = np.array([1, 1, 2, 2])
    ratios = np.array([0, 10, 0, 10])
    weights = learn_weights(buckets, ratios, np.array([50_000, 50_000, 10_000, 90_000]))
    assert weights[:3] == pytest.approx([0, 4 / 9, 8 / 9], abs=1e-3)
    assert weights[1] < weights[3] < weights[2]


def test_handles_edge_cases_and_conflicting_columns(spark):
    result = score_documents(
        with_conflicting_columns(create_docs_df(spark, make_edge_case_rows())),
        col("doc_id") > 2,
    ).collect()
    expected_lengths = sorted(len(ngrams(text, 1)) for _, text in make_edge_case_rows())
    train_tokens = sum(row.n_tokens for row in result if row.is_training)
    assert sorted(row.n_tokens for row in result) == expected_lengths
    assert {row.train_tokens for row in result} == {train_tokens}
    assert all(-1e6 < row.score < 0 for row in result)
    assert all(row.n_known == row.n_tokens for row in result if row.is_training)


def test_handles_empty_training_set_and_empty_input(spark):
    result = score_documents(create_docs_df(spark, [(1, "a b")]), lit(False), order=2)
    assert [tuple(row) for row in result.collect()] == [(1, False, 3, 0, 0, 0.0, 0.0)]
    assert (
        score_documents(create_docs_df(spark, []), lit(True), order=1).collect() == []
    )


def test_outperforms_unigram_baseline_on_sample_corpus(spark, database):
    actual = collect_by_id(language_model_scores(spark, get_table_folder()))
    for doc_id, *expected in database.sql(UNIGRAM_BASELINE).fetchall():
        assert list(actual[doc_id])[1:6] == pytest.approx(expected)
    held_out = [row for row in actual.values() if row.held_out]
    assert sum(row.score for row in held_out) > sum(row.base_score for row in held_out)
