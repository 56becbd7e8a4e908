"""Train the toxicity grammar's insult lexicon from labelled documents.

Spark counts every word and stem in toxic and clean examples and shortlists those associated with
the toxic class. It then runs the grammar with the shortlist, so negated or quoted occurrences are
down-weighted as they are in scoring. Terms found in many unrelated toxic texts and few clean ones
are *high-confidence* and get most of their weight from a shared coefficient. Other terms are added
by forward selection while they improve the fit, which excludes words that only co-occur with
insults.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, desc, length, log, xxhash64

from opsight.llm.columns import valid_text
from opsight.llm.frames import stage_and_sum, with_computed_columns
from opsight.llm.toxicity import INSULT_WEIGHT, ClauseMatcher, Lexicon, terms, tokens

_MIN_LIFT = 3
# Minimum toxic fraction and log-likelihood ratio against the base rate for a high-confidence term.
_SURE_SHARE, _SURE_EVIDENCE = 0.85, 13.0
_CANDIDATE_WEIGHTS = (-3.0, 1.0, 2.0, 4.0, 8.0)
_PRIOR_VARIANCE = 25.0
_LENGTH_UNIT = 10_000
_CONTEXT_CHARS = 12
_OCCURRENCES_SCHEMA = "uses array<struct<term: int, amount: double, context: long>>"


def learn_lexicon(
    docs: DataFrame,
    labels: DataFrame,
    *,
    max_examples: int = 20_000,
    max_candidates: int = 3_000,
    max_terms: int = 200,
) -> Lexicon:
    """Extend the built-in lexicon from `labels` (`doc_id`, `toxic` 0 or 1) and the texts in `docs`.

    At most `max_examples` labelled documents are sampled by hash. Rows with a null label or id are
    ignored, conflicting labels for a document or text resolve to toxic, and texts are deduplicated.
    Returns the built-in lexicon if either class has no examples.
    """
    examples, class_counts = stage_and_sum(
        _sample_examples(docs, labels, max_examples),
        toxic=col("toxic"),
        clean=~col("toxic"),
    )
    candidates = (
        _shortlist_candidates(examples, max_candidates, **class_counts)
        if all(class_counts.values())
        else []
    )
    return (
        _forward_select(
            _collect_occurrences(examples, candidates), candidates, max_terms
        )
        if candidates
        else Lexicon()
    )


def _sample_examples(
    docs: DataFrame, labels: DataFrame, max_examples: int
) -> DataFrame:
    labels_by_doc = labels.dropna(subset=["doc_id", "toxic"]).groupBy("doc_id")
    hash_ordered_labels = labels_by_doc.agg(
        (F.max("toxic") == 1).alias("toxic")
    ).orderBy(xxhash64("doc_id"))
    texts = docs.select("doc_id", valid_text().alias("text"))
    labelled = texts.join(broadcast(hash_ordered_labels.limit(max_examples)), "doc_id")
    return labelled.groupBy("text").agg(F.max("toxic").alias("toxic"))


def _shortlist_candidates(
    examples: DataFrame, size: int, toxic: int, clean: int
) -> list[str]:
    """Return the terms most associated with toxic labels, words before stems and longest first."""

    def count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cached_terms = lru_cache(2**16)(terms)
        for batch in batches:
            counts_by_label = {False: Counter(), True: Counter()}
            for text, is_toxic in zip(
                batch["text"].to_pylist(), batch["toxic"].to_pylist()
            ):
                counts_by_label[is_toxic].update(
                    set(chain.from_iterable(map(cached_terms, set(tokens(text)))))
                )
            for is_toxic, term_counts in counts_by_label.items():
                doc_counts = np.fromiter(term_counts.values(), np.int64)
                columns = [
                    pa.array(list(term_counts), pa.string()),
                    doc_counts * is_toxic,
                    doc_counts,
                ]
                yield pa.record_batch(columns, ["term", "toxic", "total"])

    partial_counts = examples.mapInArrow(
        count_terms, "term string, toxic long, total long"
    )
    term_stats = partial_counts.groupBy("term").agg(
        F.sum("toxic").alias("support"),
        (
            F.sum("toxic") / toxic / ((F.sum("total") - F.sum("toxic") + 1) / clean)
        ).alias("lift"),
    )
    high_lift_terms = term_stats.where(
        (col("support") > 1) & (col("lift") >= _MIN_LIFT)
    )
    top_terms = high_lift_terms.orderBy(
        desc(col("support") * log("lift")), "term"
    ).limit(size)
    return sorted(
        (row.term for row in top_terms.collect()),
        key=lambda t: (t[-1] == "*", -len(t), t),
    )


def _collect_occurrences(examples: DataFrame, candidates: list[str]) -> pa.Table:
    """Collect each example's label, length and candidate term occurrences (`uses`).

    Each entry holds the term's abuse score at unit weight (`amount`) and a hash of its first
    `context`.
    """
    term_ids = {term: term_id for term_id, term in enumerate(candidates)}

    def build_extractor():
        matcher = ClauseMatcher(Lexicon(dict.fromkeys(term_ids, 1.0)))

        def extract_occurrences(text: str) -> list[tuple[int, float, int]]:
            scores, contexts = Counter(), {}
            for clause, matches in matcher.abuses(text).items():
                for word, weight in matches:
                    matched_ids = [
                        term_ids[term] for term in terms(word) if term in term_ids
                    ]
                    scores.update(
                        {term_id: weight / len(matched_ids) for term_id in matched_ids}
                    )
                    contexts |= {
                        t: _context_hash(clause, word)
                        for t in matched_ids
                        if t not in contexts
                    }
            return [(term_id, scores[term_id], contexts[term_id]) for term_id in scores]

        return lambda texts: [list(map(extract_occurrences, texts.to_pylist()))]

    occurrences = with_computed_columns(
        examples, col("text"), _OCCURRENCES_SCHEMA, build_extractor
    )
    features = occurrences.withColumns(
        {"order": xxhash64("text"), "length": length("text")}
    )
    return features.drop("text").toArrow().sort_by("order")


def _context_hash(clause: str, word: str) -> int:
    before, _, after = f" {clause} ".partition(f" {word} ")
    return xxhash.xxh32_intdigest(
        f"{before[-_CONTEXT_CHARS:]} {after[:_CONTEXT_CHARS]}".encode()
    )


def _high_confidence_terms(
    occurrences: pd.DataFrame, candidates: list[str], base_rate: float
) -> list[int]:
    """Return high-confidence term ids, strongest first, excluding any that overlap a stronger term.

    Occurrences are deduplicated by context. Otherwise every rare word in a frequently copied
    passage would qualify.
    """
    deduplicated = occurrences.drop_duplicates(["term", "context", "toxic"])
    counts = np.bincount(deduplicated.term, minlength=len(candidates))
    toxic_rate = np.bincount(
        deduplicated.term, deduplicated.toxic, len(candidates)
    ) / np.maximum(counts, 1)
    clipped = toxic_rate.clip(1e-9, 1 - 1e-9)
    llr = counts * (
        clipped * np.log(clipped / base_rate)
        + (1 - clipped) * np.log((1 - clipped) / (1 - base_rate))
    )
    is_high_confidence = (toxic_rate >= max(_SURE_SHARE, base_rate)) & (
        llr >= _SURE_EVIDENCE
    )
    selected, overlapping_terms = {}, set()
    for term_id in sorted(
        np.flatnonzero(is_high_confidence).tolist(), key=lambda term_id: -llr[term_id]
    ):
        variants = terms(candidates[term_id].rstrip("*"))
        if candidates[term_id] not in overlapping_terms and selected.keys().isdisjoint(
            variants
        ):
            selected[candidates[term_id]] = term_id
            overlapping_terms.update(variants)
    return list(selected.values())


def _forward_select(
    examples: pa.Table, candidates: list[str], max_terms: int
) -> Lexicon:
    """Fit a logistic model by forward selection, rescaled so a score of 1 means probability 0.5."""
    is_toxic = examples["toxic"].to_numpy()
    occurrence_lists = examples["uses"].combine_chunks()
    signs = np.where(is_toxic, 1.0, -1.0)
    example_ids = occurrence_lists.value_parent_indices().to_numpy()
    occurrences = (
        pa.Table.from_struct_array(occurrence_lists.flatten())
        .to_pandas()
        .assign(toxic=is_toxic[example_ids])
    )
    term_ids = occurrences.term.to_numpy()
    scores = occurrences.amount.to_numpy()

    def build_feature(*ids: int) -> np.ndarray:
        return np.bincount(example_ids, scores * np.isin(term_ids, ids), len(signs))

    high_confidence_ids = _high_confidence_terms(
        occurrences, candidates, is_toxic.mean()
    )[:max_terms]
    lengths = examples["length"].to_numpy() / _LENGTH_UNIT
    design = np.column_stack(
        [
            np.ones(len(signs)),
            -lengths,
            build_feature(*high_confidence_ids),
            *map(build_feature, high_confidence_ids),
        ]
    )
    selected_ids = list(high_confidence_ids)
    weights = _fit_logistic_regression(design, signs, np.zeros(design.shape[1]))
    signed_scores = signs[example_ids] * scores
    min_gain = np.log(len(signs))
    while len(selected_ids) < max_terms:
        margins = (signs * (design @ weights))[example_ids]
        loss_reductions = (
            _logistic_loss(margins) - _logistic_loss(margins + w * signed_scores)
            for w in _CANDIDATE_WEIGHTS
        )
        gains = np.max(
            [
                np.bincount(term_ids, reduction, len(candidates))
                for reduction in loss_reductions
            ],
            axis=0,
        )
        gains[selected_ids] = 0
        best_id = int(gains.round(6).argmax())
        if gains[best_id] < min_gain:
            break
        selected_ids.append(best_id)
        design = np.column_stack([design, build_feature(best_id)])
        weights = _fit_logistic_regression(design, signs, np.append(weights, 0))

    steepness = max(-float(weights[0]), 1.0)
    insults = dict(Lexicon().insults)
    _, length_penalty, shared_weight, *term_weights = (weights / steepness).tolist()
    for term_id, weight in zip(selected_ids, term_weights):
        is_high_confidence = term_id in high_confidence_ids
        insults[candidates[term_id]] = (
            max(weight + shared_weight, INSULT_WEIGHT) if is_high_confidence else weight
        )
    return Lexicon(insults, steepness, max(length_penalty, 0.0) / _LENGTH_UNIT)


def _logistic_loss(margins: np.ndarray) -> np.ndarray:
    return np.logaddexp(0, -margins)


def _fit_logistic_regression(
    design: np.ndarray, signs: np.ndarray, weights: np.ndarray
) -> np.ndarray:
    """Fit a ridge logistic regression using Newton's method with backtracking line search."""

    def compute_loss(trial_weights: np.ndarray) -> float:
        return _logistic_loss(
            signs * (design @ trial_weights)
        ).sum() + trial_weights @ trial_weights / (2 * _PRIOR_VARIANCE)

    while True:
        error_probs = np.exp(-_logistic_loss(-signs * (design @ weights)))
        neg_gradient = design.T @ (signs * error_probs) - weights / _PRIOR_VARIANCE
        hessian = (design.T * (error_probs * (1 - error_probs))) @ design
        step = np.linalg.solve(
            hessian + np.eye(len(weights)) / _PRIOR_VARIANCE, neg_gradient
        )
        current_loss = compute_loss(weights)
        while compute_loss(weights + step) > current_loss:
            step /= 2
        weights = weights + step
        if np.abs(step).max() < 1e-3:
            return weights
