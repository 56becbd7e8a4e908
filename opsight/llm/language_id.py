"""Language identification with a string kernel and kernel ridge regression.

The blended-spectrum presence kernel of two texts is the number of distinct byte n-grams (n = 1 to
4) they share, divided by the geometric mean of their distinct n-gram counts. Feature hashing maps
n-grams to a fixed number of slots, so kernels reduce to matrix products. The Nystroem approximation
expresses each language's one-vs-rest regression as a weighted sum of kernels against a few hundred
*landmark* texts.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, map_from_arrays, xxhash64

from opsight.llm import arrays
from opsight.llm.columns import valid_text
from opsight.llm.frames import stage, with_computed_columns

UNDETERMINED = "und"
MAX_LANGUAGES = 500

_MAX_NGRAM_LENGTH = 4
_SLOT_BITS = 16
_SLOT_MULTIPLIER = np.uint32(0x9E3779B1)
_TEXT_BATCH_SIZE = 32
_TRAINING_TASKS = 12
# Map non-letter ASCII characters to spaces, since they carry little language signal.
_NORMALIZATION_TABLE = bytes(
    byte if byte > 0x7F or chr(byte).isalpha() else 0x20 for byte in range(256)
)


@dataclass(frozen=True)
class KernelClassifier:
    """A trained classifier whose weights combine landmark vectors and per-language coefficients.

    Multiplying a text's presence vector by `weights` is equivalent to multiplying its landmark
    kernels by the coefficients.
    """

    languages: Sequence[str]
    weights: np.ndarray


def train_classifier(
    examples: DataFrame,
    *,
    max_examples: int = 20_000,
    landmarks: int = 512,
    ridge: float = 0.01,
) -> KernelClassifier:
    """Fit one-vs-rest regressions on the `text` and `lang` columns.

    Samples up to `max_examples` distinct texts by hash, roughly balanced across languages. Rows
    with a null language or no letters are ignored; if none remain, the classifier always predicts
    `und`. Tasks compute partial sums of the normal equations, whose dimension is set by `landmarks`
    rather than by the sample size.
    """
    sample_df, languages = _balanced_sample(examples, max_examples)
    if not languages:
        return KernelClassifier(
            [UNDETERMINED], np.zeros((2**_SLOT_BITS, 1), np.float32)
        )
    candidates = sample_df.filter(
        col("draw") <= _sampling_threshold(sample_df, landmarks)
    ).toArrow()
    packed_landmarks = candidates.sort_by(
        [("draw", "ascending"), ("lang", "ascending")]
    )["present"][:landmarks]
    landmarks_bc = examples.sparkSession.sparkContext.broadcast(
        packed_landmarks.combine_chunks()
    )

    def sum_normal_equations(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        slots, basis = _landmark_vectors(landmarks_bc.value)
        sums = np.zeros((len(basis), len(basis) + len(languages)))
        for batch in batches:
            for start in range(0, len(batch), 4 * _TEXT_BATCH_SIZE):
                rows = batch.slice(start, 4 * _TEXT_BATCH_SIZE)
                kernels = (
                    _unit_vectors(_unpack_presence(rows["present"]), slots) @ basis.T
                ).astype(float)
                targets = np.equal.outer(rows["lang"].to_pylist(), languages)
                sums += kernels.T @ np.hstack([kernels, targets])
        yield pa.record_batch({"sums": [sums.tobytes()]})

    partial_sums_df = sample_df.repartition(_TRAINING_TASKS).mapInArrow(
        sum_normal_equations, "sums binary"
    )
    slots, basis = _landmark_vectors(packed_landmarks)
    sums = sum(np.frombuffer(row.sums) for row in partial_sums_df.collect()).reshape(
        len(basis), -1
    )
    gram_matrix, rhs = np.hsplit(sums, [len(basis)])
    coefficients = np.linalg.lstsq(
        gram_matrix + ridge * basis @ basis.T, rhs, rcond=1e-12
    )[0]
    weights = np.zeros((2**_SLOT_BITS, len(languages)), np.float32)
    weights[slots] = basis.T @ coefficients.astype(np.float32)
    return KernelClassifier(languages, weights)


def identify_language(docs: DataFrame, classifier: KernelClassifier) -> DataFrame:
    """Add the predicted language `lang_pred` and its regression `score`, clipped to [0, 1].

    Reads only `text`, without truncation. Null texts and texts with no letters get `und` with score
    0, as does every text if there was no usable training data. Ties are broken by language sort
    order.
    """
    languages = np.array([*classifier.languages, UNDETERMINED], object)
    weights_bc = docs.sparkSession.sparkContext.broadcast(classifier.weights)

    def classify(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        strings = texts.to_pylist()
        raw_scores = np.vstack(
            [
                _unit_vectors(batch) @ weights_bc.value
                for batch in _presence_vectors(strings)
            ]
        )
        has_letter = np.array([any(map(str.isalpha, text)) for text in strings])
        scores = raw_scores.max(axis=1).clip(0, 1).astype(float).round(5)
        return (
            languages[np.where(has_letter, raw_scores.argmax(axis=1), -1)],
            scores * has_letter,
        )

    return with_computed_columns(
        docs, valid_text(), "lang_pred string, score double", lambda: classify
    )


def _balanced_sample(
    examples: DataFrame, max_examples: int
) -> tuple[DataFrame, list[str]]:
    """Return a stratified sample (`draw`, `lang`, bit-packed `present`) and the sorted languages.

    Keeps the texts with the lowest `draw`, a text hash scaled by the language's distinct text
    count, so rare languages are included in full.
    """
    valid_df = examples.select(col("lang").cast("string"), valid_text().alias("text"))
    valid_df = valid_df.filter(col("lang").isNotNull() & col("text").rlike(r"\p{L}"))
    hashed_df = valid_df.withColumn("hash", xxhash64("text") / 2.0**64 + 0.5)
    distinct_df = stage(hashed_df.select("lang", "hash").distinct())
    lang_counts = dict(distinct_df.groupBy("lang").count().take(MAX_LANGUAGES + 1))
    if len(lang_counts) > MAX_LANGUAGES:
        raise ValueError(f"lang has more than {MAX_LANGUAGES} values")
    if not lang_counts:
        return distinct_df, []
    count_map = map_from_arrays(lit(list(lang_counts)), lit(list(lang_counts.values())))
    sample_key = col("hash") * count_map[col("lang")]
    threshold = _sampling_threshold(
        distinct_df.withColumn("draw", sample_key), max_examples
    )
    selected_df = hashed_df.withColumn("draw", sample_key).filter(
        sample_key <= threshold
    )

    def pack_presence(texts: pa.Array) -> list[list[bytes]]:
        batches = _presence_vectors(texts.to_pylist())
        return [[np.packbits(row).tobytes() for batch in batches for row in batch]]

    deduplicated_df = selected_df.dropDuplicates(["lang", "hash"])
    sample_df = with_computed_columns(
        deduplicated_df, col("text"), "present binary", lambda: pack_presence
    )
    return stage(sample_df.select("draw", "lang", "present")), sorted(lang_counts)


def _sampling_threshold(df: DataFrame, sample_size: int) -> float:
    """Return the `draw` cutoff that selects `sample_size` rows, sorting only that column."""
    return (
        df.select("draw")
        .orderBy("draw")
        .limit(sample_size)
        .agg(F.max("draw"))
        .first()[0]
    )


def _presence_vectors(texts: Sequence[str]) -> Iterator[np.ndarray]:
    """Yield a boolean matrix per batch, with one row per text marking its n-gram hash slots."""
    for start in range(0, len(texts), _TEXT_BATCH_SIZE):
        batch = texts[start : start + _TEXT_BATCH_SIZE]
        presence = np.zeros((len(batch), 2**_SLOT_BITS), bool)
        for row, text in zip(presence, batch):
            data = np.frombuffer(
                f" {text.lower()} ".encode().translate(_NORMALIZATION_TABLE), np.uint8
            )
            ngrams = np.zeros(len(data) + 1, np.uint32)
            for offset in range(_MAX_NGRAM_LENGTH):
                ngrams = ngrams[:-1] << 8 | data[offset:]
                row[(ngrams * _SLOT_MULTIPLIER >> 32 - _SLOT_BITS).astype(np.intp)] = (
                    True
                )
        yield presence


def _unpack_presence(packed: pa.Array) -> np.ndarray:
    return (
        np.unpackbits(arrays.unpack(packed, np.uint8)[0])
        .view(bool)
        .reshape(len(packed), -1)
    )


def _unit_vectors(
    presence: np.ndarray, slots: np.ndarray | slice = slice(None)
) -> np.ndarray:
    """L2-normalize the rows so that dot products are kernel values, then select `slots`."""
    norms = np.sqrt([np.count_nonzero(row) for row in presence], dtype=np.float32)
    return presence[:, slots] * (1 / norms[:, None])


def _landmark_vectors(packed: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the slots set in any landmark and the landmark unit vectors restricted to them."""
    presence = _unpack_presence(packed)
    slots = np.flatnonzero(presence.any(axis=0))
    return slots, _unit_vectors(presence, slots)
