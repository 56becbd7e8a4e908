"""Document scoring with an n-gram language model smoothed by deleted interpolation.

A-Z are lowercased, words are split on ASCII whitespace, and an end token is appended to each text.
Each order interpolates its maximum-likelihood estimate with the next lower order, down to a uniform
distribution over the vocabulary plus one unknown token. The mixture weight depends on the context's
frequency bucket. A tenth of the training texts is held out (*deleted*) from the counts to fit these
weights by expectation-maximization (EM); scoring then uses the counts from all training texts.

Counts are never collected on one node. Documents are packed into blocks. Each block sends the
64-bit hashes and local counts of its distinct n-grams to the hash buckets that own them, and
receives the global totals. A frequent word therefore costs one entry per block regardless of its
frequency, and relays pre-aggregate those entries so that they do not all land in a single task.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace
from functools import reduce
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, pmod, size, when, xxhash64
from pyspark.sql.pandas.types import from_arrow_schema

from opsight.llm import arrays
from opsight.llm.columns import text_bytes, text_or_empty
from opsight.llm.frames import stage_and_sum
from opsight.llm.relays import Exchange

# Additive smoothing pseudo-count for each token in the unigram baseline.
BASE_SMOOTHING = 0.1

_UNUSED, _RETAINED, _DELETED = range(3)
_HELD_OUT_MODULUS = 10
_END_TOKEN = b""
_CONTEXT_BUCKETS = 128
_RATIO_STEPS_PER_DOUBLING = 16
_EM_ITERATIONS = 200

_BLOCK_SCHEMA = pa.schema(
    {
        "block": pa.int64(),
        "role": pa.int64(),
        "doc_ids": pa.list_(pa.int64()),
        "lengths": pa.list_(pa.int64()),
        "n_tokens": pa.int64(),
        "words": pa.binary(),
        "tokens": pa.binary(),
    }
)
_TOTALS_SCHEMA = "block long, role long, bucket long, counts binary, retained binary, n_distinct long"
_CELLS_SCHEMA = "bucket long, step long, count_all long"
_SCORES_SCHEMA = """doc_id long, is_training boolean, n_tokens long, n_known long, train_tokens long,
    base_score double, score double"""


def score_documents(
    docs: DataFrame, is_training: Column, *, order: int = 3, block_tokens: int = 2**20
) -> DataFrame:
    """Fit a model on the rows where `is_training` is true, then score every row.

    Each output row has `doc_id`, `is_training`, `n_tokens`, `n_known` (tokens seen in training),
    `train_tokens`, and two log10 probabilities of the text: `base_score` under the smoothed unigram
    baseline and `score` under the model. Null text is treated as empty, so it has only the end
    token. Rows are not deduplicated. If there are no training rows, every token maps to the unknown
    token, which then has probability 1.
    """
    return InterpolatedModel.fit(docs, is_training, order, block_tokens).scores()


@dataclass(frozen=True)
class Mixture:
    """Training set sizes and interpolation weights per order and context-frequency bucket."""

    texts: int
    tokens: int
    vocabulary: int
    weights: tuple[np.ndarray, ...] = ()

    def estimate(
        self, block: _Block, counts: list[np.ndarray]
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each token's context bucket and relative frequency for the last order in `counts`.

        The context count is the count of the (n-1)-gram ending at the previous token. Bucket 0 is
        reserved for unseen contexts; the rest are log-spaced, with two buckets per doubling.
        """
        context_counts = np.full(len(counts[0]), float(self.tokens))
        if len(counts) > 1:
            context_counts[1:] = counts[-2][:-1]
            context_counts[block.starts] = self.texts
        divisors = np.maximum(context_counts, 1)
        return (2 * np.log2(divisors)).astype(np.int64) + (context_counts > 0), counts[
            -1
        ] / divisors

    def probabilities(self, block: _Block, counts: list[np.ndarray]) -> np.ndarray:
        """Return each token's probability, interpolated over the orders with fitted weights."""
        probs = np.full(len(counts[0]), 1 / (self.vocabulary + 1))
        for order, weights in enumerate(self.weights, 1):
            buckets, estimates = self.estimate(block, counts[:order])
            probs += weights[buckets] * (estimates - probs)
        return probs


@dataclass(frozen=True)
class InterpolatedModel:
    """A fitted model: corpus blocks, training counts for each block's n-grams, and the mixture."""

    blocks: DataFrame
    totals: DataFrame
    mixture: Mixture

    @classmethod
    def fit(
        cls, docs: DataFrame, is_training: Column, order: int, block_tokens: int
    ) -> InterpolatedModel:
        """Count n-grams one order at a time, then fit the weights from the lowest order up."""
        metrics = {"texts": size("doc_ids"), "tokens": col("n_tokens")}
        blocks_df, sums = stage_and_sum(
            _pack_blocks(docs, is_training, block_tokens),
            blocks=lit(1),
            **{
                f"{name}_{role}": when(col("role") == role, metric)
                for name, metric in metrics.items()
                for role in (_UNUSED, _RETAINED, _DELETED)
            },
        )

        def sum_metrics(*roles: int) -> list[int]:
            return [sum(sums[f"{name}_{role}"] for role in roles) for name in metrics]

        n_buckets = sum_metrics(_UNUSED, _RETAINED, _DELETED)[1] // block_tokens + 1
        orders = range(order, 0, -1)
        count_dfs = (
            _exchange_counts(blocks_df, n, sums["blocks"], n_buckets) for n in orders
        )
        staged_counts = [
            stage_and_sum(df, distinct=col("n_distinct")) for df in count_dfs
        ]
        totals_df = reduce(DataFrame.union, [df for df, _ in staged_counts])
        vocab_size = staged_counts[-1][1]["distinct"]
        model = cls(blocks_df, totals_df, Mixture(*sum_metrics(_RETAINED), vocab_size))
        for _ in range(order):
            weights = (*model.mixture.weights, learn_weights(*model._held_out_counts()))
            model = replace(model, mixture=replace(model.mixture, weights=weights))
        return replace(
            model,
            mixture=Mixture(*sum_metrics(_RETAINED, _DELETED), vocab_size, weights),
        )

    def scores(self) -> DataFrame:
        """Score every document. See `score_documents` for the output columns."""
        mixture = self.mixture

        def score_block(block: _Block, totals: pa.Table) -> pa.Table:
            counts = block.counts(totals, "counts", len(mixture.weights))
            smoothed_total = mixture.tokens + BASE_SMOOTHING * (mixture.vocabulary + 1)
            per_token = {
                "n_known": (counts[0] > 0).astype(np.int64),
                "base_score": np.log10((counts[0] + BASE_SMOOTHING) / smoothed_total),
                "score": np.log10(mixture.probabilities(block, counts)),
            }
            return pa.table(
                {
                    "doc_id": block.doc_ids,
                    "is_training": np.full(len(block.starts), block.role != _UNUSED),
                    "n_tokens": block.lengths,
                    "train_tokens": np.full(len(block.starts), mixture.tokens),
                }
                | {
                    name: np.add.reduceat(per_token[name], block.starts)
                    for name in per_token
                }
            )

        return _apply_per_block(self.blocks, self.totals, score_block, _SCORES_SCHEMA)

    def _held_out_counts(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Count held-out tokens by context bucket and likelihood ratio for the next order.

        Within a bucket, EM only needs the ratio of this order's estimate to the lower-order
        mixture. Quantizing it leaves a few thousand histogram bins, regardless of corpus size.
        """
        mixture = self.mixture
        order = len(self.mixture.weights) + 1

        def build_histogram(block: _Block, totals: pa.Table) -> pa.Table:
            counts = block.counts(totals, "retained", order)
            buckets, estimates = mixture.estimate(block, counts)
            ratios = np.maximum(
                estimates / mixture.probabilities(block, counts), 2.0**-64
            )
            steps = np.rint(_RATIO_STEPS_PER_DOUBLING * np.log2(ratios)).astype(
                np.int64
            )
            bins = pa.table({"bucket": buckets, "step": steps}).filter(buckets > 0)
            grouped = bins.group_by(["bucket", "step"], use_threads=False)
            return grouped.aggregate([([], "count_all")])

        held_out_df = self.blocks.where(col("role") == _DELETED)
        totals_df = self.totals.where(
            col("retained").isNotNull() & (col("order") <= order)
        )
        bins = _apply_per_block(
            held_out_df, totals_df.drop("counts"), build_histogram, _CELLS_SCHEMA
        ).groupBy("bucket", "step")
        histogram = bins.sum("count_all").toArrow().sort_by("step").sort_by("bucket")
        buckets, steps, token_counts = (
            column.to_numpy() for column in histogram.columns
        )
        return buckets, 2.0 ** (steps / _RATIO_STEPS_PER_DOUBLING), token_counts


def learn_weights(
    buckets: np.ndarray, ratios: np.ndarray, token_counts: np.ndarray
) -> np.ndarray:
    """Fit each bucket's interpolation weight with EM to maximize the held-out likelihood.

    `token_counts` holds the number of tokens per bucket and likelihood ratio. Each bucket is
    smoothed with one pseudo-token at the global average, so empty buckets still get a weight and
    no weight reaches 1.
    """
    weights = np.full(_CONTEXT_BUCKETS, 0.5)
    bucket_counts = np.bincount(buckets, token_counts, _CONTEXT_BUCKETS)
    for _ in range(_EM_ITERATIONS):
        weighted_ratios = weights[buckets] * ratios
        posteriors = weighted_ratios / (weighted_ratios + 1 - weights[buckets])
        expected = np.bincount(buckets, token_counts * posteriors, _CONTEXT_BUCKETS)
        weights = (expected + (expected.sum() + 0.5) / (bucket_counts.sum() + 1)) / (
            bucket_counts + 1
        )
    weights[0] = 0
    return weights


class _Block:
    """Documents with the same role, loaded from a row of dictionary-encoded word hashes."""

    def __init__(self, row: pa.Table | pa.RecordBatch):
        self.role = row["role"][0].as_py()
        self.doc_ids = row["doc_ids"][0].values
        self.lengths = row["lengths"][0].values.to_numpy()
        self.starts = arrays.lengths_to_offsets(self.lengths)[:-1]
        word_hashes, _ = arrays.unpack(row["words"], np.uint64)
        self._hashes = word_hashes[arrays.unpack(row["tokens"], np.int32)[0]]

    def ngrams(self, order: int) -> np.ndarray:
        """Return the hash of the n-gram ending at each token, padding the start of each text."""
        keys = self._hashes
        for _ in range(1, order):
            context_hashes = np.roll(keys, 1)
            context_hashes[self.starts] = 1
            keys = arrays.mix_hashes(context_hashes) + self._hashes
        return keys

    def counts(self, totals: pa.Table, column: str, max_order: int) -> list[np.ndarray]:
        """Return the count of the n-gram ending at each token, for each order up to `max_order`."""
        totals = totals.sort_by("bucket")
        counts_by_order = []
        for order in range(1, max_order + 1):
            packed_counts = totals[column].filter(totals["order"].to_numpy() == order)
            keys = pa.array(self.ngrams(order)).dictionary_encode()
            counts = np.empty(len(keys.dictionary))
            counts[np.argsort(keys.dictionary.to_numpy())] = _unpack_counts(
                packed_counts
            )
            counts_by_order.append(counts[keys.indices.to_numpy()])
        return counts_by_order


def _pack_blocks(docs: DataFrame, is_training: Column, block_tokens: int) -> DataFrame:
    """Tokenize documents and pack them into blocks by role.

    The held-out split is by text hash, so duplicates cannot leak across it.
    """
    is_held_out = pmod(xxhash64(text_or_empty()), lit(_HELD_OUT_MODULUS)) == 0
    role = when(
        is_training, when(is_held_out, _DELETED).otherwise(_RETAINED)
    ).otherwise(_UNUSED)

    def build_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block_ids = count(TaskContext.get().partitionId() << 32)
        buffers, token_counts = {}, {}
        for batch in batches:
            for doc_id, role, text in zip(
                *(column.to_pylist() for column in batch.columns)
            ):
                hashes = arrays.word_hashes([*text.lower().split(), _END_TOKEN])
                buffers.setdefault(role, []).append((doc_id, hashes))
                token_counts[role] = token_counts.get(role, 0) + len(hashes)
                if token_counts[role] >= block_tokens:
                    del token_counts[role]
                    yield _block_row(next(block_ids), role, buffers.pop(role))
        for role, hashed_docs in buffers.items():
            yield _block_row(next(block_ids), role, hashed_docs)

    texts_df = docs.select(col("doc_id").cast("long"), role, text_bytes()).toDF(
        "id", "role", "text"
    )
    return texts_df.mapInArrow(build_blocks, from_arrow_schema(_BLOCK_SCHEMA))


def _block_row(
    block_id: int, role: int, hashed_docs: list[tuple[int, np.ndarray]]
) -> pa.RecordBatch:
    doc_ids, hashes = zip(*hashed_docs)
    tokens = pa.array(np.concatenate(hashes)).dictionary_encode()
    packed = [
        array.to_numpy().tobytes() for array in (tokens.dictionary, tokens.indices)
    ]
    values = [
        block_id,
        role,
        doc_ids,
        [len(doc) for doc in hashes],
        len(tokens),
        *packed,
    ]
    return pa.record_batch([[value] for value in values], _BLOCK_SCHEMA)


def _exchange_counts(
    blocks: DataFrame, order: int, n_blocks: int, n_buckets: int
) -> DataFrame:
    """Return the training counts of each block's n-grams, per block and bucket, in key order."""

    def build_requests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (
            batch.slice(index, 1) for batch in batches for index in range(len(batch))
        ):
            keys = np.sort(_Block(row).ngrams(order))
            run_offsets = arrays.run_bounds(keys)
            bucket_ids, offsets = arrays.bucket_bounds(
                keys[run_offsets[:-1]], n_buckets
            )
            yield pa.record_batch(
                {
                    "block": pa.repeat(row["block"][0], len(bucket_ids)),
                    "role": pa.repeat(row["role"][0], len(bucket_ids)),
                    "bucket": bucket_ids,
                    "keys": arrays.pack(keys[run_offsets[:-1]], offsets),
                    "counts": _pack_counts(np.diff(run_offsets), offsets),
                }
            )

    requests_df = blocks.mapInArrow(
        build_requests, "block long, role long, bucket long, keys binary, counts binary"
    )
    exchange = Exchange(
        sender="block",
        answer=_sum_bucket_counts,
        answer_schema=_TOTALS_SCHEMA,
        merge=_merge_requests,
        merged_columns="keys binary, counts binary",
        share_out=_split_response,
        alike=["role"],
    )
    return (
        exchange.run(requests_df, n_blocks).drop("role").withColumn("order", lit(order))
    )


def _sum_bucket_counts(asked: pa.Table) -> pa.Table:
    """Sum the training counts of the n-grams in one bucket.

    Held-out blocks also receive the retained counts. One row carries the distinct n-gram count.
    """
    keys, offsets = arrays.unpack(asked["keys"], np.uint64)
    key_indices = pa.array(keys).dictionary_encode().indices.to_numpy()
    request_roles = asked["role"].to_numpy()
    local_counts = _unpack_counts(asked["counts"])
    roles = np.repeat(request_roles, np.diff(offsets))
    counts = np.bincount(key_indices, local_counts * (roles != _UNUSED))
    retained = _pack_counts(
        np.bincount(key_indices, local_counts * (roles == _RETAINED))[key_indices],
        offsets,
    )
    retained = pc.if_else(request_roles == _DELETED, retained, None)
    return _build_totals_table(
        asked,
        _pack_counts(counts[key_indices], offsets),
        retained,
        np.count_nonzero(counts),
    )


def _merge_requests(asked: pa.Table) -> dict[str, bytes]:
    """Merge several blocks' requests to a bucket into one, summing the counts per key."""
    keys, key_indices = np.unique(
        arrays.unpack(asked["keys"], np.uint64)[0], return_inverse=True
    )
    counts = np.bincount(key_indices, _unpack_counts(asked["counts"]))
    packed_counts = _pack_counts(counts, arrays.lengths_to_offsets([len(keys)]))
    return {"keys": keys.tobytes(), "counts": packed_counts[0].as_py()}


def _split_response(asked: pa.Table, answer: pa.Table) -> pa.Table:
    """Split the response to a merged request into one response per block."""
    keys, offsets = arrays.unpack(asked["keys"], np.uint64)
    _, key_indices = np.unique(keys, return_inverse=True)

    def split_column(column: str) -> pa.Array:
        if answer[column].null_count:
            return pa.nulls(len(asked), pa.binary())
        return _pack_counts(_unpack_counts(answer[column])[key_indices], offsets)

    return _build_totals_table(
        asked,
        split_column("counts"),
        split_column("retained"),
        answer["n_distinct"][0].as_py(),
    )


def _build_totals_table(
    asked: pa.Table, counts: pa.Array, retained: pa.Array, n_distinct: int
) -> pa.Table:
    request_cols = {name: asked[name] for name in ("block", "role", "bucket")}
    distinct_counts = n_distinct * (np.arange(len(asked)) == 0)
    return pa.table(
        request_cols
        | {"counts": counts, "retained": retained, "n_distinct": distinct_counts}
    )


def _pack_counts(counts: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Serialize each range of counts in the smallest dtype that fits, prefixed by a width byte."""
    chunks = np.split(counts, offsets[1:-1])
    downcast = (chunk.astype(np.min_scalar_type(int(chunk.max()))) for chunk in chunks)
    return pa.array(
        [bytes([chunk.itemsize]) + chunk.tobytes() for chunk in downcast], pa.binary()
    )


def _unpack_counts(column: pa.ChunkedArray) -> np.ndarray:
    rows = column.to_pylist()
    return np.concatenate([np.frombuffer(row, f"u{row[0]}", offset=1) for row in rows])


def _apply_per_block(
    blocks: DataFrame,
    totals: DataFrame,
    block_fn: Callable[[_Block, pa.Table], pa.Table],
    schema: str,
) -> DataFrame:
    cogrouped = blocks.groupBy("block").cogroup(totals.groupBy("block"))
    return cogrouped.applyInArrow(
        lambda row, block_totals: block_fn(_Block(row), block_totals), schema
    )
