"""Benchmark contamination detection using word-level suffix arrays over the training corpus.

Each batch of documents forms a shard with its own suffix array. Every suffix of every benchmark
item is binary-searched in each shard to find its longest exact match. If the match covers a full
*window*, the suffix array gives all occurrences of that window. The corpus is never shuffled.

A-Z are lowercased, and a word is a run of ASCII letters, digits and non-ASCII characters. A window
is `window` consecutive words of an item, or the whole item if shorter. Null text has no words.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_union, col, size, sort_array, struct

from opsight.llm import arrays
from opsight.llm.columns import text_bytes, temp_column_name
from opsight.llm.frames import stage, use_small_batches, with_computed_columns
from opsight.llm.suffix_arrays import SuffixArray, Symbols

# The benchmark is broadcast in blocks of this size. Each block requires one pass over the corpus.
BLOCK_BYTES = 4 * 2**20

_ITEM_OVERHEAD = 64
_NORMALIZATION_TABLE = bytes(
    byte if byte > 0x7F or chr(byte).isalnum() else 0x20 for byte in range(256)
).lower()
_HITS_SCHEMA = "n_words long, hit_words array<int>, item_ids array<string>"
_MATCHES_SCHEMA = (
    "item_id string, n_matched long, doc_id long, doc_word long, item_word long"
)


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    *,
    window: int = 10,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Annotate each row of `docs` with its window matches against `benchmark` (`item_id`, `text`).

    Adds `n_words`, `hit_words` (zero-based positions of the matched words) and `item_ids` (IDs of
    the matched items, as sorted, deduplicated strings). Items with a null ID contribute to
    `hit_words` but are omitted from `item_ids`.
    """
    first_block, *remaining_blocks = _blocks(benchmark, block_bytes)
    marked_df = _mark_contamination(docs, first_block, window)
    previous_col = temp_column_name()

    def merge_with_previous(name: str) -> Column:
        return sort_array(array_union(name, col(previous_col)[name]))

    for block in remaining_blocks:
        staged_df = stage(
            marked_df.withColumn(previous_col, struct("hit_words", "item_ids"))
        )
        merged_cols = {
            name: merge_with_previous(name) for name in ("hit_words", "item_ids")
        }
        marked_df = (
            _mark_contamination(staged_df, block, window)
            .withColumns(merged_cols)
            .drop(previous_col)
        )
    return marked_df


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    *,
    window: int = 10,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return the rows of `docs` that contain no benchmark window."""
    wrapped_df = docs.select("text", struct("*").alias("row"))
    marked_df = find_contamination(
        wrapped_df, benchmark, window=window, block_bytes=block_bytes
    )
    return marked_df.filter(size("hit_words") == 0).select("row.*")


def longest_matches(
    docs: DataFrame, benchmark: DataFrame, *, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Return the longest exact match for each item that shares a word with the corpus.

    The match is `n_matched` words long and starts at word offset `item_word` in the item and
    `doc_word` in document `doc_id`. If it occurs more than once, only one occurrence is reported.
    """
    use_small_batches(docs.sparkSession)
    texts_df = docs.select(col("doc_id").cast("long"), text_bytes().alias("text"))

    def find_shard_matches(block: Broadcast) -> DataFrame:
        def search_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            return map(_BenchmarkItems(block.value).best_matches, batches)

        return texts_df.mapInArrow(search_batches, _MATCHES_SCHEMA)

    matches_df = reduce(
        DataFrame.union, map(find_shard_matches, _blocks(benchmark, block_bytes))
    )
    best_match = F.max(struct("n_matched", "doc_id", "doc_word", "item_word"))
    return (
        matches_df.groupBy("item_id")
        .agg(best_match.alias("best"))
        .select("item_id", "best.*")
    )


def _blocks(benchmark: DataFrame, block_bytes: int) -> Iterator[Broadcast]:
    """Broadcast the benchmark in blocks that exceed `block_bytes` by at most one item.

    Always yields at least one block, which may be empty.
    """
    sc = benchmark.sparkSession.sparkContext
    block, size_bytes = [], 0
    items_df = benchmark.select(col("item_id").cast("string"), text_bytes())
    for item_id, text in items_df.toLocalIterator():
        if size_bytes >= block_bytes:
            yield sc.broadcast(block)
            block, size_bytes = [], 0
        block.append((item_id, bytes(text)))
        size_bytes += len(text) + _ITEM_OVERHEAD
    yield sc.broadcast(block)


def _mark_contamination(docs: DataFrame, block: Broadcast, window: int) -> DataFrame:
    def make_matcher():
        items = _BenchmarkItems(block.value)
        return lambda texts: items.hits(texts, window)

    return with_computed_columns(docs, text_bytes(), _HITS_SCHEMA, make_matcher)


def _words(text: bytes) -> list[bytes]:
    return text.translate(_NORMALIZATION_TABLE).split()


class _Shard:
    """A batch of documents encoded as word IDs and indexed by a suffix array.

    A match cannot span a word outside the benchmark vocabulary or a document boundary, so each run
    of these is collapsed to a single 0.
    """

    def __init__(self, texts: pa.Array, vocabulary: dict[bytes, int]):
        encoded_docs = [
            np.fromiter(
                map(vocabulary.get, [*_words(text), None], repeat(0)), np.uint32
            )
            for text in texts.to_pylist()
        ]
        word_ids = np.concatenate(encoded_docs)
        self._bounds = arrays.lengths_to_offsets([len(doc) for doc in encoded_docs])
        self._places = np.flatnonzero(np.append(1, word_ids[1:] | word_ids[:-1]))
        self.n_words = np.diff(self._bounds) - 1
        self.suffixes = SuffixArray(word_ids[self._places])

    def locate(self, positions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Map positions in the indexed sequence to document indices and word offsets."""
        word_positions = self._places[positions]
        doc_indices = np.searchsorted(self._bounds, word_positions, "right") - 1
        return doc_indices, word_positions - self._bounds[doc_indices]


class _BenchmarkItems:
    """Benchmark items concatenated into one sequence of word IDs, with one suffix per position."""

    def __init__(self, items: list[tuple[str | None, bytes]]):
        self._ids = [item_id for item_id, _ in items]
        tokenized = [_words(text) for _, text in items]
        vocab = self._vocabulary = {}
        word_ids = [
            vocab.setdefault(word, len(vocab) + 1)
            for item in tokenized
            for word in item
        ]
        self._symbols = Symbols(np.array(word_ids, np.uint32))
        self._bounds = arrays.lengths_to_offsets([len(item) for item in tokenized])
        self._starts = np.arange(len(word_ids))
        self._item = np.repeat(np.arange(len(items)), np.diff(self._bounds))
        self._lengths = self._bounds[self._item + 1] - self._starts

    def hits(
        self, texts: pa.Array, window: int
    ) -> tuple[np.ndarray, pa.Array, list[list[str]]]:
        """Return the word count, matched word positions and matched item IDs for each text."""
        shard = _Shard(texts, self._vocabulary)
        match_lengths, _ = shard.suffixes.longest_matches(
            self._symbols, self._starts, self._lengths
        )
        window_sizes = np.minimum(np.diff(self._bounds), window)[self._item]
        hit_starts = np.flatnonzero(match_lengths >= window_sizes)
        first_ranks, counts = shard.suffixes.occurrences(
            self._symbols, hit_starts, window_sizes[hit_starts]
        )

        # Deduplicate windows shared by several items so their occurrences are expanded only once.
        ids_by_window: dict[tuple[int, int, int], set[str | None]] = {}
        for item_idx, *window_key in zip(
            self._item[hit_starts], first_ranks, counts, window_sizes[hit_starts]
        ):
            ids_by_window.setdefault(tuple(window_key), set()).add(self._ids[item_idx])
        first_ranks, counts, lengths = (
            np.array(list(ids_by_window), np.int64).reshape(-1, 3).T
        )
        positions = shard.suffixes.order[arrays.concat_ranges(first_ranks, counts)]

        item_ids = [set() for _ in texts]
        window_item_ids = list(ids_by_window.values())
        window_indices = np.repeat(np.arange(len(ids_by_window)), counts)
        for doc_idx, window_idx in set(
            zip(shard.locate(positions)[0].tolist(), window_indices.tolist())
        ):
            item_ids[doc_idx] |= window_item_ids[window_idx]
        doc_indices, word_offsets = shard.locate(
            np.unique(arrays.concat_ranges(positions, np.repeat(lengths, counts)))
        )
        list_offsets = np.searchsorted(doc_indices, range(len(texts) + 1))
        hit_words = pa.ListArray.from_arrays(list_offsets, word_offsets)
        return shard.n_words, hit_words, [sorted(ids - {None}) for ids in item_ids]

    def best_matches(self, docs: pa.RecordBatch) -> pa.RecordBatch:
        """Return each item's longest match in this batch of documents."""
        shard = _Shard(docs["text"], self._vocabulary)
        match_lengths, positions = shard.suffixes.longest_matches(
            self._symbols, self._starts, self._lengths
        )
        best_starts = np.lexsort((-match_lengths, self._item))[
            arrays.run_starts(self._item)
        ]
        best_starts = best_starts[match_lengths[best_starts] > 0]
        doc_indices, word_offsets = shard.locate(positions[best_starts])
        return pa.record_batch(
            {
                "item_id": pa.array(self._ids, pa.string()).take(
                    self._item[best_starts]
                ),
                "n_matched": match_lengths[best_starts],
                "doc_id": docs["doc_id"].take(doc_indices),
                "doc_word": word_offsets,
                "item_word": best_starts - self._bounds[self._item[best_starts]],
            }
        )
