"""Near-duplicate detection with MinHash LSH, verified by exact Jaccard similarity.

Text is ASCII-lowercased and split on ASCII whitespace. Each document is represented by its set of
shingles, or by its whole word sequence if that is shorter than one shingle. Identical sequences are
first deduplicated into one *node*. Nodes whose signatures match in a band share an LSH bucket, and
buckets with the same minimum node form a *neighbourhood*, so every candidate pair shares one.

Candidate pairs are never materialized. Nodes are compared in bounded-size groups (*tiles*), which
emit only the edges that merge components. The first pass assigns each node to one or two tiles,
which resolves clusters of true duplicates at linear cost. The second pass covers all candidate
pairs in neighbourhoods that still span multiple components; its cost is the neighbourhood size
times the number of nodes outside that neighbourhood's largest component.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator
from fractions import Fraction
from itertools import accumulate, groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    ceil,
    coalesce,
    col,
    count,
    explode,
    first,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from opsight.llm import arrays
from opsight.llm.columns import document_key, text_bytes
from opsight.llm.components import connected_components
from opsight.llm.frames import (
    aggregate_for_skew_join,
    stage,
    stage_and_sum,
    with_computed_columns,
    join_on_document_key,
)

_SIGNATURE_SCHEMA = (
    "digest binary, n_shingles long, signature binary, bands array<long>"
)
_HASHES_PER_BAND = 6
_SHINGLE_BATCH_SIZE = 512
# Fixed overhead added to each node's shingle count, which bounds the number of nodes per tile.
_NODE_WEIGHT = 200


def near_duplicate_groups(
    docs: DataFrame,
    *,
    similarity: float = 0.8,
    shingle_words: int = 5,
    miss_rate: float = 1e-6,
    tile_shingles: int = 300_000,
) -> DataFrame:
    """Cluster documents by linking pairs whose Jaccard similarity is at least `similarity`.

    Returns each row's `document_key`, `n_shingles`, `component_id` (the minimum `doc_id` in its
    connected component) and `kept`. At the threshold, LSH banding and the signature filter each
    have a false negative rate below `miss_rate`. There are no false positive edges.

    Null texts and texts without words match nothing. Rows that share a `doc_id` count as one
    document. A row with a null `doc_id` is grouped with a document that has the same word sequence,
    or is kept with a null component if there is none.
    """
    scheme = MinHashScheme(similarity, shingle_words, miss_rate)
    texts = docs.select(*document_key(), text_bytes().alias("text"))
    signatures = stage(
        with_computed_columns(
            texts, col("text"), _SIGNATURE_SCHEMA, lambda: scheme.sign
        ).drop("text")
    )
    nodes = stage(_representative_nodes(signatures))
    components = _find_components(nodes, texts, scheme, tile_shingles)
    groups = nodes.join(components, "node", "left").select(
        "digest", coalesce("component", "node").alias("component")
    )
    component = coalesce("component", "doc_id")
    return signatures.join(groups, "digest", "left").select(
        "doc_id",
        "variant",
        "n_shingles",
        component.alias("component_id"),
        component.eqNullSafe(col("doc_id")).alias("kept"),
    )


def drop_near_duplicates(docs: DataFrame, **options: float) -> DataFrame:
    """Return the rows kept by `near_duplicate_groups`, deduplicating any repeated rows."""
    groups = (
        near_duplicate_groups(docs, **options)
        .groupBy("doc_id", "variant", "kept")
        .count()
    )
    duplicate_keys = stage(groups.filter("NOT kept OR count > 1"))
    flagged = join_on_document_key(
        docs.select("doc_id", "text", struct("*").alias("row")), duplicate_keys
    )
    repeated = flagged.filter("kept").groupBy("row.doc_id", xxhash64("row.text"))
    deduplicated = repeated.agg(first("row").alias("row"))
    return (
        flagged.filter("kept IS NULL")
        .select("row.*")
        .union(deduplicated.select("row.*"))
    )


def _representative_nodes(signatures: DataFrame) -> DataFrame:
    """Select the document with the lowest `doc_id` for each word sequence as its `node`."""
    node_struct = struct(
        col("doc_id").alias("node"), "variant", "n_shingles", "signature", "bands"
    )
    eligible = signatures.filter("doc_id IS NOT NULL AND n_shingles > 0")
    return (
        eligible.groupBy("digest")
        .agg(F.min(node_struct).alias("first"))
        .select("digest", "first.*")
    )


def _find_components(
    nodes: DataFrame, texts: DataFrame, scheme: MinHashScheme, tile_weight: int
) -> DataFrame:
    members = stage(_candidate_neighbourhoods(nodes))
    candidates = stage(
        nodes.join(members, "node", "left_semi")
        .join(texts.withColumnRenamed("doc_id", "node"), ["node", "variant"])
        .dropDuplicates(["node", "variant"])
        .select("node", "signature", "text")
    )

    def find_edges(tiles: DataFrame) -> DataFrame:
        partitioned = (
            tiles.join(candidates, "node")
            .repartition("tile")
            .sortWithinPartitions("tile")
        )
        return partitioned.mapInArrow(scheme.link_tiles, "node long, component long")

    components = connected_components(find_edges(_initial_tiles(members, tile_weight)))
    unresolved, totals = stage_and_sum(
        _unresolved_neighbourhoods(members, components), members=lit(1)
    )
    if not totals["members"]:
        return components
    return connected_components(
        components.union(find_edges(_block_pair_tiles(unresolved, tile_weight)))
    )


def _candidate_neighbourhoods(nodes: DataFrame) -> DataFrame:
    """Return distinct `neighbourhood, node, weight` rows for nodes that share an LSH bucket."""
    weight = (col("n_shingles") + _NODE_WEIGHT).alias("weight")
    banded = nodes.select("node", weight, explode("bands").alias("bucket"))
    buckets = aggregate_for_skew_join(
        banded, "bucket", neighbourhood=F.min("node"), size=count("*")
    )
    collisions = banded.join(buckets.filter("size > 1"), "bucket")
    return collisions.select("neighbourhood", "node", "weight").distinct()


def _initial_tiles(members: DataFrame, tile_weight: int) -> DataFrame:
    """Hash each node to up to two tiles of its lowest neighbourhood, so overlaps connect tiles."""
    assigned = members.groupBy("node", "weight").agg(
        F.min("neighbourhood").alias("neighbourhood")
    )
    tile_counts = aggregate_for_skew_join(
        assigned, "neighbourhood", tiles=ceil(F.sum("weight") / tile_weight)
    )
    tile_ids = [pmod(xxhash64("node", lit(salt)), "tiles") for salt in range(2)]
    return (
        assigned.join(tile_counts, "neighbourhood")
        .withColumn("drawn", explode(array_distinct(array(*tile_ids))))
        .select(_tile_key("drawn", "drawn"), "node", col("node").alias("component"))
    )


def _unresolved_neighbourhoods(members: DataFrame, components: DataFrame) -> DataFrame:
    """Return multi-component neighbourhoods, merging those with the same minimum component."""
    labelled = members.join(components, "node", "left")
    labelled = labelled.withColumn("component", coalesce("component", "node"))
    bounds = aggregate_for_skew_join(
        labelled, "neighbourhood", least=F.min("component"), most=F.max("component")
    )
    return (
        labelled.join(bounds.filter("least < most"), "neighbourhood")
        .select(col("least").alias("neighbourhood"), "node", "weight", "component")
        .distinct()
    )


def _block_pair_tiles(members: DataFrame, tile_weight: int) -> DataFrame:
    """Split each neighbourhood into blocks and create one tile per pair of blocks.

    Blocks of the largest component are numbered from 0 up and are not paired with each other.
    Blocks of the remaining nodes are numbered from -1 down.
    """
    weights = members.groupBy("neighbourhood", "component").agg(
        F.sum("weight").alias("weight")
    )
    block_counts = aggregate_for_skew_join(
        weights,
        "neighbourhood",
        largest=F.max(struct("weight", "component"))["component"],
        inner=ceil(F.max("weight") / tile_weight),
        outer=ceil((F.sum("weight") - F.max("weight")) / tile_weight),
    )
    in_largest = col("component") == col("largest")
    node_hash = xxhash64("node")
    block = when(in_largest, pmod(node_hash, "inner")).otherwise(
        -1 - pmod(node_hash, "outer")
    )
    partner_blocks = sequence(
        -col("outer"), when(in_largest, -1).otherwise(col("inner") - 1)
    )
    return (
        members.join(block_counts, "neighbourhood")
        .withColumn("block", block)
        .withColumn("partner", explode(partner_blocks))
        .filter("partner <> block")
        .select(_tile_key("block", "partner"), "node", "component")
    )


def _tile_key(block_col: str, partner_col: str) -> Column:
    sorted_pair = [least(block_col, partner_col), greatest(block_col, partner_col)]
    return array("neighbourhood", *sorted_pair).alias("tile")


class MinHashScheme:
    """MinHash functions, LSH bands and candidate verification for a similarity threshold."""

    def __init__(self, similarity: float, shingle_words: int, miss_rate: float):
        if not 0.5 <= similarity < 1:
            raise ValueError("the similarity must be at least 0.5 and below 1")
        self._similarity = Fraction(similarity).limit_denominator(10_000)
        self._shingle_words = shingle_words
        self.bands = math.ceil(
            math.log(miss_rate) / math.log1p(-(similarity**_HASHES_PER_BAND))
        )
        n_hashes = self.bands * _HASHES_PER_BAND
        self.least_agreement = _binomial_quantile(n_hashes, similarity, miss_rate)
        coefficients = np.random.default_rng(0).integers(
            2**32, size=(2, n_hashes, 1), dtype=np.uint32
        )
        self._factors = coefficients[0] | 1
        self._offsets = coefficients[1]

    def sign(
        self, texts: pa.Array
    ) -> tuple[list[bytes], list[int], pa.Array, pa.Array]:
        """Compute each text's digest, shingle count, 8-bit MinHash signature and LSH buckets."""
        digests, sizes, minhashes = [], [], []
        for text in texts.to_pylist():
            words = text.lower().split()
            shingles = self._shingle_hashes(words)
            digests.append(hashlib.sha256(b" ".join(words)).digest())
            sizes.append(len(shingles))
            minhashes.append(
                self._minima((shingles >> np.uint64(32)).astype(np.uint32))
            )
        minhashes = np.array(minhashes, np.uint64)
        buckets = np.arange(self.bands, dtype=np.uint64)
        for row in range(_HASHES_PER_BAND):
            buckets = arrays.mix_hashes(buckets) + minhashes[:, row::_HASHES_PER_BAND]
        signatures = (arrays.mix_hashes(minhashes) >> np.uint64(56)).astype(np.uint8)
        row_offsets = np.arange(len(texts) + 1)
        bands = pa.ListArray.from_arrays(
            row_offsets * self.bands, buckets.view(np.int64).ravel()
        )
        return (
            digests,
            sizes,
            arrays.pack(signatures.ravel(), row_offsets * minhashes.shape[1]),
            bands,
        )

    def link_tiles(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield edges from merged components to their new, lower ids. Input is sorted by tile."""
        rows = (row for batch in batches for row in batch.to_pylist())
        for _, tile in groupby(rows, itemgetter("tile")):
            members = map(itemgetter("component", "signature", "text"), tile)
            old_labels, signatures, texts = zip(*members)
            new_labels = self._join(np.array(old_labels), signatures, texts).tolist()
            if edges := {
                (old, new) for old, new in zip(old_labels, new_labels) if old != new
            }:
                yield pa.record_batch(list(zip(*edges)), ["node", "component"])

    def _shingle_hashes(self, words: list[bytes]) -> np.ndarray:
        hashes = arrays.word_hashes(words)
        width = max(1, min(self._shingle_words, len(words)))
        shingles = np.zeros(len(words) - width + 1, np.uint64)
        for offset in range(width):
            shingles = arrays.mix_hashes(
                shingles + hashes[offset : offset + len(shingles)]
            )
        shingles.sort()
        return shingles[arrays.run_starts(shingles)]

    def _minima(self, shingles: np.ndarray) -> np.ndarray:
        """Return the minimum of each hash function `a * x + b` modulo 2 ** 32, with odd `a`."""
        minhashes = np.full(len(self._factors), 2**32 - 1, np.uint32)
        for start in range(0, len(shingles), _SHINGLE_BATCH_SIZE):
            hashes = self._factors * shingles[start : start + _SHINGLE_BATCH_SIZE]
            hashes += self._offsets
            np.minimum(minhashes, hashes.min(axis=1), out=minhashes)
        return minhashes

    def _join(
        self,
        components: np.ndarray,
        signatures: tuple[bytes, ...],
        texts: tuple[bytes, ...],
    ) -> np.ndarray:
        """Merge the components of near-duplicate nodes in a tile and return the updated labels."""
        if len(set(components)) == 1:
            return components
        minhashes = np.frombuffer(b"".join(signatures), np.uint8).reshape(
            len(texts), -1
        )
        sizes, bitsets = self._full_sets(texts)
        numerator, denominator = self._similarity.as_integer_ratio()
        for node in range(1, len(texts)):
            candidates = np.flatnonzero(components[:node] != components[node])
            candidates = candidates[
                (minhashes[candidates] == minhashes[node]).sum(axis=1)
                >= self.least_agreement
            ]
            overlap = np.bitwise_count(bitsets[candidates] & bitsets[node]).sum(
                axis=1, dtype=np.int64
            )
            matches = candidates[
                denominator * overlap
                >= numerator * (sizes[candidates] + sizes[node] - overlap)
            ]
            if matches.size:
                to_merge = components[np.append(matches, node)]
                components[np.isin(components, to_merge)] = to_merge.min()
        return components

    def _full_sets(self, texts: tuple[bytes, ...]) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's exact shingle set size and a bitset of the shingles it shares."""
        shingle_to_id, shingle_sets = {}, []
        for text in texts:
            words = text.lower().split()
            width = min(self._shingle_words, len(words))
            shingles = zip(*(words[offset:] for offset in range(width)))
            ids = {
                shingle_to_id.setdefault(shingle, len(shingle_to_id))
                for shingle in shingles
            }
            shingle_sets.append(np.fromiter(ids, np.int32, len(ids)))
        is_shared = np.bincount(np.concatenate(shingle_sets)) > 1
        bit_index = np.cumsum(is_shared) - 1
        bitsets = np.empty((len(shingle_sets), bit_index[-1] // 64 + 1), np.uint64)
        for row, ids in zip(bitsets, shingle_sets):
            bits = np.zeros(64 * len(row), bool)
            bits[bit_index[ids[is_shared[ids]]]] = True
            row[:] = np.packbits(bits).view(np.uint64)
        return np.array([len(ids) for ids in shingle_sets]), bitsets


def _binomial_quantile(trials: int, p: float, tail_prob: float) -> int:
    """Return the largest k such that P(X < k) < `tail_prob`, where X ~ Binomial(trials, p)."""

    def pmf(k: int) -> float:
        log_comb = math.log(math.comb(trials, k))
        return math.exp(log_comb + k * math.log(p) + (trials - k) * math.log1p(-p))

    return sum(cdf < tail_prob for cdf in accumulate(map(pmf, range(trials + 1))))
