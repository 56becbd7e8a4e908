"""Approximate nearest neighbour search by inner product, using random projection forests.

Vectors are hash-partitioned by id into shards, with one forest per shard. A query traverses all
trees of a forest best-first through a single priority queue. Candidates from the visited leaves are
reranked by exact inner product. The number of leaves to visit is calibrated per shard against
brute-force search when the index is built.

Input DataFrames have the columns `vec_id` and `embedding`. Rows with a null id are ignored, as are
vectors that are null, all zero, or contain a null or non-finite component. Duplicate ids keep the
lexicographically largest vector. Only vectors of the same dimension are compared.
"""

from __future__ import annotations

import heapq
import io
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    desc,
    exists,
    explode,
    forall,
    lit,
    pmod,
    row_number,
    sequence,
    size,
    try_divide,
    xxhash64,
)

from opsight.llm import arrays
from opsight.llm.frames import stage, stage_and_sum

_LEAF_SIZE = 64
_PROBES = 64
_MAX_BLOCK_QUERIES = 20_000
_INDEX_SCHEMA = (
    "dims int, shard long, n_vectors long, n_leaves long, recall double, forest binary"
)
_RESULTS_SCHEMA = "query_id long, vec_id long, score double"


def build_index(
    vectors: DataFrame,
    *,
    neighbours: int = 20,
    recall: float = 0.96,
    trees: int = 64,
    shard_components: int = 2**21,
) -> DataFrame:
    """Build a vector index with one row per shard, which can be stored like any table.

    Up to 64 vectors per shard are sampled as calibration queries. `n_leaves` is the number of
    leaves needed to reach the target recall@`neighbours`, and `recall` is the recall achieved.
    """

    def index_shard(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by("vec_id")
        forest = Forest.grow(rows["vec_id"].to_numpy(), _embedding_matrix(rows), trees)
        n_leaves, achieved_recall = forest.calibrate(neighbours, recall)
        stats = {
            "n_vectors": [len(rows)],
            "n_leaves": [n_leaves],
            "recall": [achieved_recall],
        }
        shard_key = {name: rows[name][:1] for name in ("dims", "shard")}
        return pa.table(shard_key | stats | {"forest": [forest.to_bytes()]})

    valid_vectors = _prepare_vectors(vectors)
    # Safe to broadcast: one row per distinct dimension, so at most max(dims) rows.
    n_shards = ceil(F.sum("dims") / shard_components).alias("shards")
    sharded = valid_vectors.join(
        broadcast(valid_vectors.groupBy("dims").agg(n_shards)), "dims"
    )
    sharded = sharded.withColumn("shard", pmod(xxhash64("vec_id"), "shards"))
    return stage(
        sharded.groupBy("dims", "shard").applyInArrow(index_shard, _INDEX_SCHEMA)
    )


def search(
    index: DataFrame,
    queries: DataFrame,
    *,
    neighbours: int = 20,
    brute_force: bool = False,
) -> DataFrame:
    """Return each query's nearest neighbours as `query_id, rank, vec_id, score`.

    The vector with the query's own id is excluded, and ties are broken by ascending `vec_id`.
    Queries are cogrouped with the shards in bounded-size blocks.
    """

    def search_block(shard: pa.Table, block: pa.Table) -> pa.Table:
        results = [
            pa.table(
                {"query_id": np.arange(0), "vec_id": np.arange(0), "score": np.ones(0)}
            )
        ]
        if len(shard) and len(block):
            forest = Forest.from_bytes(shard["forest"][0].as_py())
            n_leaves = None if brute_force else shard["n_leaves"][0].as_py()
            for query_id, query in zip(
                block["vec_id"].to_numpy(), _embedding_matrix(block)
            ):
                ids, scores = forest.nearest(query, neighbours + 1, n_leaves)
                hits = {
                    "query_id": np.full(len(ids), query_id),
                    "vec_id": ids,
                    "score": scores,
                }
                results.append(
                    pa.table(
                        {name: values[ids != query_id] for name, values in hits.items()}
                    )
                )
        return pa.concat_tables(results).combine_chunks()

    valid_queries, totals = stage_and_sum(_prepare_vectors(queries), queries=lit(1))
    cores_per_shard = index.sparkSession.sparkContext.defaultParallelism // max(
        index.count(), 1
    )
    n_blocks = max(totals["queries"] // _MAX_BLOCK_QUERIES + 1, cores_per_shard)
    shards = index.withColumn("block", explode(sequence(lit(0), lit(n_blocks - 1))))
    valid_queries = valid_queries.withColumn(
        "block", pmod(F.hash("vec_id"), lit(n_blocks))
    )
    group_keys = ["dims", "shard", "block"]
    shard_queries = valid_queries.join(
        shards.select(*group_keys).toDF(*group_keys), ["dims", "block"]
    )
    results = (
        shards.groupBy(*group_keys)
        .cogroup(shard_queries.groupBy(*group_keys))
        .applyInArrow(search_block, _RESULTS_SCHEMA)
    )
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    ranked = results.select("query_id", rank.alias("rank"), "vec_id", "score")
    return ranked.filter(col("rank") <= neighbours)


def measure_recall(
    index: DataFrame, queries: DataFrame, *, neighbours: int = 20
) -> float:
    """Return the recall of `search` against brute force, or 1 if there are no true neighbours."""
    ground_truth = search(index, queries, neighbours=neighbours, brute_force=True).drop(
        "rank"
    )
    joined = ground_truth.join(
        search(index, queries, neighbours=neighbours), ["query_id", "vec_id"], "left"
    )
    return joined.agg(
        coalesce(try_divide(count("rank"), count("*")), lit(1.0))
    ).first()[0]


def _prepare_vectors(vectors: DataFrame) -> DataFrame:
    vector = col("embedding").cast("array<double>")
    is_finite = forall(vector, lambda value: F.abs(value) < float("inf"))
    is_nonzero = exists(vector, lambda value: value != 0)
    valid = vectors.filter(col("vec_id").isNotNull() & is_finite & is_nonzero)
    by_id = valid.groupBy(col("vec_id").cast("long").alias("vec_id"))
    return by_id.agg(F.max(vector).alias("embedding")).withColumn(
        "dims", size("embedding")
    )


def _embedding_matrix(rows: pa.Table) -> np.ndarray:
    return (
        rows["embedding"].combine_chunks().flatten().to_numpy().reshape(len(rows), -1)
    )


@dataclass(frozen=True)
class Forest:
    """A forest of balanced random projection trees over deduplicated `vectors`.

    The ids of vector `v` are `ids[id_bounds[v]:id_bounds[v + 1]]`. Each tree uses one projection
    from `directions` per level, and its nodes are stored in heap order and split at the median. An
    extra coordinate maps all vectors onto a sphere, which reduces maximum inner product search to
    Euclidean nearest neighbour search.
    """

    vectors: np.ndarray
    ids: np.ndarray
    id_bounds: np.ndarray
    directions: np.ndarray
    splits: np.ndarray
    leaves: np.ndarray

    @classmethod
    def grow(cls, sorted_ids: np.ndarray, matrix: np.ndarray, n_trees: int) -> Forest:
        """Build a forest over the rows of `matrix`."""
        vectors, inverse, counts = np.unique(
            matrix, axis=0, return_inverse=True, return_counts=True
        )
        scaled = vectors / np.abs(vectors).max()
        sq_norms = (scaled**2).sum(axis=1)
        augmented = (
            np.column_stack([scaled, np.sqrt(sq_norms.max() - sq_norms)])
            / sq_norms.max() ** 0.5
        )
        depth = ((len(vectors) - 1) // _LEAF_SIZE).bit_length()
        directions = np.random.default_rng(0).standard_normal(
            (n_trees, depth, augmented.shape[1])
        )
        directions /= np.linalg.norm(directions, axis=2, keepdims=True)
        splits = np.zeros((n_trees, 2**depth))
        leaves = np.empty((n_trees, 2**depth, -(-len(vectors) // 2**depth)), np.int32)
        for tree in range(n_trees):
            members = np.arange(leaves[tree].size) % len(vectors)
            for level, projected in enumerate(directions[tree] @ augmented.T):
                members = members.reshape(2**level, -1)
                members = np.take_along_axis(
                    members, projected[members].argsort(axis=1), axis=1
                )
                half = members.shape[1] // 2
                medians = projected[members[:, half - 1 : half + 1]].mean(axis=1)
                splits[tree, 2**level : 2 ** (level + 1)] = medians
            leaves[tree] = members.reshape(2**depth, -1)
        ids = sorted_ids[np.argsort(inverse.ravel(), kind="stable")]
        return cls(
            vectors,
            ids,
            arrays.lengths_to_offsets(counts),
            directions[..., :-1],
            splits,
            leaves,
        )

    @classmethod
    def from_bytes(cls, data: bytes) -> Forest:
        """Deserialize a forest written by `to_bytes`."""
        return cls(**np.load(io.BytesIO(data)))

    def to_bytes(self) -> bytes:
        """Serialize the forest in NumPy's `.npz` format."""
        np.savez(archive := io.BytesIO(), **vars(self))
        return archive.getvalue()

    def nearest(
        self, query: np.ndarray, k: int, n_leaves: int | None
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the top-k ids and scores from at least `n_leaves` leaves (all vectors if None)."""
        is_candidate = np.full(len(self.vectors), n_leaves is None)
        if n_leaves is not None:
            leaf_iter = self._walk(query)
            is_candidate[np.concatenate(list(islice(leaf_iter, n_leaves)))] = True
            while np.count_nonzero(is_candidate) < min(k, len(self.vectors)):
                is_candidate[next(leaf_iter)] = True
        best, scores = self._rerank(query, np.flatnonzero(is_candidate), k)
        counts = np.minimum(self.id_bounds[best + 1] - self.id_bounds[best], k)
        ids = self.ids[arrays.concat_ranges(self.id_bounds[best], counts)]
        scores = scores.repeat(counts)
        top_k = np.lexsort((ids, -scores))[:k]
        return ids[top_k], scores[top_k]

    def calibrate(self, neighbours: int, target_recall: float) -> tuple[int, float]:
        """Return the leaf count for `target_recall` on sampled vectors, and the recall achieved."""
        all_indices = np.arange(len(self.vectors))
        hit_steps = [1]
        for probe in all_indices[:: len(all_indices) // _PROBES + 1]:
            ground_truth, _ = self._rerank(
                self.vectors[probe], np.delete(all_indices, probe), neighbours
            )
            missing = set(ground_truth.tolist())
            leaf_iter = enumerate(self._walk(self.vectors[probe]), 1)
            while missing:
                step, leaf = next(leaf_iter)
                hits = missing.intersection(leaf.tolist())
                hit_steps += [step] * len(hits)
                missing -= hits
        n_leaves = int(np.quantile(hit_steps, target_recall, method="higher"))
        return n_leaves, float(np.mean(np.array(hit_steps) <= n_leaves))

    def _walk(self, query: np.ndarray) -> Iterator[np.ndarray]:
        """Yield the leaves of all trees, ordered by the summed squared margins of crossed splits."""
        scaled = query / np.abs(query).max()
        projections = (self.directions @ (scaled / np.linalg.norm(scaled))).tolist()
        n_trees, first_leaf = self.splits.shape
        queue = [(0.0, tree, 1) for tree in range(n_trees)]
        while queue:
            distance, tree, node = heapq.heappop(queue)
            for projection in projections[tree][node.bit_length() - 1 :]:
                margin = projection - self.splits.item(tree, node)
                node = 2 * node + (margin > 0)
                heapq.heappush(queue, (distance + margin * margin, tree, node ^ 1))
            yield self.leaves[tree, node - first_leaf]

    def _rerank(
        self, query: np.ndarray, candidates: np.ndarray, k: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the top-k candidates, including ties, with their exact inner products."""
        scores = np.einsum("ij,j->i", self.vectors.take(candidates, axis=0), query)
        if len(scores) <= k:
            return candidates, scores
        is_top_k = scores >= np.partition(scores, -k)[-k]
        return candidates[is_top_k], scores[is_top_k]
