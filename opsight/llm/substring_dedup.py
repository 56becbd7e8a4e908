"""Exact substring deduplication with one suffix array per shard.

A *window* is a substring of `min_bytes` bytes within one document. The corpus is sorted by document
and split into shards. Each shard's suffix array and longest common prefix (LCP) array identify the
duplicate windows within it. Cross-shard duplicates are found by binary search: *probe* passages are
sent to an earlier shard, and any of their windows found in its suffix array are duplicates.

Probing every earlier shard would be quadratic, so a routing table selects one. A window's *anchor*
is its minimizer, the minimum hash of its half-length substrings, and the anchor's *home* is the
first shard that contains it. Identical windows share an anchor and are routed to the same home.
Windows not found there form a smaller corpus for another pass, which uses the hash of the whole
window as its anchor. Hashes are used only for routing; every removal is based on a byte comparison.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_join,
    array_prepend,
    broadcast,
    ceil,
    coalesce,
    col,
    collect_list,
    count_if,
    explode,
    length,
    lit,
    pmod,
    sequence,
    sort_array,
    struct,
    substring,
    xxhash64,
    zip_with,
)

from opsight.llm import arrays
from opsight.llm.columns import document_key, let, text_bytes
from opsight.llm.frames import stage_and_sum, join_on_document_key
from opsight.llm.relays import Exchange
from opsight.llm.suffix_arrays import SuffixArray, Symbols

_ORDER_COLUMNS = ["doc_id", "variant", "start"]
_PASSAGE_SCHEMA = "doc_id long, variant long, start long, data binary"
_LISTING_SCHEMA = "bucket long, shard long, anchors binary"
_ANCHORS_PER_BUCKET = 1_000_000
# Bytes per batch, sized so that the hashes fit in the CPU cache.
_HASH_BATCH_SIZE = 2**14
_MAX_BUSY_SHARDS = 100_000
_UNKNOWN, _MISSING = -2, -1


def remove_duplicate_substrings(
    docs: DataFrame, *, min_bytes: int = 100, shard_bytes: int = 2**19
) -> DataFrame:
    """Remove every byte covered by a substring of `min_bytes` bytes that also occurs earlier.

    An earlier occurrence starts in a document with a smaller `doc_id`, or at a lower offset in the
    same document. Adds `removed_spans`, the maximal removed byte ranges as [`start`, `end`), and
    `kept_bytes`, which may begin or end inside a multi-byte character.

    Null text is treated as empty. Null ids sort first, and different texts with the same id are
    ordered by hash. Duplicate rows count as one document and all get the same result. A text longer
    than `shard_bytes` is split across several shards.
    """
    joined_df = join_on_document_key(
        docs, find_duplicate_spans(docs, min_bytes=min_bytes, shard_bytes=shard_bytes)
    )
    spans = coalesce("removed_spans", array())
    return joined_df.withColumns(
        {"removed_spans": spans, "kept_bytes": _remove_spans(text_bytes(), spans)}
    )


def find_duplicate_spans(
    docs: DataFrame, *, min_bytes: int, shard_bytes: int
) -> DataFrame:
    """Return non-empty `removed_spans` by `document_key`; see `remove_duplicate_substrings`."""
    if min_bytes < 2:
        raise ValueError("a repeat has at least two bytes")
    pending_df = _split_into_passages(docs, min_bytes, shard_bytes)
    span_dfs = []
    for seed in count():
        dedup_pass = _DedupPass(
            min_bytes, min_bytes if seed else min_bytes // 2, shard_bytes, seed
        )
        result_df, totals = stage_and_sum(
            dedup_pass.run(pending_df), undecided=col("data").isNotNull()
        )
        span_dfs.append(result_df.filter(col("data").isNull()))
        if not totals["undecided"]:
            return _merge_spans(reduce(DataFrame.union, span_dfs))
        pending_df = result_df.filter(col("data").isNotNull()).drop("end")


def _split_into_passages(docs: DataFrame, window: int, max_windows: int) -> DataFrame:
    """Split texts into overlapping passages so that each window falls in exactly one passage."""
    texts_df = docs.select(*document_key(), text_bytes().alias("data"))
    starts = sequence(lit(0), length("data") - window, lit(max_windows))
    data = substring("data", col("start") + 1, max_windows + window - 1)
    return (
        texts_df.filter(length("data") >= window)
        .withColumn("start", explode(starts))
        .select("doc_id", "variant", col("start").cast("long"), data.alias("data"))
    )


def _merge_spans(spans_df: DataFrame) -> DataFrame:
    """Merge adjacent or overlapping spans and collect them into a sorted array per document."""
    window_spec = Window.partitionBy("doc_id", "variant").orderBy("start")
    prev_max_end = F.max("end").over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    merged_df = (
        spans_df.withColumn("is_apart", col("start") > prev_max_end)
        .withColumn("run", count_if("is_apart").over(window_spec))
        .groupBy("doc_id", "variant", "run")
        .agg(
            struct(F.min("start").alias("start"), F.max("end").alias("end")).alias(
                "span"
            )
        )
    )
    sorted_spans = sort_array(collect_list("span"))
    return merged_df.groupBy("doc_id", "variant").agg(
        sorted_spans.alias("removed_spans")
    )


def _remove_spans(data: Column, spans: Column) -> Column:
    def extract_kept_segments(text: Column) -> Column:
        starts = array_prepend(spans["end"].cast("array<int>"), 0)
        ends = array_append(spans["start"].cast("array<int>"), length(text))
        return zip_with(
            starts, ends, lambda start, end: substring(text, start + 1, end - start)
        )

    return array_join(let(data, extract_kept_segments).cast("array<string>"), "").cast(
        "binary"
    )


class _Passages:
    """Passages concatenated in corpus order. Windows are identified by their start offset."""

    def __init__(self, rows: pa.Table, window: int):
        sort_keys = [(name, "ascending") for name in _ORDER_COLUMNS]
        self._rows = rows.sort_by(sort_keys, null_placement="at_start")
        self._window = window
        self.data, self._bounds = arrays.unpack(self._rows["data"], np.uint8)
        self.is_window = np.ones(len(self.data), bool)
        self.is_window[self._bounds[1:, None] - np.arange(1, window)] = False

    def runs(self, labels: np.ndarray | bool, with_data: bool) -> pa.Table:
        """Return one row per run of windows with the same `label`, skipping 0 or false labels."""
        labels = labels * self.is_window
        bounds = arrays.run_bounds(labels)
        labeled_runs = np.flatnonzero(labels[bounds[:-1]])
        offsets = bounds[labeled_runs]
        sizes = np.diff(bounds)[labeled_runs] + self._window - 1
        row_indices = np.searchsorted(self._bounds, offsets, "right") - 1
        starts = (
            self._rows["start"].to_numpy()[row_indices]
            + offsets
            - self._bounds[row_indices]
        )
        data = [
            self.data[offset : offset + size].tobytes() if with_data else None
            for offset, size in zip(offsets, sizes)
        ]
        return pa.table(
            {
                "doc_id": self._rows["doc_id"].take(row_indices),
                "variant": self._rows["variant"].take(row_indices),
                "start": starts,
                "data": pa.array(data, pa.binary()),
                "end": starts + sizes,
                "label": labels[offsets].astype(np.int64),
            }
        )


@dataclass(frozen=True)
class _DedupPass:
    """One deduplication pass: shard the passages, route them to home shards, and search those."""

    window: int
    anchor_bytes: int
    shard_bytes: int
    seed: int

    def run(self, passages_df: DataFrame) -> DataFrame:
        """Return duplicate spans (with null `data`) and the passages that need another pass."""
        partitioned_df = passages_df.repartitionByRange(*_ORDER_COLUMNS).dropDuplicates(
            _ORDER_COLUMNS
        )
        numbered_df = partitioned_df.sortWithinPartitions(*_ORDER_COLUMNS).mapInArrow(
            self._number_shards, f"{_PASSAGE_SCHEMA}, shard long"
        )
        size = length("data")
        shards, totals = stage_and_sum(
            numbered_df, size=size, windows=size - self.window + 1
        )
        routes_df = self._directory(shards, **totals)
        shards_with_routes = shards.groupBy("shard").cogroup(routes_df.groupBy("shard"))
        probes_df, totals = stage_and_sum(
            shards_with_routes.applyInArrow(
                lambda rows, routes: self._visitors(rows, routes), shards.schema
            ),
            size=size,
        )
        homes_df, probes_df = self._split_busy_homes(shards, probes_df, totals["size"])
        homes_with_probes = homes_df.groupBy("shard", "copy").cogroup(
            probes_df.groupBy("shard", "copy")
        )
        return homes_with_probes.applyInArrow(
            lambda home_rows, probe_rows: self._search(home_rows, probe_rows),
            f"{_PASSAGE_SCHEMA}, end long",
        )

    def _number_shards(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Assign positive shard ids that increase in corpus order."""
        first_shard_id = (TaskContext.get().partitionId() << 32) + 1
        byte_offset = 0
        for batch in batches:
            _, bounds = arrays.unpack(batch["data"], np.uint8)
            shard_ids = first_shard_id + (byte_offset + bounds[:-1]) // self.shard_bytes
            byte_offset += bounds[-1]
            yield batch.append_column("shard", pa.array(shard_ids))

    def _directory(self, shards: DataFrame, size: int, windows: int) -> DataFrame:
        """Build the routing table: each shard's `anchors` whose `homes` are earlier shards."""
        expected_anchors = 2 * windows // (self.window - self.anchor_bytes + 2)
        num_buckets = expected_anchors // _ANCHORS_PER_BUCKET + 1

        def list_anchors(rows: pa.Table) -> pa.Table:
            shard = _Passages(rows, self.window)
            anchors, bounds = self._anchors(shard)
            anchors = np.sort(anchors[shard.is_window[bounds[:-1]]])
            anchors = anchors[arrays.run_starts(anchors)]
            bucket_ids, bounds = arrays.bucket_bounds(anchors, num_buckets)
            shard_ids = pa.repeat(rows["shard"][0], len(bucket_ids))
            packed_anchors = arrays.pack(anchors, bounds)
            return pa.table(
                {"bucket": bucket_ids, "shard": shard_ids, "anchors": packed_anchors}
            )

        exchange = Exchange(
            sender="shard",
            answer=lambda listings: _find_earlier_shards(listings),
            answer_schema=f"{_LISTING_SCHEMA}, homes binary",
            merge=_merge_listings,
            merged_columns="anchors binary, homes binary",
            share_out=lambda listings, response: _find_earlier_shards(
                listings, response
            ),
        )
        listings_df = shards.groupBy("shard").applyInArrow(
            list_anchors, _LISTING_SCHEMA
        )
        return exchange.run(listings_df, size // self.shard_bytes + 1).drop("bucket")

    def _anchors(self, shard: _Passages) -> tuple[np.ndarray, np.ndarray]:
        """Return a shard's anchors in run-length form: one anchor per run, and the run bounds."""
        padded = np.append(shard.data, np.zeros(self.window + 8, np.uint8))
        min_hashes = np.empty(len(shard.data), np.uint64)
        for start in range(0, len(min_hashes), _HASH_BATCH_SIZE):
            batch = min_hashes[start : start + _HASH_BATCH_SIZE]
            hashes = self._least_hashes(
                padded[start : start + len(batch) + self.window + 8]
            )
            np.bitwise_or(hashes[: len(batch)], np.uint64(1), out=batch)
        min_hashes[~shard.is_window] = 0
        bounds = arrays.run_bounds(min_hashes)
        return arrays.mix_hashes(min_hashes[bounds[:-1]]), bounds

    def _least_hashes(self, data: np.ndarray) -> np.ndarray:
        prefix_bytes = min(8, self.anchor_bytes)
        hashes = np.ndarray(len(data) - 8, "<u8", data, strides=1) << np.uint64(
            64 - 8 * prefix_bytes
        )
        hashes ^= np.uint64(self.seed)
        for step in arrays.doubling_steps(prefix_bytes, self.anchor_bytes):
            hashes = arrays.mix_hashes(hashes[:-step]) + hashes[step:]
        for step in arrays.doubling_steps(1, self.window - self.anchor_bytes + 1):
            hashes = np.minimum(hashes[:-step], hashes[step:])
        return hashes

    def _visitors(self, rows: pa.Table, routes: pa.Table) -> pa.Table:
        """Return probe passages: runs of windows with the same earlier home, given in `shard`."""
        if routes.num_rows == 0:
            return rows.slice(0, 0)
        shard = _Passages(rows, self.window)
        anchors, bounds = self._anchors(shard)
        route_anchors, _ = arrays.unpack(routes["anchors"], np.uint64)
        home_shards, _ = arrays.unpack(routes["homes"], np.int64)
        sort_order = np.argsort(route_anchors)
        indices = sort_order[
            np.searchsorted(route_anchors, anchors, sorter=sort_order)
            % len(route_anchors)
        ]
        labels = np.repeat(
            home_shards[indices] * (route_anchors[indices] == anchors), np.diff(bounds)
        )
        return (
            shard.runs(labels, with_data=True)
            .drop("end")
            .rename_columns({"label": "shard"})
        )

    def _split_busy_homes(
        self, shards: DataFrame, probes_df: DataFrame, probe_bytes: int
    ) -> tuple[DataFrame, DataFrame]:
        """Mitigate skew by replicating hot home shards and salting their probes across replicas.

        The load per replica is chosen so the broadcast has at most `_MAX_BUSY_SHARDS` rows.
        """
        bytes_per_replica = max(
            8 * self.shard_bytes, probe_bytes // _MAX_BUSY_SHARDS + 1
        )
        required_replicas = ceil(F.sum(length("data")) / bytes_per_replica).alias(
            "copies"
        )
        hot_shards_df = broadcast(
            probes_df.groupBy("shard").agg(required_replicas).filter(col("copies") > 1)
        )
        num_replicas = coalesce("copies", lit(1))
        replica_id = explode(sequence(lit(0), num_replicas - 1))
        salt = pmod(xxhash64(*_ORDER_COLUMNS), num_replicas)
        return (
            shards.join(hot_shards_df, "shard", "left")
            .withColumn("copy", replica_id)
            .drop("copies"),
            probes_df.join(hot_shards_df, "shard", "left")
            .withColumn("copy", salt)
            .drop("copies"),
        )

    def _search(self, home_rows: pa.Table, probe_rows: pa.Table) -> pa.Table:
        """Search one home shard. Only its first replica reports duplicates within the shard."""
        home_shard = _Passages(home_rows, self.window)
        suffix_array = SuffixArray(home_shard.data)
        is_duplicate = home_rows["copy"][0].as_py() == 0 and self._repeats_within(
            home_shard, suffix_array
        )
        results = [home_shard.runs(is_duplicate, with_data=False)]
        suffix_array.keep(home_shard.is_window)
        for batch in arrays.slice_by_bytes(probe_rows["data"], self.shard_bytes):
            probes = _Passages(probe_rows[batch], self.window)
            is_found = self._found_in(suffix_array, probes)
            results.append(probes.runs(is_found, with_data=False))
            results.append(probes.runs(~is_found, with_data=True))
        return pa.concat_tables(results).drop("label")

    def _repeats_within(
        self, shard: _Passages, suffix_array: SuffixArray
    ) -> np.ndarray:
        """Flag all but the earliest of identical windows, which are adjacent in the suffix array."""
        matches_prev = (
            suffix_array.common_prefixes(self.window, at_least=self.window)
            == self.window
        )
        ranks = np.flatnonzero(matches_prev | np.roll(matches_prev, -1))
        offsets = suffix_array.order[ranks]
        is_group_start = ~matches_prev[ranks]
        window_offsets = np.where(shard.is_window[offsets], offsets, len(shard.data))
        first_offsets = np.minimum.reduceat(
            window_offsets, np.flatnonzero(is_group_start)
        )
        is_duplicate = np.zeros(len(shard.data), bool)
        is_duplicate[offsets] = offsets > first_offsets[np.cumsum(is_group_start) - 1]
        return is_duplicate

    def _found_in(self, suffix_array: SuffixArray, probes: _Passages) -> np.ndarray:
        """Return a mask of the probe windows that occur in the home shard.

        Windows are searched at decreasing strides. If two overlapping windows are the same distance
        apart in the home shard as in the probe, all windows between them must also match.
        """
        patterns = Symbols(probes.data)
        home_offsets = np.where(probes.is_window, _UNKNOWN, _MISSING)
        for stride in (stride for stride in (64, 8, 1) if stride < self.window):
            starts = np.flatnonzero(home_offsets[::stride] == _UNKNOWN) * stride
            lengths = np.full(len(starts), self.window)
            match_lengths, match_offsets = suffix_array.longest_matches(
                patterns, starts, lengths
            )
            home_offsets[starts] = np.where(
                match_lengths == lengths, match_offsets, _MISSING
            )
            samples = home_offsets[::stride].copy()
            deltas = np.arange(1, stride)
            aligned = np.flatnonzero((samples[:-1] >= 0) & (np.diff(samples) == stride))
            home_offsets[aligned[:, None] * stride + deltas] = (
                samples[aligned, None] + deltas
            )
        return home_offsets >= 0


def _find_earlier_shards(listings: pa.Table, *upstream_responses: pa.Table) -> pa.Table:
    """Return each listing's anchors that also occur in an earlier shard, with their home shards.

    For a relay, `upstream_responses` supplies the home shards outside its own listings.
    """
    anchors, shards, bounds = _unpack_listings(listings)
    column_chunks = zip(
        (anchors, shards),
        *(_unpack_listings(response)[:2] for response in upstream_responses),
    )
    home_shards = _min_shard_per_anchor(*map(np.concatenate, column_chunks))[
        : len(anchors)
    ]
    routed_indices = np.flatnonzero(home_shards < shards)
    bounds = np.searchsorted(routed_indices, bounds)
    result_columns = {
        "bucket": listings["bucket"],
        "shard": listings["shard"],
        "anchors": arrays.pack(anchors[routed_indices], bounds),
        "homes": arrays.pack(home_shards[routed_indices], bounds),
    }
    return pa.table(result_columns).filter(np.diff(bounds) > 0)


def _merge_listings(listings: pa.Table) -> dict[str, bytes]:
    """Merge a relay's listings, deduplicating anchors and keeping the earliest shard for each."""
    anchors, shards, _ = _unpack_listings(listings)
    unique_anchors, first_indices = np.unique(anchors, return_index=True)
    return {
        "anchors": unique_anchors.tobytes(),
        "homes": _min_shard_per_anchor(anchors, shards)[first_indices].tobytes(),
    }


def _unpack_listings(listings: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the anchors, each anchor's earliest shard known to its sender, and the row bounds."""
    anchors, bounds = arrays.unpack(listings["anchors"], np.uint64)
    if "homes" in listings.column_names:
        return anchors, arrays.unpack(listings["homes"], np.int64)[0], bounds
    return anchors, np.repeat(listings["shard"].to_numpy(), np.diff(bounds)), bounds


def _min_shard_per_anchor(anchors: np.ndarray, shards: np.ndarray) -> np.ndarray:
    sort_order = np.argsort(anchors)
    bounds = arrays.run_bounds(anchors[sort_order])
    min_shards = np.empty_like(shards)
    min_shards[sort_order] = np.repeat(
        np.minimum.reduceat(shards[sort_order], bounds[:-1]), np.diff(bounds)
    )
    return min_shards
