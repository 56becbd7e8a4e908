"""Size-balanced sharding with fixed virtual slots, using native Spark expressions.

Each document's text hashes to a stable virtual slot, one of a few thousand. A small persisted map
assigns each slot to a shard. Rebalancing, or changing the shard count, sums the bytes per slot and
writes a new version of the map that reassigns few slots.

Identical texts share a slot and therefore a shard. The exception is a skewed text whose duplicates
alone exceed the target shard size: the map records it, and its rows are salted with `doc_id`.
"""

from __future__ import annotations

import heapq
import json
from collections.abc import Sequence
from dataclasses import asdict, dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    from_json,
    lit,
    octet_length,
    pmod,
    row_number,
    when,
    xxhash64,
)

from opsight.llm.columns import temp_column_name, text_or_empty
from opsight.sources.files import Files

RECORD_OVERHEAD = 8

# Each slot is split into this many buckets for row numbering, so no task numbers a whole slot.
_LANES = 8


@dataclass(frozen=True)
class SlotMap:
    """A versioned slot-to-shard map. `spread_texts` holds the hashes of skewed texts to salt."""

    version: int
    shards: int
    shard_of_slot: Sequence[int]
    spread_texts: Sequence[int]


def record_size() -> Column:
    """Return the UTF-8 byte length of `text` (0 if null) plus the per-record overhead."""
    return octet_length(text_or_empty()).cast("long") + RECORD_OVERHEAD


def rebalance(
    docs: DataFrame,
    map_folder: str,
    *,
    shards: int,
    slots: int = 4096,
    tolerance: float = 0.01,
) -> SlotMap:
    """Write and return the next version of the slot map, balanced for the given documents.

    Slots are reassigned while a shard deviates from the mean size by more than `tolerance` and a
    move improves the balance. `slots` applies to the first version only. If there are no documents,
    slots are distributed evenly.
    """
    if shards < 1:
        raise ValueError("there must be at least one shard")
    fs = Files(docs.sparkSession)
    previous_map = read_slot_map(fs, map_folder) or SlotMap(0, 0, [shards] * slots, [])
    slots = len(previous_map.shard_of_slot)
    sizes, skewed_hashes = _slot_sizes(docs, slots, []), []
    target_bytes = sum(sizes) / shards
    if oversized_slots := [
        slot for slot, size in enumerate(sizes) if size > target_bytes
    ]:
        by_text = docs.filter(_virtual_slot(slots, []).isin(oversized_slots)).groupBy(
            xxhash64(text_or_empty())
        )
        skewed_df = by_text.agg(F.sum(record_size()).alias("bytes")).filter(
            col("bytes") > target_bytes
        )
        skewed_hashes = sorted(text_hash for text_hash, _ in skewed_df.collect())
        sizes = _slot_sizes(docs, slots, skewed_hashes)
    assignments = _assign_slots(sizes, previous_map.shard_of_slot, shards, tolerance)
    new_map = SlotMap(previous_map.version + 1, shards, assignments, skewed_hashes)
    fs.create_text(_map_file(map_folder, new_map.version), json.dumps(asdict(new_map)))
    return new_map


def read_slot_map(
    fs: Files, map_folder: str, version: int | None = None
) -> SlotMap | None:
    """Read a slot map version, by default the latest. Return None if there is no latest version."""
    version = version or sum(
        name.startswith("version-") for name in fs.names(map_folder)
    )
    if not version:
        return None
    return SlotMap(**json.loads(fs.read_text(_map_file(map_folder, version))))


def assign_shards(docs: DataFrame, slot_map: SlotMap) -> DataFrame:
    """Add `virtual_slot` and `shard` columns without a shuffle. Null text is treated as empty."""
    slot = _virtual_slot(len(slot_map.shard_of_slot), slot_map.spread_texts)
    slot_to_shard = from_json(lit(json.dumps(slot_map.shard_of_slot)), "array<int>")
    slotted_df = docs.withColumn("virtual_slot", slot)
    return slotted_df.withColumn("shard", slot_to_shard[col("virtual_slot")])


def number_within_shards(sharded_df: DataFrame) -> DataFrame:
    """Add `position`, a zero-based row number within each shard, unique even for duplicate rows.

    The position is the row count of the preceding buckets plus the row's index in its own bucket.
    The bucket offsets are broadcast, with at most one row per slot and bucket.
    """
    bucket_col = temp_column_name()
    offset_col = temp_column_name()
    bucket_in_slot = pmod(xxhash64("doc_id"), lit(_LANES))
    bucketed_df = sharded_df.withColumn(
        bucket_col, col("virtual_slot") * _LANES + bucket_in_slot
    )
    offset = F.sum("count").over(Window.partitionBy("shard").orderBy(bucket_col)) - col(
        "count"
    )
    offsets_df = (
        bucketed_df.groupBy("shard", bucket_col)
        .count()
        .select(bucket_col, offset.alias(offset_col))
    )
    row_index = row_number().over(Window.partitionBy(bucket_col).orderBy("doc_id")) - 1
    numbered_df = bucketed_df.join(broadcast(offsets_df), bucket_col).withColumn(
        "position", col(offset_col) + row_index
    )
    return numbered_df.drop(bucket_col, offset_col)


def write_shards(docs: DataFrame, slot_map: SlotMap, folder: str) -> None:
    """Write the documents to a new folder as Parquet, partitioned by shard."""
    sorted_df = assign_shards(docs, slot_map).orderBy("shard", "virtual_slot", "doc_id")
    sorted_df.write.partitionBy("shard").parquet(folder)


def _map_file(map_folder: str, version: int) -> str:
    return f"{map_folder}/version-{version:06d}.json"


def _virtual_slot(slots: int, skewed_hashes: Sequence[int]) -> Column:
    text_hash = xxhash64(text_or_empty())
    key = when(
        text_hash.isin(list(skewed_hashes)), xxhash64("doc_id", text_hash)
    ).otherwise(text_hash)
    return pmod(key, lit(slots)).cast("int")


def _slot_sizes(docs: DataFrame, slots: int, skewed_hashes: Sequence[int]) -> list[int]:
    """Return the bytes per slot. Empty slots count as one byte so they are distributed too."""
    sizes_df = docs.groupBy(_virtual_slot(slots, skewed_hashes)).agg(
        F.sum(record_size())
    )
    size_by_slot = dict(sizes_df.collect())
    return [size_by_slot.get(slot, 1) for slot in range(slots)]


def _assign_slots(
    sizes: Sequence[int],
    previous_assignments: Sequence[int],
    shards: int,
    tolerance: float,
) -> list[int]:
    """Place unassigned slots on the least-loaded shard, largest first, then rebalance."""
    slots_by_shard = [[] for _ in range(shards + 1)]
    for slot, shard in enumerate(previous_assignments):
        slots_by_shard[min(shard, shards)].append(slot)
    unassigned_slots = sorted(slots_by_shard.pop(), key=sizes.__getitem__, reverse=True)
    loads = [sum(sizes[slot] for slot in shard_slots) for shard_slots in slots_by_shard]
    load_heap = sorted(zip(loads, range(shards)))
    for slot in unassigned_slots:
        _, dest_shard = load_heap[0]
        slots_by_shard[dest_shard].append(slot)
        loads[dest_shard] += sizes[slot]
        heapq.heapreplace(load_heap, (loads[dest_shard], dest_shard))

    target_bytes = sum(sizes) / shards
    source_shards = set(range(shards))
    while source_shards:
        source_shard, dest_shard = max(
            source_shards, key=loads.__getitem__
        ), loads.index(min(loads))
        if (
            max(loads[source_shard] - target_bytes, target_bytes - loads[dest_shard])
            <= tolerance * target_bytes
        ):
            break
        max_move_bytes = (loads[source_shard] - loads[dest_shard]) / 2
        if movable_slots := [
            slot
            for slot in slots_by_shard[source_shard]
            if sizes[slot] <= max_move_bytes
        ]:
            slot = max(movable_slots, key=sizes.__getitem__)
            slots_by_shard[source_shard].remove(slot)
            slots_by_shard[dest_shard].append(slot)
            loads[source_shard] -= sizes[slot]
            loads[dest_shard] += sizes[slot]
        else:
            source_shards.remove(source_shard)
    slot_to_shard = {
        slot: shard
        for shard, shard_slots in enumerate(slots_by_shard)
        for slot in shard_slots
    }
    return [slot_to_shard[slot] for slot in range(len(sizes))]
