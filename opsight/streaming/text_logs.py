"""Streaming ingestion of text logs that servers ship to a directory once closed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from opsight.operators.joins import union_by_name
from opsight.operators.logs.lines import FILE_KEY, LINE_KEY
from opsight.session import measured_broadcasts, packed_by_size, spool
from opsight.sources import log_files
from opsight.sources.fleet import LINES_SCHEMA
from opsight.sources.log_files import PART_KEY
from opsight.sources.store import Store, Transaction
from opsight.streaming.batches import run_micro_batches

_PARTS_SCHEMA = """instance_id bigint, file_name string, stretch string, part_no bigint, size bigint,
    offset bigint"""


def stream_log_ingest(
    spark: SparkSession, logs: str, out: str, *, every: str | None = None
) -> DataFrame:
    """Ingest plain or compressed logs from a directory into `lines`, adding line numbers.

    A log shipper writes each file under a name prefixed with an underscore or a dot, then renames
    it when complete. Parts of a log may arrive in any batch: `parts` stores their sizes so line
    numbering continues across batches. A redelivered part (e.g. a compressed copy) replaces its
    existing lines, and a late part shifts the line numbers of the parts after it.
    """
    store = Store(spark, out)

    def ingest_batch(txn: Transaction, batch: DataFrame) -> None:
        lines, incoming_parts = log_files.read_parts(batch, logs)
        stored_parts = store.read("parts", _PARTS_SCHEMA).join(
            incoming_parts, FILE_KEY, "left_semi"
        )
        retained_parts = stored_parts.join(incoming_parts, PART_KEY, "left_anti")
        merged_parts = log_files.with_offsets(
            union_by_name(retained_parts, incoming_parts)
        )
        changed_parts = spool(
            merged_parts.join(retained_parts, [*PART_KEY, "offset"], "left_anti")
        )
        if not (
            stale_keys := stored_parts.join(
                changed_parts, PART_KEY, "left_semi"
            ).select(*PART_KEY)
        ).isEmpty():
            shifted_lines = store.read("lines").join(
                stale_keys.join(incoming_parts, PART_KEY, "left_anti"), PART_KEY
            )
            lines = union_by_name(lines, shifted_lines.select(*lines.columns))
            txn.delete("lines", stale_keys)
            txn.delete("parts", stale_keys)
        txn.append("lines", log_files.number_lines(lines, changed_parts))
        txn.append("parts", changed_parts)

    with measured_broadcasts(spark), packed_by_size(spark):
        run_micro_batches(
            log_files.stream_log_folder(spark, logs),
            store,
            "lines",
            ingest_batch,
            every=every,
        )
    return store.read("lines", LINES_SCHEMA).select(*LINE_KEY, "line")
