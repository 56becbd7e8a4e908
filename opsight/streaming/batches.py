"""Micro-batch processing with exactly-once commits."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame

from opsight.sources.store import Store, Transaction


def run_micro_batches(
    stream: DataFrame,
    store: Store,
    name: str,
    process_batch: Callable[[Transaction, DataFrame], None],
    *,
    every: str | None = None,
    mode: str = "append",
) -> None:
    """Call `process_batch` on each micro-batch in a separate transaction.

    Without `every`, process all available input and return; the next call resumes from the
    checkpoint for `name`. With a trigger interval such as "10 seconds", keep polling.

    Spark replays a batch after a crash. Each commit records the batch ID, so an already committed
    batch goes to the noop sink, which restores any streaming state without writing duplicates.
    """
    last_batch_key = f"{name}_batch"

    def commit_batch(batch: DataFrame, batch_id: int) -> None:
        if batch_id <= store.note(last_batch_key, -1):
            batch.write.save(format="noop", mode="append")
            return
        with store.transaction() as txn:
            process_batch(txn, batch)
            txn.set_note(last_batch_key, batch_id)

    trigger = {"processingTime": every} if every else {"availableNow": True}
    writer = (
        stream.writeStream.foreachBatch(commit_batch)
        .outputMode(mode)
        .trigger(**trigger)
    )
    writer.start(checkpointLocation=f"{store.root}/_streams/{name}").awaitTermination()
