"""Spark session setup, the shared scratch directory and concurrent job submission."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

CHECKPOINT_SETTING = "spark.checkpoint.dir"
MAX_CONCURRENT_JOBS = 8
# Cap the rows per spooled file so that reads are parallelized across all tasks.
ROWS_PER_SPOOLED_FILE = 500_000

_BROADCAST_THRESHOLD_SETTING = "spark.sql.autoBroadcastJoinThreshold"
_AQE_BROADCAST_THRESHOLD_SETTING = "spark.sql.adaptive.autoBroadcastJoinThreshold"
_OPEN_COST_SETTING = "spark.sql.files.openCostInBytes"

RECOMMENDED_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    "spark.sql.sources.parallelPartitionDiscovery.parallelism": "64",
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.ui.explainMode": "simple",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(
    master: str | None = None, settings: dict[str, str] | None = None
) -> SparkSession:
    """Start a session with the recommended settings; `settings` adds to or overrides them."""
    builder = SparkSession.builder.appName("opsight")
    if master:
        builder = builder.master(master)
    return builder.config(map=RECOMMENDED_SETTINGS | (settings or {})).getOrCreate()


def use_utc(spark: SparkSession) -> None:
    """Set the session time zone to UTC to match the timestamps written by the servers."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")


@contextmanager
def measured_broadcasts(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply the broadcast threshold only to AQE runtime statistics.

    Spark's static estimate is a fraction of the compressed file size. Millions of keys or similar
    statements can therefore fall below the threshold and then use 100 times as much memory.
    """
    static_threshold = spark.conf.get(_BROADCAST_THRESHOLD_SETTING)
    aqe_threshold = spark.conf.get(_AQE_BROADCAST_THRESHOLD_SETTING, None)
    spark.conf.set(_AQE_BROADCAST_THRESHOLD_SETTING, aqe_threshold or static_threshold)
    spark.conf.set(_BROADCAST_THRESHOLD_SETTING, "-1")
    try:
        yield
    finally:
        spark.conf.set(_BROADCAST_THRESHOLD_SETTING, static_threshold)
        if aqe_threshold is None:
            spark.conf.unset(_AQE_BROADCAST_THRESHOLD_SETTING)


@contextmanager
def packed_by_size(spark: SparkSession) -> Iterator[None]:
    """Temporarily lower the file open cost to pack partitions by size, unless already configured.

    By default Spark adds 4 MB per file and packs the largest files first. With many small files
    this causes skew: every task gets the same number of files, and the first gets all the large ones.
    """
    is_unset = spark.conf.get(_OPEN_COST_SETTING, None) is None
    if is_unset:
        spark.conf.set(_OPEN_COST_SETTING, "32k")
    try:
        yield
    finally:
        if is_unset:
            spark.conf.unset(_OPEN_COST_SETTING)


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured shuffle partition count, preferring the AQE initial count if set."""
    initial_count = spark.conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    return int(initial_count or spark.conf.get("spark.sql.shuffle.partitions"))


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the checkpoint directory shared by all executors, as set by `spark.checkpoint.dir`.

    Local mode falls back to a temporary directory. On a cluster it must be configured explicitly.
    """
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if not checkpoint_dir:
        if not sc.master.startswith("local"):
            raise ValueError(
                f"set {CHECKPOINT_SETTING} to a folder that all executors share"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="opsight-")
    checkpoint_dir = checkpoint_dir.rstrip("/")
    if checkpoint_dir.rpartition("://")[2] not in (sc.getCheckpointDir() or ""):
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir


def make_scratch_path(spark: SparkSession) -> str:
    """Return a unique path under the shared checkpoint directory."""
    return f"{get_checkpoint_dir(spark)}/opsight-{uuid.uuid4().hex}"


def configure_bulk_listing(spark: SparkSession) -> None:
    """Cap partition discovery parallelism, if unset, so each task lists many subdirectories."""
    config_key = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
    if spark.conf.get(config_key, None) is None:
        spark.conf.set(config_key, RECOMMENDED_SETTINGS[config_key])


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint `rows` to the shared directory so the result survives executor loss."""
    get_checkpoint_dir(rows.sparkSession)
    return rows.checkpoint()


def spool(rows: DataFrame) -> DataFrame:
    """Materialize `rows` as Parquet in the shared directory and read it back.

    Downstream steps benefit from column pruning. Spark also knows the actual size of the result, so
    a small one can be broadcast in a join to avoid shuffling the large table.
    """
    scratch_path = make_scratch_path(rows.sparkSession)
    rows.write.option("maxRecordsPerFile", ROWS_PER_SPOOLED_FILE).parquet(scratch_path)
    return rows.sparkSession.read.schema(rows.schema).parquet(scratch_path)


def spool_all(*dfs: DataFrame) -> list[DataFrame]:
    """Run `spool` on multiple DataFrames concurrently."""
    return run_concurrently(dfs[0].sparkSession, spool, dfs)


def run_concurrently(
    spark: SparkSession, action: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Run `action` on each item in a thread pool so that small Spark jobs share the cluster."""
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action), item)
            for item in items
        ]
    return [future.result() for future in futures]
