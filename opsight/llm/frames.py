"""DataFrame utilities shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, struct
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from opsight.llm.arrays import slice_by_bytes
from opsight.llm.columns import document_key, flatten_struct, temp_column_name
from opsight.session import make_scratch_path

BATCH_BYTES = 4 * 2**20

_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
# Staged rows can be several megabytes, so use small row groups and check the size after every row.
_STAGE_OPTIONS = {
    "compression": "zstd",
    "parquet.block.size": 16 * 2**20,
    "parquet.page.size.row.check.min": 1,
}

# Maps a batch of input values to one sequence of the same length per output column.
BatchFunction = Callable[[pa.Array], Sequence[Any]]


def use_small_batches(spark: SparkSession) -> None:
    """Limit Arrow batches to `BATCH_BYTES`, unless the session already configures a limit."""
    if spark.conf.get(_BATCH_SETTING, None) is None:
        spark.conf.set(_BATCH_SETTING, str(BATCH_BYTES))


def with_computed_columns(
    rows: DataFrame,
    input_col: Column,
    output_ddl: str,
    make_batch_fn: Callable[[], BatchFunction],
) -> DataFrame:
    """Add the columns defined by `output_ddl`, computed from a non-null string or binary column.

    Each task calls `make_batch_fn` once and applies the returned function to every batch. All other
    columns stay in the JVM, and no shuffle is needed.
    """
    use_small_batches(rows.sparkSession)
    schema = StructType.fromDDL(output_ddl)
    fields = list(to_arrow_type(schema))

    def to_struct(results: Sequence[Any]) -> pa.Array:
        arrays = [
            pa.array(values, field.type) for values, field in zip(results, fields)
        ]
        return pa.StructArray.from_arrays(arrays, fields=fields)

    @arrow_udf(schema)
    def compute(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        batch_fn = make_batch_fn()
        for batch in batches:
            chunks = [
                to_struct(batch_fn(batch[span]))
                for span in slice_by_bytes(batch, BATCH_BYTES)
            ]
            yield pa.chunked_array(chunks, pa.struct(fields)).combine_chunks()

    # Mark the UDF nondeterministic, or the optimizer evaluates it again for a filter on its output.
    result_col = temp_column_name()
    return flatten_struct(
        rows.withColumn(result_col, compute.asNondeterministic()(input_col)),
        result_col,
        schema.names,
    )


def join_on_document_key(docs: DataFrame, results: DataFrame) -> DataFrame:
    """Left join `results` on `document_key` (null-safe). Expects at most one result per key."""
    key_col = temp_column_name()
    result_col = temp_column_name()
    keyed_df = docs.withColumn(key_col, struct(*document_key()))
    conditions = [
        col(key_col)[field].eqNullSafe(col(result_col)[field])
        for field in ("doc_id", "variant")
    ]
    joined_df = keyed_df.join(
        results.select(struct("*").alias(result_col)), conditions, "left"
    ).drop(key_col)
    return flatten_struct(
        joined_df, result_col, results.drop("doc_id", "variant").columns
    )


def aggregate_for_skew_join(
    rows: DataFrame, key: str, **aggregates: Column
) -> DataFrame:
    """Aggregate by `key` so that the result can be joined back to rows with a hot key.

    Grouping by a struct-wrapped key forces a separate exchange on both sides of that join, which
    adaptive query execution (AQE) needs in order to split a skewed partition.
    """
    agg_exprs = [aggregate.alias(name) for name, aggregate in aggregates.items()]
    return (
        rows.groupBy(struct(key).alias("group"))
        .agg(*agg_exprs)
        .select("group.*", *aggregates)
    )


def stage(rows: DataFrame) -> DataFrame:
    """Write `rows` to shared scratch storage, which survives executor loss, and read them back.

    Upstream shuffle files are cleaned up immediately, so a pipeline only needs enough disk for its
    largest step rather than for all steps combined.
    """
    spark = rows.sparkSession
    path = make_scratch_path(spark)
    previous_cleanup = spark.conf.get(_CLEANUP_SETTING)
    use_small_batches(spark)
    spark.conf.set(_CLEANUP_SETTING, "true")
    try:
        rows.write.options(**_STAGE_OPTIONS).parquet(path)
    finally:
        spark.conf.set(_CLEANUP_SETTING, previous_cleanup)
    return spark.read.schema(rows.schema).parquet(path)


def stage_and_sum(
    rows: DataFrame, **metrics: Column
) -> tuple[DataFrame, dict[str, int]]:
    """`stage` the rows and sum the integer or boolean `metrics` in the same pass."""
    sum_exprs = [
        F.sum(metric.cast("long")).alias(name) for name, metric in metrics.items()
    ]
    observation = Observation()
    staged_df = stage(rows.observe(observation, *sum_exprs))
    return staged_df, {name: total or 0 for name, total in observation.get.items()}
