"""Engine status samples stored as text, one file per instance and hour.

A sampler appends each dump to a file under `<folder>/<instance id>/`, preceded by an empty line and
a `-- sampled at <time>` delimiter. A dump line that starts like the delimiter, after any number of
`>`, is escaped by prepending another `>`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    date_format,
    lit,
    regexp_replace,
    substring_index,
)

from opsight.functions.text import concat
from opsight.session import get_shuffle_partitions, use_utc
from opsight.sources.log_files import locate

SAMPLE_DELIMITER = "\n-- sampled at "

_LINE_START = r"(?<![^\n])"
_LOOKS_LIKE_MARK = f"(?=>*+{SAMPLE_DELIMITER[1:]})"


def status_dumps(spark: SparkSession, samples: DataFrame | str) -> DataFrame:
    """Return status dumps from either a DataFrame or a directory of sample files."""
    use_utc(spark)
    return (
        samples
        if isinstance(samples, DataFrame)
        else read_status_folder(spark, samples)
    )


def read_status_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Read one row per sample, using the delimiter as the record separator to avoid a shuffle."""
    records_df = spark.read.text(
        folder, lineSep=SAMPLE_DELIMITER, recursiveFileLookup=True
    )
    instance_id, _ = locate(spark, folder, "_metadata.file_path")
    body = regexp_replace("value", r"\A[^\n]*+\n?|\n\z", "")
    return records_df.select(
        instance_id.alias("instance_id"),
        substring_index("value", "\n", 1).try_cast("timestamp").alias("sampled_at"),
        regexp_replace(body, f"{_LINE_START}>{_LOOKS_LIKE_MARK}", "").alias("body"),
    ).dropna(subset=["instance_id", "sampled_at"])


def write_status_folder(dumps_df: DataFrame, folder: str) -> None:
    """Append the dumps as hourly files. A failed fetch is written as an empty sample."""
    partition_cols = ["instance_id", "hour"]
    num_partitions = get_shuffle_partitions(dumps_df.sparkSession)
    timestamp = col("sampled_at").cast("string")
    body = regexp_replace(
        coalesce("body", lit("")), _LINE_START + _LOOKS_LIKE_MARK, ">"
    )
    (
        dumps_df.withColumn("hour", date_format("sampled_at", "yyyy-MM-dd-HH"))
        .repartition(num_partitions, *partition_cols)
        .sortWithinPartitions(*partition_cols, "sampled_at")
        .select(*partition_cols, concat(SAMPLE_DELIMITER, timestamp, "\n", body))
        .write.mode("append")
        .partitionBy(*partition_cols)
        .text(folder, lineSep="\n")
    )
