"""The inbox: a landing directory from which streaming jobs read a fleet table.

Each batch is a subdirectory of Parquet files. A producer writes it under a name prefixed with an
underscore, which Spark ignores, and renames it once the write completes. Each batch therefore
becomes visible to the stream atomically.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from opsight.session import use_utc
from opsight.sources.files import Files
from opsight.sources.fleet import SCHEMAS


def write_to_inbox(df: DataFrame, inbox: str) -> None:
    """Write the DataFrame to the inbox as one atomic batch."""
    batch_id = uuid.uuid4().hex
    df.write.parquet(f"{inbox}/_{batch_id}")
    Files(df.sparkSession).rename(f"{inbox}/_{batch_id}", f"{inbox}/{batch_id}")


def read_inbox(spark: SparkSession, inbox: str, table: str) -> DataFrame:
    """Read the inbox as a stream, using the fleet table's declared schema."""
    use_utc(spark)
    return spark.readStream.schema(SCHEMAS[table]).parquet(
        inbox, recursiveFileLookup=True
    )
