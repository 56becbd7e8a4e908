"""Server directory listings, read directly from a file system."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from opsight.sources.log_files import locate


def list_files(spark: SparkSession, folder: str, listing_date: date) -> DataFrame:
    """Return the date's `file_listings` rows for non-empty files under `<folder>/<instance id>/`.

    Only file metadata is read, never contents, so `content_type` is null.
    """
    files_df = spark.read.load(folder, "binaryFile", recursiveFileLookup=True)
    instance_id, path = locate(spark, folder, "_metadata.file_path")
    return files_df.select(
        instance_id.alias("instance_id"),
        lit(listing_date).alias("listed_on"),
        path.alias("path"),
        col("length").alias("size_bytes"),
        col("modificationTime").alias("modified_at"),
        lit(None).cast("string").alias("content_type"),
    ).dropna(subset=["instance_id"])
