"""Partitioning, sort order and file format of a table, declared once by a job for any data size."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, DataFrameReader
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    lit,
    sha2,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import StringType, StructField, StructType

from opsight.functions.text import concat
from opsight.operators.ordered import OrderedGroups
from opsight.session import get_shuffle_partitions
from opsight.sources import mounted
from opsight.sources.files import Files

# Column added by `Layout.read` that holds the URL of each row's source file.
SOURCE_FILE_COLUMN = "_source_file"

_SAFE_NAME_PATTERN = r"\A(?!__)[\w.#~@+-]{1,230}\z"

# Parquet allocates a page for every file. The default 1 MB costs more than a small file's data.
_SMALL_PAGE_OPTIONS = {"parquet.page.size": 64 * 2**10}


@dataclass(frozen=True)
class Layout:
    """A file layout with partition columns `by` and sort columns `order`.

    A large partition spans several part files, ordered by part number. For Parquet, a string that
    is not a safe directory name is replaced by its hash, and the original is stored in the files.
    """

    by: Sequence[str] = ()
    order: Sequence[str] = ()
    format: str = "parquet"

    def stored_columns(self, df: DataFrame) -> list[str]:
        """Return the columns to write. Text format keeps only `line` and the partition columns."""
        return [*self.by, "line"] if self.format == "text" else df.columns

    def write(self, df: DataFrame, folder: str) -> None:
        """Write the DataFrame to a new directory."""
        encoded_cols = self._named_by_text(df.schema)
        columns = [*self.stored_columns(df), *map(_in_full, encoded_cols)]
        for name in encoded_cols:
            df = df.withColumns(_encode_partition_value(name))
        if self.by or self.order:
            df = self._distribute(df).sortWithinPartitions(*self.by, *self.order)
        writer = df.select(*columns).write.partitionBy(*self.by)
        if self.by and self.format == "parquet":
            writer = writer.options(**_SMALL_PAGE_OPTIONS)
        if self.by and Files(df.sparkSession).mounted(folder):
            writer = writer.options(**mounted.writer_options(df.sparkSession))
        writer.format(self.format).option("header", True).save(folder)

    def subfolders(self, keys_df: DataFrame) -> set[str]:
        """Return the unescaped Parquet partition paths for keys that cover all `by` columns."""
        keys_df = keys_df.dropna().distinct()
        for name in self._named_by_text(keys_df.schema):
            keys_df = keys_df.withColumns(_encode_partition_value(name))
        path = concat_ws("/", *(concat_ws("=", lit(name), name) for name in self.by))
        return set(keys_df.select(path).toArrow()[0].to_pylist())

    def read(
        self, reader: DataFrameReader, paths: list[str], schema: StructType
    ) -> DataFrame:
        """Read the paths, adding `SOURCE_FILE_COLUMN` to each row."""
        encoded_cols = self._named_by_text(schema)
        read_schema = StructType(
            [*schema, *(StructField(_in_full(n), StringType()) for n in encoded_cols)]
        )
        return (
            reader.load(paths, self.format, read_schema, header=True)
            .withColumn(SOURCE_FILE_COLUMN, col("_metadata.file_path"))
            .withColumns(
                {name: coalesce(_in_full(name), name) for name in encoded_cols}
            )
            .select(*schema.names, SOURCE_FILE_COLUMN)
        )

    def _named_by_text(self, schema: StructType) -> list[str]:
        string_cols = [
            name for name in self.by if schema[name].dataType == StringType()
        ]
        return string_cols if self.format == "parquet" else []

    def _distribute(self, df: DataFrame) -> DataFrame:
        """Repartition to one file per output partition, splitting skewed ones by sort order.

        Spark commits task output from a single thread. Nested partitions use range partitioning
        so that each top-level directory mostly comes from one task and can be moved as a whole.
        """
        if not self.by:
            return df.repartitionByRange(*self.order)
        num_partitions = get_shuffle_partitions(df.sparkSession)
        is_hot = OrderedGroups.of(df, self.by, self.order).is_hot
        if is_hot is None:
            repartition = df.repartitionByRange if len(self.by) > 1 else df.repartition
            return repartition(num_partitions, *self.by)
        split_key = struct(*self.order) if self.order else xxhash64(*df.columns)
        return df.repartitionByRange(num_partitions, *self.by, when(is_hot, split_key))


def build_text_layout(by: Sequence[str] = (), order: Sequence[str] = ()) -> Layout:
    """Build the layout for scripts and reports, which writes the `line` column as plain text."""
    return Layout(by, order, "text")


def _in_full(name: str) -> str:
    return f"{name}_in_full"


def _encode_partition_value(name: str) -> dict[str, Column]:
    is_safe = col(name).rlike(_SAFE_NAME_PATTERN)
    return {
        name: when(is_safe, col(name)).otherwise(concat("sha256,", sha2(name, 256))),
        _in_full(name): when(~is_safe, col(name)),
    }
