"""Read backup inventories in any schema version that backup tools have written over time."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from opsight.operators.joins import union_by_name
from opsight.session import run_concurrently
from opsight.sources.fleet import SCHEMAS
from opsight.sources.store import column_types, create_empty_df

# Column count of each layout. Columns were only appended, so each is a prefix of the current one.
LAYOUT_WIDTHS = (18, 19, 24, 25, 26, 28, 29, 31, 32, 33, 34, 35)


def get_layout_schema(num_columns: int) -> StructType:
    """Return a schema of the first `num_columns` inventory columns plus `instance_id`."""
    current_schema = StructType.fromDDL(SCHEMAS["backup_history"])
    return StructType(
        [*current_schema.fields[:num_columns], current_schema["instance_id"]]
    )


def read_inventories(spark: SparkSession, folders: Sequence[str]) -> DataFrame:
    """Union the inventories under the current schema, with each layout's width in `layout_columns`.

    Raises `ValueError` if a directory's columns or types match no known layout.
    """
    current_schema = get_layout_schema(max(LAYOUT_WIDTHS))

    def read_inventory(folder: str) -> DataFrame:
        df = spark.read.parquet(folder, mergeSchema=True)
        num_columns = len(df.columns) - 1
        if num_columns not in LAYOUT_WIDTHS or (
            column_types(df.schema) != column_types(get_layout_schema(num_columns))
        ):
            raise ValueError(
                f"unknown inventory layout in {folder}: {df.schema.simpleString()}"
            )
        return df.withColumn("layout_columns", lit(num_columns))

    empty_df = create_empty_df(spark, current_schema.add("layout_columns", "integer"))
    return union_by_name(empty_df, *run_concurrently(spark, read_inventory, folders))
