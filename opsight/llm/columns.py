"""Column expressions shared by the corpus operators."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    lit,
    make_valid_utf8,
    transform,
    xxhash64,
)


def text_or_empty() -> Column:
    """Return the `text` column, replacing null with an empty string."""
    return coalesce(col("text").cast("string"), lit(""))


def text_bytes() -> Column:
    """Return `text_or_empty` as UTF-8 bytes."""
    return text_or_empty().cast("binary")


def valid_text() -> Column:
    """Return `text_or_empty` with invalid UTF-8 replaced, for character-level processing."""
    return make_valid_utf8(text_or_empty())


def document_key() -> list[Column]:
    """Return `doc_id` and a `variant` hash that distinguishes different texts with the same ID."""
    return [
        col("doc_id").cast("long").alias("doc_id"),
        xxhash64(text_or_empty()).alias("variant"),
    ]


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` once regardless of how often it is referenced."""
    return transform(array(value), lambda bound: body(bound))[0]


def temp_column_name() -> str:
    """Generate a temporary column name that will not collide with input columns."""
    return f"_{uuid.uuid4().hex}"


def flatten_struct(df: DataFrame, struct_col: str, fields: Sequence[str]) -> DataFrame:
    """Promote the given struct fields to top-level columns and drop the struct."""
    return df.withColumns({field: col(struct_col)[field] for field in fields}).drop(
        struct_col
    )
