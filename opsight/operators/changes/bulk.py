"""Bulk conditional updates and text replacement for tables of any schema."""

from __future__ import annotations

import sys
from collections import defaultdict
from collections.abc import Mapping, Sequence
from functools import cache

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    lit,
    regexp_count,
    regexp_replace,
    struct,
    when,
)


def update_with_undo(
    table: DataFrame, key: Sequence[str], condition: str, assignments: Mapping[str, str]
) -> DataFrame:
    """Apply a conditional update, saving each matched row's old values in a `before` struct.

    The condition and assigned values are Spark SQL expressions evaluated against the original row.
    """
    if not (condition or "").strip():
        raise ValueError("an update needs a condition")
    if not key or not assignments:
        raise ValueError("an update needs a key and at least one assignment")
    if unknown := {*key, *assignments} - set(table.columns):
        raise ValueError(f"unknown columns: {sorted(unknown)}")
    if assigned_keys := set(key) & set(assignments):
        raise ValueError(f"key columns cannot be assigned: {sorted(assigned_keys)}")

    matched = expr(condition)
    types = dict(table.dtypes)
    new_values = {
        name: when(matched, expr(value).cast(types[name])).otherwise(table[name])
        for name, value in assignments.items()
    }
    try:
        return table.withColumns(
            {"before": when(matched, struct(*assignments)), **new_values}
        )
    except AnalysisException as error:
        raise ValueError(
            f"invalid condition or assignment: {error.getMessage()}"
        ) from error


def get_before_images(updated: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return the key and old values of the rows matched by `update_with_undo`."""
    return updated.filter(col("before").isNotNull()).select(*key, "before")


def revert_update(table: DataFrame, before_images: DataFrame) -> DataFrame:
    """Roll back an update by restoring the old values from `get_before_images`."""
    key = [name for name in before_images.columns if name != "before"]
    before = col("before")
    old_values = {
        name: when(before.isNotNull(), before[name]).otherwise(col(name))
        for name in before_images.schema["before"].dataType.names
    }
    return (
        table.join(before_images, key, "left")
        .withColumns(old_values)
        .select(*table.columns)
    )


def replace_ignoring_case(
    table: DataFrame, columns: Sequence[str], replacements: Sequence[tuple[str, str]]
) -> DataFrame:
    """Apply case-insensitive replacements in order and add a per-row `replacements` count.

    Search and replacement strings are literals. Matches do not overlap, and empty search strings
    are skipped.
    """
    table = table.withColumn("replacements", lit(0).cast("bigint"))
    for search_text, replacement in replacements:
        if not search_text:
            continue
        pattern = "".join(map(_build_case_insensitive_class, search_text))
        escaped_replacement = replacement.replace("\\", "\\\\").replace("$", "\\$")
        for name in columns:
            match_count = coalesce(regexp_count(name, lit(pattern)), lit(0))
            table = table.withColumns(
                {
                    "replacements": col("replacements") + match_count,
                    name: regexp_replace(name, pattern, escaped_replacement),
                }
            )
    return table


def _build_case_insensitive_class(character: str) -> str:
    """Build a regex character class of all characters with the same lowercase form.

    The case-insensitive regex flag is too broad: for example, it also treats a long s as an s.
    """
    lower = character.lower()
    variants = {character, *_build_uppercase_map().get(lower, ())} | (
        {lower} if len(lower) == 1 else set()
    )
    return (
        "[" + "".join(f"\\x{{{ord(variant):x}}}" for variant in sorted(variants)) + "]"
    )


@cache
def _build_uppercase_map() -> dict[str, list[str]]:
    uppercase_map = defaultdict(list)
    for character in map(chr, range(sys.maxunicode + 1)):
        if character.lower() != character:
            uppercase_map[character.lower()].append(character)
    return dict(uppercase_map)
