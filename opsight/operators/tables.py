"""Application table definitions for the fleet's table copies, which jobs restore and modify.

A copy has the table's columns plus the source `instance_id`. Logs and scripts represent its rows as
*row images*: arrays of column values as strings, in table order. Operators identify a row by its
instance and a `key` struct, and store its latest state in a `row` struct, which is null for deleted
rows. This keeps the operators independent of the table's schema.
"""

from __future__ import annotations

import re
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, concat_ws, get, lit, size, struct, when

from opsight.functions.literals import NUMBER
from opsight.functions.text import ColumnOrName, column, extract
from opsight.functions.times import parse_date, parse_time

ROW_KEY = ["instance_id", "key"]

_INTEGER_TYPES = ("tinyint", "smallint", "int", "bigint")
_TEXT_PARSERS = {"string": column, "date": parse_date, "timestamp": parse_time}


@dataclass(frozen=True)
class ApplicationTable:
    """A source table's name and its columns with their Spark types, in table order.

    `key` lists the primary key columns. The first holds server-generated ids and is used for the
    archive watermark. `partition_column` is the time column used for range partitioning.
    `copied_as` is the name of the table's fleet copy, if different from `table_name`.
    """

    schema_name: str
    table_name: str
    column_types: Mapping[str, str]
    key: Sequence[str]
    not_null: Sequence[str] = ()
    partition_column: str | None = None
    copied_as: str | None = None

    def __post_init__(self) -> None:
        referenced_cols = {*self.key, *self.not_null, self.partition_column} - {None}
        if not self.key or not referenced_cols <= set(self.column_types):
            raise ValueError(
                f"{self.table_name} needs a key, and may name only its own columns"
            )
        for name, data_type in self.column_types.items():
            if data_type not in _TEXT_PARSERS and not _build_numeric_pattern(data_type):
                raise ValueError(f"column {name} has the unsupported type {data_type}")

    @property
    def name(self) -> str:
        """The schema-qualified table name."""
        return f"{self.schema_name}.{self.table_name}"

    @property
    def copy(self) -> str:
        """The name of the table's fleet copy."""
        return self.copied_as or self.table_name

    @property
    def columns(self) -> list[str]:
        """The column names, in row image order."""
        return list(self.column_types)

    @property
    def value_columns(self) -> list[str]:
        """The non-key columns."""
        return [name for name in self.column_types if name not in self.key]

    @property
    def integer_columns(self) -> list[str]:
        """The columns with an integer type."""
        return [
            name
            for name, data_type in self.column_types.items()
            if data_type in _INTEGER_TYPES
        ]

    @property
    def key_places(self) -> list[int]:
        """The indices of the primary key columns in a row image."""
        return [self.columns.index(name) for name in self.key]

    def is_number(self, name: str) -> bool:
        """Return whether the column is numeric, meaning its SQL literals are unquoted."""
        return self.column_types[name] not in _TEXT_PARSERS

    def is_named(self) -> Column:
        """Return a predicate matching `schema_name` and `table_name` to this table."""
        return (col("schema_name") == self.schema_name) & (
            col("table_name") == self.table_name
        )

    def parse_value(self, name: str, text: ColumnOrName) -> Column:
        """Parse text as the column's type; return null if the conversion is invalid or lossy."""
        data_type = self.column_types[name]
        if data_type in _TEXT_PARSERS:
            return _TEXT_PARSERS[data_type](text)
        return extract(text, rf"\A{_build_numeric_pattern(data_type)}\z", 0).try_cast(
            data_type
        )

    def parse_image(self, image: ColumnOrName) -> Column:
        """Parse a logged row image into a typed struct.

        Return null if the column count is wrong, a value is invalid or a key column is null.
        """
        is_valid = size(image) == len(self.columns)
        values = []
        for index, name in enumerate(self.columns):
            text = get(image, index)
            value = self.parse_value(name, text)
            is_valid &= (
                value.isNotNull()
                if name in self.key
                else text.isNull() | value.isNotNull()
            )
            values.append(value.alias(name))
        return when(is_valid, struct(*values))

    def images(self, rows: DataFrame) -> DataFrame:
        """Return each row's `key` and `image`, using a canonical, lossless string encoding."""
        image = array(*(col(name).cast("string") for name in self.columns))
        return rows.select(
            "instance_id", struct(*self.key).alias("key"), image.alias("image")
        )

    def row_of(self, image: ColumnOrName) -> Column:
        """Cast a row image in the `images` encoding to a typed struct; null if the image is null."""
        return when(column(image).isNotNull(), self._typed(image, self.columns))

    def key_of(self, image: ColumnOrName) -> Column:
        """Extract the `key` struct from a row image in the `images` encoding."""
        return self._typed(image, self.key)

    def _typed(self, image: ColumnOrName, column_names: Sequence[str]) -> Column:
        values = [
            get(image, self.columns.index(name))
            .cast(self.column_types[name])
            .alias(name)
            for name in column_names
        ]
        return struct(*values)


def _build_numeric_pattern(data_type: str) -> str | None:
    """Build a regex for numbers the type stores without rounding; None for non-numeric types."""
    if decimal_match := re.fullmatch(r"decimal\((\d+), ?(\d+)\)", data_type):
        precision, scale = map(int, decimal_match.groups())
        fraction = rf"(?:\.[0-9]{{1,{scale}}})?" if scale else ""
        return rf"[-+]?[0-9]{{1,{max(precision - scale, 1)}}}{fraction}"
    if data_type in _INTEGER_TYPES:
        return "[-+]?[0-9]+"
    return NUMBER if data_type in ("float", "double") else None


def matches_any_table(tables: Sequence[ApplicationTable]) -> Column:
    """Return a predicate matching `schema_name` and `table_name` to any of the tables."""
    return reduce(or_, (table.is_named() for table in tables), lit(False))


def format_key(table: ApplicationTable, key: Column) -> Column:
    """Format a `key` struct as a colon-separated string; null if the key is null."""
    return when(key.isNotNull(), concat_ws(":", *(key[name] for name in table.key)))


def get_changed_keys(changes: DataFrame) -> DataFrame:
    """Return `instance_id` and the flattened primary key columns of each changed row."""
    return changes.select("instance_id", "key.*")


def get_live_rows(changes: DataFrame, *extra_cols: str) -> DataFrame:
    """Return the non-deleted rows in `changes`, which holds the latest `row` or null per key."""
    return changes.filter(col("row").isNotNull()).select(
        "instance_id", "row.*", *extra_cols
    )


def merge_changes(target: DataFrame, changes: DataFrame, *extra_cols: str) -> DataFrame:
    """Upsert each key's `row` from `changes` into `target`, deleting keys whose `row` is null.

    `extra_cols` are columns outside the table's schema that are also taken from `changes`.
    """
    changed_keys = get_changed_keys(changes)
    unchanged = target.join(changed_keys, changed_keys.columns, "left_anti").select(
        *target.columns
    )
    return unchanged.unionByName(get_live_rows(changes, *extra_cols))
