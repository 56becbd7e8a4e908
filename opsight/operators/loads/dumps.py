"""Parse table definitions and rows from schema dumps.

A *definition* runs from a `CREATE TABLE` line through the first line that ends in a semicolon,
with no other `CREATE TABLE` in between.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_distinct,
    array_position,
    coalesce,
    col,
    concat_ws,
    explode,
    lit,
    max_by,
    posexplode,
    regexp_extract,
    regexp_replace,
    struct,
    transform,
    when,
)

from opsight.functions.lists import collect_in_order, or_empty
from opsight.functions.literals import LITERAL, decode
from opsight.functions.text import extract, extract_all, extract_number
from opsight.operators.logs.lines import FILE_KEY, LINE_KEY, group_in_line_order
from opsight.operators.ordered import OrderedGroups, last_seen, next_non_null, position

DEFINITION_KEY = [*FILE_KEY, "start_line"]

_IDENTIFIER_PATTERN = "`([^`]+)`"
_CREATE_TABLE_PATTERN = rf"\ACREATE TABLE {_IDENTIFIER_PATTERN}"
_COLUMN_PATTERN = rf"\A  {_IDENTIFIER_PATTERN} ([A-Za-z]*)(?:\(([0-9]+))?"
_KEY_PART_PATTERN = r"`[^`]++`(?:\([0-9]++\))?+(?: (?:ASC|DESC))?+"
_KEY_PATTERN = rf"\A  (?:PRIMARY KEY|(?:UNIQUE )?KEY {_IDENTIFIER_PATTERN}) *\(({_KEY_PART_PATTERN}(?:, ?{_KEY_PART_PATTERN})*+)\)"
_TUPLE_PATTERN = rf"\({LITERAL}(?:, ?{LITERAL})*+\)"
_INSERT_PREFIX_PATTERN = rf"\AINSERT INTO {_IDENTIFIER_PATTERN} VALUES "
_INSERT_LINE_PATTERN = (
    rf"{_INSERT_PREFIX_PATTERN}({_TUPLE_PATTERN}(?:, ?{_TUPLE_PATTERN})*+);\z"
)
_DUMP_END_MARKER = "-- Dump completed"


def extract_definition_lines(lines: DataFrame) -> DataFrame:
    """The lines from each `CREATE TABLE` on, with its table and whether it ever `ends`.

    Only the structure lines keep their text; the bulk of a dump, its data, is not shuffled.
    """
    line = col("line")
    is_start = col("start").isNotNull()
    table_name = extract(line, _CREATE_TABLE_PATTERN).alias("table_name")
    start = struct(col("line_no").alias("start_line"), table_name)
    is_create = line.startswith("CREATE") & line.rlike(_CREATE_TABLE_PATTERN)
    is_ddl = is_create | line.startswith("  ") | line.startswith(")")
    parsed = lines.filter(is_ddl | line.endswith(";")).select(
        *LINE_KEY,
        when(is_ddl, line).alias("line"),
        when(is_create, start).alias("start"),
        line.endswith(";").alias("closes"),
    )
    # After a line, a definition is open if the line started one and did not close it.
    is_open_after = when(col("closes"), False).when(is_start, True)
    is_terminator = when(is_start, False).when(col("closes"), True)
    return (
        group_in_line_order(lines)
        .scan(
            parsed,
            owner=last_seen("start"),
            was_open=last_seen(is_open_after, inclusive=False),
            ends_later=next_non_null(is_terminator, inclusive=False),
        )
        .filter(is_start | col("was_open"))
        .select(
            *LINE_KEY,
            "owner.*",
            "line",
            (col("closes") | col("ends_later").eqNullSafe(True)).alias("ends"),
        )
    )


def get_table_definitions(definition_lines: DataFrame) -> DataFrame:
    """One row per `CREATE TABLE` among `definition_lines`, with whether it ever `ends`."""
    first_lines = definition_lines.filter(col("line_no") == col("start_line"))
    return first_lines.select(*DEFINITION_KEY, "table_name", "ends")


def parse_key_columns(definition_lines: DataFrame) -> DataFrame:
    """Return one row per column of each key in a definition, ignoring index prefix lengths."""
    line, column_names = col("line"), col("names")
    key_type = when(line.startswith("  P"), "PRIMARY").when(
        line.startswith("  U"), "UNIQUE"
    )
    return (
        definition_lines.filter(col("ends") & line.rlike(_KEY_PATTERN))
        .withColumn(
            "names",
            extract_all(regexp_extract(line, _KEY_PATTERN, 2), _IDENTIFIER_PATTERN, 1),
        )
        .withColumn("column_name", explode(array_distinct(column_names)))
        .select(
            *DEFINITION_KEY,
            "line_no",
            "table_name",
            key_type.otherwise("INDEX").alias("key_type"),
            coalesce(extract(line, _KEY_PATTERN), lit("PRIMARY")).alias("key_name"),
            array_position(column_names, col("column_name")).alias("position"),
            "column_name",
        )
    )


def parse_column_lines(definition_lines: DataFrame) -> DataFrame:
    """Return one row per column of a definition, with its `line`, type and the keys that use it."""
    column_key = [*DEFINITION_KEY, "column_name"]
    key_use = concat_ws(":", "key_type", "key_name", "position")
    key_uses = (
        parse_key_columns(definition_lines)
        .groupBy(*column_key)
        .agg(collect_in_order(key_use, "line_no").alias("uses"))
    )
    return (
        definition_lines.filter(col("ends") & col("line").rlike(_COLUMN_PATTERN))
        .withColumn("column_name", extract("line", _COLUMN_PATTERN))
        .join(key_uses, column_key, "left")
        .select(
            *column_key,
            "line_no",
            "line",
            "table_name",
            regexp_extract("line", _COLUMN_PATTERN, 2).alias("data_type"),
            extract_number("line", _COLUMN_PATTERN, 3).alias("type_length"),
            or_empty("uses").alias("key_uses"),
        )
    )


def build_schema_catalog(definition_lines: DataFrame) -> DataFrame:
    """Return the columns of all definitions with their ordinal position in the table."""
    table_groups = OrderedGroups.of(definition_lines, DEFINITION_KEY, ["line_no"])
    return table_groups.scan(
        parse_column_lines(definition_lines), ordinal=position()
    ).select(
        *LINE_KEY,
        "table_name",
        "column_name",
        col("ordinal").cast("int"),
        "data_type",
        "type_length",
        "key_uses",
    )


def _is_insert() -> Column:
    return col("line").startswith("INSERT INTO")


def parse_insert_rows(lines: DataFrame) -> DataFrame:
    """Return one row per tuple of each well-formed INSERT line, with its decoded values."""
    tuples = extract_all(
        regexp_extract("line", _INSERT_LINE_PATTERN, 2), _TUPLE_PATTERN
    )
    values = transform(extract_all("tuple", LITERAL), lambda literal: decode(literal))
    return (
        lines.filter(_is_insert())
        .distinct()
        .withColumn("table_name", extract("line", _INSERT_PREFIX_PATTERN))
        .select(*LINE_KEY, "table_name", posexplode(tuples).alias("offset", "tuple"))
        .select(
            *LINE_KEY,
            (col("offset") + 1).alias("tuple_no"),
            "table_name",
            values.alias("field_values"),
        )
    )


def find_malformed_inserts(lines: DataFrame) -> DataFrame:
    """Return truncated or malformed INSERT lines, none of whose rows can be trusted."""
    return lines.filter(
        _is_insert() & ~col("line").rlike(_INSERT_LINE_PATTERN)
    ).distinct()


def check_dump_completeness(lines: DataFrame) -> DataFrame:
    """Flag each dump as `complete` if its last line is the dump tool's end marker."""
    is_complete = max_by(col("line").startswith(_DUMP_END_MARKER), "line_no")
    return lines.groupBy(*FILE_KEY).agg(is_complete.alias("complete"))


def extract_schema_name() -> Column:
    """Extract the schema name from a file name of the form `<schema>.sql`."""
    return regexp_replace("file_name", r"\.sql\z", "")
