"""Rewrite schema dumps for the InnoDB storage engine.

Wide character columns count in full toward InnoDB's row size limit, while text columns do not.
A text column cannot be fully indexed, so columns used in keys must keep their type.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit, regexp_replace, size, when

from opsight.functions.text import concat, extract
from opsight.operators.joins import union_by_name
from opsight.operators.loads.dumps import parse_column_lines
from opsight.operators.logs.lines import LINE_KEY

TARGET_ENGINE = "InnoDB"
WIDE_COLUMN_MIN_LENGTH = 128

_TINYTEXT_LENGTH_THRESHOLD = 256
_CHARACTER_TYPE_PATTERN = r"\A(  `[^`]+` )(?:var)?char\([0-9]+\)"
_ENGINE_PATTERN = r"\A\) ENGINE=(\w+)"


def plan_rewrites(
    parts: DataFrame, wide_from: int = WIDE_COLUMN_MIN_LENGTH
) -> DataFrame:
    """Plan a `new_line` for each wide column and non-InnoDB engine from `extract_definition_lines`."""
    line = col("line")
    is_indexed = size("key_uses") > 0
    text_type = when(
        col("type_length") < _TINYTEXT_LENGTH_THRESHOLD, "tinytext"
    ).otherwise("text")
    converted_line = regexp_replace(
        line, lit(_CHARACTER_TYPE_PATTERN), concat("$1", text_type)
    )
    column_rewrites = (
        parse_column_lines(parts)
        .filter(line.rlike(_CHARACTER_TYPE_PATTERN) & (col("type_length") >= wide_from))
        .withColumn("new_line", when(is_indexed, line).otherwise(converted_line))
        .withColumn("action", when(is_indexed, "skipped").otherwise("replaced"))
    )
    engine_rewrites = (
        parts.filter(col("ends") & (extract(line, _ENGINE_PATTERN) != TARGET_ENGINE))
        .withColumn(
            "new_line",
            regexp_replace(line, _ENGINE_PATTERN, f") ENGINE={TARGET_ENGINE}"),
        )
        .withColumn("action", lit("engine"))
    )
    detail_cols = ["table_name", "column_name", "data_type", "type_length", "key_uses"]
    return union_by_name(column_rewrites, engine_rewrites).select(
        *LINE_KEY, *detail_cols, "action", "new_line"
    )


def rewrite_dump_lines(lines: DataFrame, rewrites: DataFrame) -> DataFrame:
    """Apply rewrites and deduplicate, returning every line as `new_line` with any `action` taken."""
    joined = lines.join(
        rewrites.select(*LINE_KEY, "new_line", "action"), LINE_KEY, "left"
    )
    new_line = coalesce("new_line", "line").alias("new_line")
    return joined.select(*LINE_KEY, new_line, "action").distinct()
