"""Regex extraction and string manipulation helpers."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    btrim,
    col,
    expr,
    lit,
    nullif,
    regexp_extract,
    regexp_extract_all,
    substr,
)

ColumnOrName = Column | str

WHITE_SPACE = " \t\r\n"
SPACE = r"[ \t\r\n]"
NON_SPACE = r"[^ \t\r\n]"


def column(value: ColumnOrName) -> Column:
    """Convert a column name to a Column, returning an existing Column unchanged."""
    return col(value) if isinstance(value, str) else value


def non_empty(text: ColumnOrName) -> Column:
    """Replace an empty string with null."""
    return nullif(text, lit(""))


def extract(text: ColumnOrName, pattern: str, group: int = 1) -> Column:
    """Extract a capture group from the first match, or null if it is unmatched or empty."""
    return non_empty(regexp_extract(text, pattern, group))


def extract_all(text: ColumnOrName, pattern: str, group: int = 0) -> Column:
    """Extract a capture group from every match."""
    return regexp_extract_all(text, lit(pattern), group)


def extract_number(text: ColumnOrName, pattern: str, group: int = 1) -> Column:
    """Extract a capture group as a bigint, or null if there is no match or it overflows."""
    return extract(text, pattern, group).try_cast("bigint")


def parse_unsigned_long(text: ColumnOrName) -> Column:
    """Parse a digits-only string as a bigint, or return null if invalid."""
    return extract_number(text, r"\A([0-9]+)\z")


def trim_space(text: ColumnOrName) -> Column:
    """Trim leading and trailing spaces, tabs and line breaks."""
    return btrim(text, lit(WHITE_SPACE))


def words(text: ColumnOrName) -> Column:
    """Split a string into whitespace-delimited words."""
    return extract_all(text, f"{NON_SPACE}+")


def skip_chars(text: ColumnOrName, count: Column | int) -> Column:
    """Drop the first `count` characters of a string."""
    return substr(text, lit(count + 1))


def concat(*parts: Column | str) -> Column:
    """Concatenate columns and string literals, returning null if any column is null."""
    return F.concat(*(lit(part) for part in parts))


def is_among(name: str, texts: Iterable[str]) -> Column:
    """Test the named column like `isin`, but pass all values to Spark in a single call."""

    def to_sql_literal(text: str) -> str:
        is_safe_to_quote = {"'", "\\", "$"}.isdisjoint(text)
        return f"'{text}'" if is_safe_to_quote else f"string(X'{text.encode().hex()}')"

    literals = ", ".join(map(to_sql_literal, texts))
    return expr(f"`{name}` IN ({literals})") if literals else lit(False)
