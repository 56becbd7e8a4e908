"""Parse and format SQL literals in logs, dumps and scripts.

The patterns use possessive quantifiers. They never backtrack, so they run in linear time and
constant stack space on input of any length.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    length,
    lit,
    regexp_replace,
    replace,
    substr,
    when,
)

from opsight.functions.text import ColumnOrName, column, concat

_QUOTED_BODY = r"'(?:[^'\\]++|\\(?s:.))*+"
QUOTED = _QUOTED_BODY + "'"
QUOTED_OR_UNCLOSED = _QUOTED_BODY + r"(?:'|\\?\z)"
QUOTES_CLOSED = rf"\A(?:[^']++|{QUOTED})*+\z"
NUMBER = r"[-+]?[0-9]++(?:\.[0-9]++)?+(?:[eE][-+]?[0-9]++)?+"
LITERAL = rf"(?:{QUOTED}|(?:NULL|{NUMBER})(?!\w))"

# Control character escapes. Any other escape decodes to the character after the backslash.
_CONTROL_ESCAPES = {r"\n": "\n", r"\t": "\t", r"\r": "\r"}


def decode(literal: ColumnOrName, null_in_any_case: bool = False) -> Column:
    """Decode a SQL literal to null or an unquoted, unescaped string.

    Numbers and non-literals are returned unchanged.
    """
    literal = column(literal)
    is_null = literal.rlike(r"(?i)\Anull\z") if null_in_any_case else literal == "NULL"
    is_quoted = literal.startswith("'") & literal.rlike(rf"\A{QUOTED}\z")
    body = substr(literal, lit(2), length(literal) - 2)
    return when(is_quoted, _unescape(body)).when(~is_null, literal)


def _unescape(body: Column) -> Column:
    # Pad escaped backslashes with a space so they cannot form an escape with the next character.
    text = replace(body, lit("\\\\"), lit("\\\\ "))
    for escape, character in _CONTROL_ESCAPES.items():
        text = replace(text, lit(escape), lit(character))
    unescaped = regexp_replace(text, r"(?s)\\(?:(\\) |(.))", "$1$2")
    return when(body.contains("\\"), unescaped).otherwise(body)


def quote(text: ColumnOrName) -> Column:
    """Wrap a string in single quotes, backslash-escaping single quotes and backslashes."""
    return concat("'", regexp_replace(text, r"['\\]", r"\\$0"), "'")


def encode(text: ColumnOrName) -> Column:
    """Encode a string as a single-line SQL literal, or NULL if null. Reversed by `decode`."""
    literal = quote(text)
    for escape, character in _CONTROL_ESCAPES.items():
        literal = replace(literal, lit(character), lit(escape))
    return coalesce(literal, lit("NULL"))


def backquote(name: ColumnOrName) -> Column:
    """Quote a SQL identifier with backticks."""
    return concat("`", replace(name, lit("`"), lit("``")), "`")


def qualified_table() -> Column:
    """Build a quoted, qualified table name from the `schema_name` and `table_name` columns."""
    return concat(backquote("schema_name"), ".", backquote("table_name"))


def mask_quoted(text: ColumnOrName) -> Column:
    """Replace each string literal with `?`. An unterminated literal runs to the end of input."""
    return regexp_replace(text, QUOTED_OR_UNCLOSED, "?")
