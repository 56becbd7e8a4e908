"""Query fingerprint and column usage analysis for statements logged across the fleet."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_except,
    array_union,
    coalesce,
    col,
    concat_ws,
    count,
    count_distinct,
    count_if,
    exists,
    explode,
    lit,
    lower,
    regexp_replace,
    size,
    when,
)

from opsight.functions.literals import QUOTED, backquote
from opsight.functions.numbers import wide
from opsight.functions.statements import (
    assigned_columns,
    bare_words,
    fingerprint,
    keyword,
    tested_columns,
)
from opsight.functions.text import SPACE, concat, extract, extract_all
from opsight.operators.capacity.catalog import TABLE, column_names, index_access
from opsight.operators.logs.lines import LINE_KEY
from opsight.operators.ordered import with_rank

LARGE_TABLE_ROWS = 10_000

_READ_OR_CHANGE_PATTERN = rf"\A{keyword('select|delete|update')}"
_FIRST_TABLE_PATTERN = (
    rf"(?s)\A(?>{keyword('update')}|.*?{keyword('from')}){SPACE}++(?:(\w++)\.)?+(\w++)"
)

# Matches single-quoted, double-quoted or backquoted text. Each may contain the other quote types.
_ANY_QUOTED_PATTERN = rf"""{QUOTED}|"(?:[^"\\]++|\\(?s:.))*+"|`[^`]*+`"""

# Syntax that lets a SELECT write, lock, assign, advance a sequence or inject other commands.
_SIDE_EFFECT_KEYWORD_PATTERN = keyword("into|update|lock|share|procedure|next|nextval")
_SIDE_EFFECT_PATTERN = rf"""{_SIDE_EFFECT_KEYWORD_PATTERN}|[;#\\'"`]|--|/\*|:="""

# Allowlist of tokens that may precede a parenthesis: keywords and built-ins without side effects.
_ALLOWED_CALLS = """
    all and any as between by distinct else exists from having in index join like not on or over
    select then union using when where
    abs avg cast ceil ceiling char_length coalesce concat concat_ws convert count curdate date
    date_add date_format date_sub datediff day floor from_unixtime greatest group_concat hour if
    ifnull least left length lower max min month now nullif right round substr substring sum
    timestampdiff trim unix_timestamp upper year
""".split()
_NAME_CHARACTER_PATTERN = r"[^\s(),=<>+*/%!&|^~-]"
_FUNCTION_CALL_PATTERN = (
    rf"(?<!{_NAME_CHARACTER_PATTERN})({_NAME_CHARACTER_PATTERN}++)\s*+\("
)


def digest(records: DataFrame) -> DataFrame:
    """Aggregate execution count, instance count and first/last seen times by query fingerprint."""
    return (
        records.filter(col("command") == "Query")
        .groupBy(fingerprint("argument").alias("fingerprint"))
        .agg(
            count("*").alias("executions"),
            count_distinct("instance_id").alias("instance_count"),
            F.min("logged_at").alias("first_seen"),
            F.max("logged_at").alias("last_seen"),
        )
        .withColumn("is_select", col("fingerprint").rlike(r"(?i)\Aselect"))
    )


def extract_replayable_reads(sessions: DataFrame) -> DataFrame:
    """Return each logged read-only SELECT as a `statement` prefixed with a USE for its schema.

    Replaying them warms a standby's buffer pool with the pages that real traffic needs. Queries
    are excluded as unsafe if they lock, write, contain comments or an unclosed quote, or call a
    function that is not on the allowlist.
    """
    query_text = col("argument")
    masked = regexp_replace(
        regexp_replace(query_text, _ANY_QUOTED_PATTERN, "?"), r"\.\s++", "."
    )
    calls = extract_all(lower(masked), _FUNCTION_CALL_PATTERN, 1)
    is_read_only = query_text.rlike(rf"\A{keyword('select')}") & ~masked.rlike(
        _SIDE_EFFECT_PATTERN
    )
    all_calls_allowed = size(array_except(calls, lit(_ALLOWED_CALLS))) == 0
    use_schema = concat("USE ", backquote("schema_name"), ";")
    statement = concat_ws(" ", use_schema, concat(query_text, ";"))
    reads = sessions.filter(
        (col("command") == "Query") & is_read_only & all_calls_allowed
    )
    return reads.select(
        *LINE_KEY, "logged_at", "schema_name", statement.alias("statement")
    )


def count_column_usage(sessions: DataFrame, catalog: DataFrame) -> DataFrame:
    """Count statements that filter on or assign each column, and flag columns found in the catalog.

    `sessions` holds log records with their thread's schema, used to resolve unqualified tables.
    """
    column_name = col("column_name")
    statements = (
        sessions.filter(
            (col("command") == "Query") & col("argument").rlike(_READ_OR_CHANGE_PATTERN)
        )
        .withColumn("bare", bare_words("argument"))
        .select(
            "instance_id",
            coalesce(extract("bare", _FIRST_TABLE_PATTERN, 1), "schema_name").alias(
                "schema_name"
            ),
            extract("bare", _FIRST_TABLE_PATTERN, 2).alias("table_name"),
            tested_columns("bare").alias("tests"),
            assigned_columns("bare").alias("assigns"),
        )
    )
    usage = (
        statements.withColumn("column_name", explode(array_union("tests", "assigns")))
        .groupBy(*TABLE, column_name)
        .agg(
            count_if(array_contains("tests", column_name)).alias("tested"),
            count_if(array_contains("assigns", column_name)).alias("assigned"),
        )
        .dropna(subset=TABLE)
    )
    in_catalog = coalesce(array_contains("known_names", column_name), lit(False))
    catalog_columns = catalog.select(*TABLE, column_names().alias("known_names"))
    return usage.join(catalog_columns, TABLE, "left").select(
        *usage.columns, in_catalog.alias("known")
    )


def find_unindexed_filters(
    usage: DataFrame, catalog: DataFrame, min_rows: int = LARGE_TABLE_ROWS
) -> DataFrame:
    """Find filter columns of large tables that are not the leading column of a selective index.

    Results are ranked per instance by estimated rows scanned.
    """
    large_tables = catalog.filter(col("table_rows") >= min_rows)
    reason = when(size("access") == 0, "no_index").otherwise("low_selectivity")
    findings = (
        usage.filter(col("known") & (col("tested") > 0))
        .join(large_tables, TABLE)
        .withColumn("access", index_access(array("column_name")))
        .filter(~exists("access", lambda index: index["usable"]))
        .select(*TABLE, "column_name", "tested", "table_rows", reason.alias("reason"))
    )
    order_by = [
        -wide("tested") * wide("table_rows"),
        "schema_name",
        "table_name",
        "column_name",
    ]
    return with_rank(findings, "rank_no", ["instance_id"], order_by)
