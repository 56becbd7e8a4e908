"""Parse counters, transactions and error sections from engine status dumps.

Each dump is a single string, so parsing is done per row. Deduplication runs after parsing to
avoid shuffling the dump bodies.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_prepend,
    coalesce,
    col,
    get,
    inline,
    lit,
    max_by,
    posexplode,
    regexp_count,
    regexp_extract,
    size,
    struct,
    substr,
    when,
)

from opsight.functions.text import (
    extract,
    extract_all,
    extract_number,
    non_empty,
    words,
)
from opsight.operators.joins import salted_join
from opsight.operators.ordered import OrderedGroups, lag

DUMP_KEY = ["instance_id", "sampled_at"]
BLOCK_KEY = [*DUMP_KEY, "block_no"]
# Sentinel `block_no` for the placeholder row that represents the dump itself.
WHOLE_DUMP_BLOCK_NO = 0
SECTION_KEY = ["instance_id", "section_name"]
TRANSACTION_FIELDS = [
    "trx_id",
    "runtime_secs",
    "state",
    "row_locks",
    "undo_entries",
    "thread_id",
    "client_host",
    "user_name",
    "query_text",
]

# Section titles and lines as they appear in the InnoDB status output.
ERROR_SECTIONS = ("LATEST FOREIGN KEY ERROR", "LATEST DETECTED DEADLOCK")
_DUMP_END_MARKER = "END OF INNODB MONITOR OUTPUT"
_COUNTER_PATTERNS = {
    "queries_inside": "([0-9]+) queries inside InnoDB",
    "read_views": "([0-9]+) read views open inside InnoDB",
    "reported_active": "([0-9]+) transactions active inside InnoDB",
    "history_length": "History list length *([0-9]*)",
}

# MULTILINE and UNIX_LINES: `.`, `^` and `$` work per line, and only a line feed ends a line.
_MULTILINE_FLAGS = "(?md)"
_BLOCK_START_PATTERN = r"---TRANSACTION [^,\n]++, "
_BLOCK_PATTERN = rf"{_MULTILINE_FLAGS}^{_BLOCK_START_PATTERN}.*+(?:\n(?!{_BLOCK_START_PATTERN}|-{{8}}$|-{{28}}$).*+)*+"
_ACTIVE_TRANSACTION_PATTERN = (
    r"\A---TRANSACTION ([^,\n]++), ACTIVE (?:\(PREPARED\) )?([0-9]+) sec"
)
_ROW_LOCKS_PATTERN = r"(?<![0-9])([0-9]++) row lock\(s\)"
_LOCK_COUNT_LINE_PATTERN = rf"{_MULTILINE_FLAGS}^.*?{_ROW_LOCKS_PATTERN}.*"
_LOCK_START_PATTERN = "TABLE LOCK |RECORD LOCKS "
_THREAD_AND_QUERY_PATTERN = (
    rf"{_MULTILINE_FLAGS}^(?:MySQL|MariaDB) thread id ([0-9]+),.*? query id [0-9]++(.*+)"
    rf"((?:\n(?!---|Trx read view|{_LOCK_START_PATTERN}).*+)*+)"
)
_SEPARATOR_PATTERN = "(?:-{5}|={5})"


def has_body() -> Column:
    """Return whether the dump body is neither null nor empty."""
    return coalesce(col("body") != "", lit(False))


def parse_engine_counters(dumps: DataFrame) -> DataFrame:
    """Parse the engine-reported counters and count the transaction blocks in each dump."""
    counters = [
        extract_number("body", f"{_MULTILINE_FLAGS}^{pattern}").alias(name)
        for name, pattern in _COUNTER_PATTERNS.items()
    ]
    started_pattern = f"{_MULTILINE_FLAGS}^(?={_BLOCK_START_PATTERN})(?!.*not started)"
    return (
        dumps.filter(has_body())
        .select(
            *DUMP_KEY,
            *counters,
            regexp_count(
                "body", lit(f"{_MULTILINE_FLAGS}^{_BLOCK_START_PATTERN}")
            ).alias("blocks"),
            regexp_count("body", lit(started_pattern)).alias("started_blocks"),
            col("body")
            .rlike(f"{_MULTILINE_FLAGS}^{_DUMP_END_MARKER}$")
            .alias("complete"),
        )
        .distinct()
    )


def extract_active_blocks(dumps: DataFrame, *, with_dumps: bool = False) -> DataFrame:
    """Extract the text `block`, ID and runtime of each active transaction, without deduplicating.

    `with_dumps` adds a placeholder row, numbered `WHOLE_DUMP_BLOCK_NO`, for each non-empty dump.
    """
    blocks = extract_all("body", _BLOCK_PATTERN)
    first_block_no = 1
    row_filter = col("runtime_secs").isNotNull()
    if with_dumps:
        blocks = when(has_body(), array_prepend(blocks, None))
        first_block_no = WHOLE_DUMP_BLOCK_NO
        row_filter |= col("block_no") == WHOLE_DUMP_BLOCK_NO
    return (
        dumps.select(*DUMP_KEY, posexplode(blocks).alias("offset", "block"))
        .select(
            *DUMP_KEY,
            (col("offset") + first_block_no).alias("block_no"),
            regexp_extract("block", _ACTIVE_TRANSACTION_PATTERN, 1).alias("trx_id"),
            extract_number("block", _ACTIVE_TRANSACTION_PATTERN, 2).alias(
                "runtime_secs"
            ),
            "block",
        )
        .filter(row_filter)
    )


def transactions(
    dumps: DataFrame,
    fields: Sequence[str] = TRANSACTION_FIELDS,
    *,
    with_dumps: bool = False,
) -> DataFrame:
    """Return one row per active transaction and dump. `fields` may also include `lock_info`.

    Each field is extracted with its own pattern, so a missing line never shifts the other fields.
    `with_dumps` adds a placeholder row per dump, as in `extract_active_blocks`.
    """
    count_line = col("count_line")
    thread_text = col("thread")
    state = when(count_line.startswith("L"), "WAITING").when(
        count_line.startswith("R"), "ROLLBACK"
    )
    undo_entries = extract_number(count_line, "undo log entries ([0-9]+)")
    query_lines = regexp_extract(thread_text, _THREAD_AND_QUERY_PATTERN, 3)
    lock_lines = extract_all("block", f"{_MULTILINE_FLAGS}^(?:{_LOCK_START_PATTERN}).*")
    client_host, user_name = _parse_host_and_user(col("thread_words"))
    return (
        extract_active_blocks(dumps, with_dumps=with_dumps)
        .withColumn("count_line", extract("block", _LOCK_COUNT_LINE_PATTERN, 0))
        .withColumn("thread", extract("block", _THREAD_AND_QUERY_PATTERN, 0))
        .withColumn(
            "thread_words",
            words(regexp_extract(thread_text, _THREAD_AND_QUERY_PATTERN, 2)),
        )
        .withColumns(
            {
                "state": state.otherwise("RUNNING"),
                "row_locks": coalesce(
                    extract_number(count_line, _ROW_LOCKS_PATTERN), lit(0)
                ),
                "undo_entries": coalesce(undo_entries, lit(0)),
                "thread_id": extract_number(thread_text, _THREAD_AND_QUERY_PATTERN),
                "client_host": client_host,
                "user_name": user_name,
                "query_text": non_empty(substr(query_lines, lit(2))),
                "lock_info": non_empty(array_join(lock_lines, "\n")),
            }
        )
        .select(*BLOCK_KEY, *fields)
        .distinct()
    )


def _parse_host_and_user(thread_words: Column) -> tuple[Column, Column]:
    """Parse a thread's host and user. Internal server threads report their state there instead."""
    first = get(thread_words, 0)
    second = get(thread_words, 1)
    server_user = (
        when(
            first.isin("Waiting", "closing") | first.contains("_rows_log_event"),
            "SQL_thread",
        )
        .when(first == "thread", "system user")
        .when(first == "event_scheduler", first)
    )
    host = when(server_user.isNull() & second.isNotNull(), first)
    return host, coalesce(server_user, second)


def extract_error_sections(
    dumps: DataFrame, titles: Sequence[str] = ERROR_SECTIONS
) -> DataFrame:
    """Extract the timestamp and details of the given sections of each dump. Supports streaming."""

    def parse_section(title: str) -> Column:
        line_pattern = rf"(?!{_SEPARATOR_PATTERN}).++"
        section_pattern = (
            rf"{_MULTILINE_FLAGS}^{_SEPARATOR_PATTERN}.*+\n++\Q{title}\E\n++{_SEPARATOR_PATTERN}.*+\n++"
            rf"({line_pattern}(?:\n++{line_pattern})*+)"
        )
        content = when(
            col("body").contains(title), regexp_extract("body", section_pattern, 1)
        )
        return struct(
            lit(title).alias("section_name"),
            extract_all(content, r"[^\n]+").alias("lines"),
        )

    return (
        dumps.select(*DUMP_KEY, inline(array(*map(parse_section, titles))))
        .filter(size("lines") > 0)
        .select(
            *SECTION_KEY,
            "sampled_at",
            array_join(F.slice(words(get("lines", 0)), 1, 2), " ").alias("error_stamp"),
            array_join(F.slice("lines", 2, size("lines")), "\n").alias("details"),
        )
    )


def find_new_errors(sections: DataFrame, last_seen: DataFrame) -> DataFrame:
    """Return sections whose error timestamp has changed since their previous occurrence.

    `last_seen` is the `last_stamps` output of earlier runs and acts as a high-water mark: sections
    sampled at or before it are skipped.
    """
    previous_state = last_seen.toDF(*SECTION_KEY, "seen_at", "seen_stamp")
    unprocessed = salted_join(
        sections, previous_state, SECTION_KEY, spread="sampled_at"
    ).filter(col("seen_at").isNull() | (col("sampled_at") > col("seen_at")))
    return (
        OrderedGroups.of(sections, SECTION_KEY, ["sampled_at"])
        .scan(unprocessed, previous=lag("error_stamp"))
        .filter(~col("error_stamp").eqNullSafe(coalesce("previous", "seen_stamp")))
        .select(*sections.columns)
    )


def last_stamps(sections: DataFrame) -> DataFrame:
    """Return the latest sample time and its error timestamp for each instance and section."""
    return sections.groupBy(*SECTION_KEY).agg(
        F.max("sampled_at").alias("sampled_at"),
        max_by("error_stamp", "sampled_at").alias("error_stamp"),
    )
