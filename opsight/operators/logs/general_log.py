"""Parse records and threads from statement logs, which interleave output from all connections.

A record starts with a header line: a timestamp (only when the second has changed), the thread id
in a six-character field, and the command. The lines up to the next header continue its argument.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    length,
    lit,
    regexp_extract,
    struct,
    when,
)

from opsight.functions.lists import join_in_order
from opsight.functions.text import (
    NON_SPACE,
    extract,
    extract_number,
    non_empty,
    skip_chars,
)
from opsight.functions.times import LOG_TIME, parse_log_time
from opsight.operators.logs.lines import FILE_KEY, LINE_KEY, group_in_line_order
from opsight.operators.ordered import OrderedGroups, last_seen, position

# The command follows the first 8 characters of a header, or the first 22 if it has a timestamp.
_HEADER_PATTERN = r"(?s)\A(?:.{2}|.{16})(.{6}) (Query|Connect|Quit|Init DB)\t?"
_LOGIN_PATTERN = rf"\A({NON_SPACE}+)@{NON_SPACE}+ on ({NON_SPACE}*)\z"


def _with_header_fields(lines: DataFrame) -> DataFrame:
    header = col("header")
    thread_id = extract_number(
        regexp_extract(header, _HEADER_PATTERN, 1), r"\A *([0-9]+) *\z"
    )
    return lines.withColumn("header", extract("line", _HEADER_PATTERN, 0)).withColumns(
        {
            "thread_id": when(header.isNotNull(), coalesce(thread_id, lit(0))),
            "command": regexp_extract(header, _HEADER_PATTERN, 2),
            "logged_at": parse_log_time(extract(header, rf"\A{LOG_TIME}", 0)),
        }
    )


def split_by_thread(lines: DataFrame) -> DataFrame:
    """Assign each line a thread id and a per-thread line number that continues across files.

    Lines before a file's first header belong to no known thread and are dropped.
    """
    parsed = _with_header_fields(lines).select(*LINE_KEY, "thread_id", "line")
    thread_lines = group_in_line_order(lines).scan(
        parsed, thread_id=last_seen("thread_id")
    )
    instance_groups = OrderedGroups.of(lines, ["instance_id"], ["file_name", "line_no"])
    thread_groups = instance_groups.split_by("thread_id")
    numbered = thread_groups.scan(
        thread_lines.dropna(subset=["thread_id"]), thread_line_no=position()
    )
    return numbered.select(*LINE_KEY, "thread_id", "thread_line_no", "line")


def records(lines: DataFrame) -> DataFrame:
    """Return one row per record with its full argument, forward-filling timestamps per file."""
    return _assemble_records(lines, group_in_line_order(lines))


def _assemble_records(lines: DataFrame, file_groups: OrderedGroups) -> DataFrame:
    record = when(col("header").isNotNull(), struct("line_no", "thread_id", "command"))
    text = skip_chars("line", coalesce(length("header"), lit(0)))
    parsed = _with_header_fields(lines).select(
        *LINE_KEY, record.alias("record"), "logged_at", text.alias("text")
    )
    return (
        file_groups.scan(
            parsed, record=last_seen("record"), logged_at=last_seen("logged_at")
        )
        .filter(col("record").isNotNull())
        .groupBy(*FILE_KEY, "record", "logged_at")
        .agg(join_in_order("text", "line_no").alias("argument"))
        .select(*FILE_KEY, "record.*", "logged_at", "argument")
    )


def build_session_records(lines: DataFrame) -> DataFrame:
    """Return `records` with each thread's user and current schema, tracked within each file.

    A successful login sets both, a failed login clears both, and `Init DB` switches the schema.
    """
    file_groups = group_in_line_order(lines)
    log_records = _assemble_records(lines, file_groups)
    command = col("command")
    user = extract("argument", _LOGIN_PATTERN, 1).alias("name")
    schema = when(command == "Connect", extract("argument", _LOGIN_PATTERN, 2))
    schema = schema.otherwise(non_empty("argument")).alias("name")
    sessions = file_groups.split_by("thread_id").scan(
        log_records,
        login=last_seen(when(command == "Connect", struct(user))),
        schema=last_seen(when(command.isin("Connect", "Init DB"), struct(schema))),
    )
    return sessions.select(
        *log_records.columns,
        col("login.name").alias("user_name"),
        col("schema.name").alias("schema_name"),
    )
