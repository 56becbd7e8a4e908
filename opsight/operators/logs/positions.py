"""Search an instance's binary logs by transaction id or timestamp.

Each search first aggregates every file to its first id or timestamp, selects a file with an as-of
join, and only then searches within that file.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    min_by,
    struct,
    substring_index,
    when,
)

from opsight.functions.coordinates import file_sort_key, log_number
from opsight.operators.joins import as_of_join_max
from opsight.operators.logs.binlog import parse_event_headers, with_header_fields
from opsight.operators.logs.lines import FILE_KEY, LINE_KEY, group_in_line_order
from opsight.operators.ordered import next_non_null, position, running_max, scan
from opsight.session import materialize


def extract_commit_ids(lines: DataFrame) -> DataFrame:
    """Extract the `xid` and `end_log_pos` from every Xid event header."""
    return (
        parse_event_headers(lines, "Xid = ")
        .select(*LINE_KEY, "xid", "end_log_pos")
        .dropna(subset=["xid"])
    )


def locate_xids(targets: DataFrame, commits: DataFrame) -> DataFrame:
    """Add the `file_name` and `end_log_pos` at which each target's instance logged its `xid`.

    Both are null if the commit is not found in the single file expected to contain it.
    """
    end_positions = commits.groupBy(*FILE_KEY, "xid").agg(
        min_by("end_log_pos", "line_no").alias("end_log_pos"), lit(True).alias("found")
    )
    return (
        _with_containing_file(targets, commits, "xid")
        .join(end_positions, [*FILE_KEY, "xid"], "left")
        .withColumn("file_name", when(col("found"), col("file_name")))
        .drop("found")
    )


def locate_gtids(targets: DataFrame, lines: DataFrame) -> DataFrame:
    """Add the `file_name` and commit `xid` of each target's GTID `sequence`; null if not found."""
    line = col("line")
    id_headers = with_header_fields(
        lines.filter(line.contains("\tGTID ") | line.contains("\tXid = "))
    )
    sequence = substring_index("gtid", "-", -1).try_cast("bigint").alias("sequence")
    gtids = group_in_line_order(lines).scan(
        id_headers.select(*LINE_KEY, sequence, "xid"), xid=next_non_null("xid")
    )
    gtids = materialize(gtids.dropna(subset=["sequence"]))
    commits = gtids.groupBy(*FILE_KEY, "sequence").agg(
        min_by("xid", "line_no").alias("xid")
    )
    return (
        _with_containing_file(targets, gtids, "sequence")
        .join(commits, [*FILE_KEY, "sequence"], "left")
        .withColumn("file_name", when(col("xid").isNotNull(), col("file_name")))
    )


def _with_containing_file(targets: DataFrame, ids: DataFrame, id_col: str) -> DataFrame:
    """Add the instance's last file whose first id is less than or equal to the target id."""
    files = materialize(
        ids.groupBy(*FILE_KEY)
        .agg(min_by(id_col, "line_no").alias(id_col))
        .withColumn("file", file_sort_key())
    )
    matched = as_of_join_max(targets, files, ["instance_id"], id_col, "file")
    return matched.select(*targets.columns, "file.file_name")


def locate_times(targets: DataFrame, lines: DataFrame) -> DataFrame:
    """Add the last file needed to replay up to each target's `requested_at`.

    A replay reads files in order and stops at the first one that starts after `requested_at`, even
    if the clock moved backward in a later file.
    """
    file_starts = materialize(
        parse_event_headers(lines, "Start: binlog")
        .groupBy(*FILE_KEY)
        .agg(min_by("event_time", "line_no").alias("file_start"))
        .withColumn("log_number", log_number("file_name"))
    )
    files = scan(
        file_starts,
        ["instance_id"],
        ["log_number", "file_name"],
        files_passed=position(),
        requested_at=running_max("file_start"),
    ).withColumn("file", struct("files_passed", "file_name", "file_start"))
    matched = as_of_join_max(targets, files, ["instance_id"], "requested_at", "file")
    return matched.select(
        *targets.columns,
        "file.file_name",
        "file.file_start",
        coalesce("file.files_passed", lit(0)).alias("files_passed"),
    )
