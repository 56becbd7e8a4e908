"""Extract deletes on tracked tables and summarize write activity to detect untracked deletes."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_distinct,
    col,
    concat,
    count_distinct,
    count_if,
    date_trunc,
    explode,
    least,
    lit,
    lower,
    regexp_extract,
    struct,
    transform,
    when,
)

from opsight.functions.text import extract_number
from opsight.functions.times import from_unix_seconds, timestamp_literal
from opsight.operators.joins import salted_join
from opsight.operators.logs.binlog import parse_row_changes, with_header_fields
from opsight.operators.logs.lines import (
    FILE_KEY,
    LINE_KEY,
    group_in_line_order,
    get_listed_logs,
)
from opsight.operators.ordered import last_seen, running_min, running_sum

MIN_FILE_AGE_MINUTES = 10

_DELETE_COMMENT_PATTERN = r"(?i)\A# DELETE FROM "
_WHERE_CLAUSE_PATTERN = r"(?is)where (.*)"
_SET_TIMESTAMP_PATTERN = r"\ASET TIMESTAMP=([0-9]+)/\*!\*/;\z"
_TRACKING_KEY = ["instance_id", "tracked_name"]


def find_closed_logs(
    listings: DataFrame, now: datetime, min_age_minutes: int = MIN_FILE_AGE_MINUTES
) -> DataFrame:
    """Return today's log files that are considered closed after `min_age_minutes` without writes."""
    is_closed = col("modified_at") <= timestamp_literal(
        now - timedelta(minutes=min_age_minutes)
    )
    return (
        get_listed_logs(listings, now.date())
        .filter(is_closed)
        .select(*FILE_KEY, "modified_at")
    )


def is_delete_tracking_line() -> Column:
    """Return a predicate matching the small subset of lines needed for delete tracking."""
    line = col("line")
    return (
        line.startswith("SET TIMESTAMP=")
        | line.contains("\tTable_map")
        | _is_delete_comment()
    )


def filter_delete_tracking_lines(lines: DataFrame) -> DataFrame:
    """Return the lines that match `is_delete_tracking_line`."""
    return lines.filter(is_delete_tracking_line())


def extract_tracked_deletes(lines: DataFrame, instances: DataFrame) -> DataFrame:
    """Return one row per DELETE on a tracked table that originated on the instance itself.

    A logged statement does not name its schema reliably, so each DELETE comment is paired with the
    next table map. Comments increment a counter and table maps decrement it, clamped at zero. A
    table map is therefore paired unless it takes the unclamped running sum to a new minimum.
    """
    file_groups = group_in_line_order(lines)
    line = col("line")
    step = col("step")
    is_conditional_delete = _is_delete_comment() & line.rlike(_WHERE_CLAUSE_PATTERN)
    parsed = with_header_fields(filter_delete_tracking_lines(lines)).select(
        *LINE_KEY,
        "server_id",
        "schema_name",
        "table_name",
        when(is_conditional_delete, 1)
        .when(col("kind") == "Table_map", -1)
        .alias("step"),
        when(
            is_conditional_delete, regexp_extract(line, _WHERE_CLAUSE_PATTERN, 1)
        ).alias("where_condition"),
        from_unix_seconds(extract_number(line, _SET_TIMESTAMP_PATTERN)).alias(
            "event_date"
        ),
    )
    table_maps = file_groups.scan(
        parsed,
        balance=running_sum(step),
        where_condition=last_seen("where_condition"),
        event_date=last_seen("event_date"),
    ).filter(step == -1)
    paired_deletes = (
        file_groups.scan(table_maps, lowest=running_min("balance", inclusive=False))
        .filter(col("balance") >= least("lowest", lit(0)))
        .withColumn("tracked_name", _build_tracked_name())
    )
    join_key = [*_TRACKING_KEY, "server_id"]
    local_deletes = salted_join(
        paired_deletes,
        _get_tracked_tables(instances),
        join_key,
        spread="line_no",
        how="inner",
    )
    return local_deletes.select(
        *LINE_KEY, "event_date", "schema_name", "table_name", "where_condition"
    )


def find_unconditional_deletes(lines: DataFrame) -> DataFrame:
    """Return DELETE comments without a WHERE clause, which a reporting copy cannot safely replay."""
    return lines.filter(
        _is_delete_comment() & ~col("line").rlike(_WHERE_CLAUSE_PATTERN)
    ).distinct()


def summarize_write_activity(lines: DataFrame, instances: DataFrame) -> DataFrame:
    """Count committed row changes and transactions per table and hour, flagging untracked deletes."""
    changes = parse_row_changes(
        lines.filter(~col("line").startswith("###   @")), group_in_line_order(lines)
    )
    operation_by_column = {
        "inserts": "INSERT",
        "updates": "UPDATE",
        "deletes": "DELETE",
    }
    hourly_counts = (
        changes.filter(col("commit_at").isNotNull())
        .withColumn("hour_start", date_trunc("hour", "commit_at"))
        .groupBy("instance_id", "schema_name", "table_name", "hour_start")
        .agg(
            *(
                count_if(col("operation") == op).alias(name)
                for name, op in operation_by_column.items()
            ),
            count_distinct(struct("file_name", "commit_pos")).alias("transactions"),
        )
    )
    keyed_counts = hourly_counts.withColumn("tracked_name", _build_tracked_name())
    has_untracked_deletes = (col("deletes") > 0) & col("server_id").isNull()
    return keyed_counts.join(
        _get_tracked_tables(instances), _TRACKING_KEY, "left"
    ).select(*hourly_counts.columns, has_untracked_deletes.alias("untracked_deletes"))


def _is_delete_comment() -> Column:
    return col("line").startswith("# ") & col("line").rlike(_DELETE_COMMENT_PATTERN)


def _build_tracked_name() -> Column:
    return lower(concat("schema_name", lit("."), "table_name"))


def _get_tracked_tables(instances: DataFrame) -> DataFrame:
    tracked_names = array_distinct(transform("tracked_tables", lower))
    return instances.select(
        "instance_id", "server_id", explode(tracked_names).alias("tracked_name")
    )
