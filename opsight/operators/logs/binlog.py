"""Parse events, row changes and transactions from decoded binary logs.

An event consists of a `# at <offset>` line, a header line and body lines. Each operator first
projects the few, mostly numeric, values it needs to minimize shuffle size.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    instr,
    lit,
    max_by,
    min_by,
    regexp_extract,
    split_part,
    struct,
    substring,
    substring_index,
    when,
)

from opsight.functions.lists import collect_in_order, join_in_order
from opsight.functions.literals import decode
from opsight.functions.text import extract, extract_number, skip_chars
from opsight.functions.times import LOG_TIME, parse_log_time, seconds_between
from opsight.operators.logs.lines import FILE_KEY, LINE_KEY, group_in_line_order
from opsight.operators.ordered import OrderedGroups, last_seen, lead, next_non_null

# Lines as the log decoder prints them.
TRANSACTION_START_LINES = ("BEGIN", "START TRANSACTION")
COMMIT_LINE = "COMMIT/*!*/;"
ROLLBACK_LINE = "ROLLBACK/*!*/;"
BEFORE_IMAGE_LINE = "### WHERE"
AFTER_IMAGE_LINE = "### SET"

_HEADER_PATTERN = (
    rf"\A#{LOG_TIME} server id [0-9]+  end_log_pos [0-9]+ (?:CRC32 0x\w+ )?\t"
)
_TABLE_PATTERN = r"`([^`]+)`\.`([^`]+)`"
_ROW_CHANGE_PATTERN = rf"\A### (?:INSERT INTO|UPDATE|DELETE FROM) {_TABLE_PATTERN}"
_IMAGE_VALUE_PATTERN = r"\A###   @[0-9]+="
_HEADER_FIELDS = ["end_log_pos", "event_time", "server_id", "kind"]
_LABEL_FIELDS = ["schema_name", "table_name", "xid", "gtid"]


def parse_event_offset() -> Column:
    """Parse the offset from an `# at` line, returning null for other lines."""
    line = col("line")
    return when(line.startswith("# at "), extract_number(line, r"\A# at ([0-9]+)\z"))


def with_header_fields(lines: DataFrame) -> DataFrame:
    """Add event header fields, which are all null on non-header lines.

    The optimizer prunes any fields that are not selected downstream.
    """
    line = col("line")
    label = col("label")
    kind = col("kind")
    matches_header = line.contains("end_log_pos") & line.rlike(_HEADER_PATTERN)
    is_header = col("event_time").isNotNull()
    table_map_pattern = rf"\ATable_map: {_TABLE_PATTERN}"

    def extract_header_field(name: str) -> Column:
        remainder = split_part(line, lit(f" {name} "), lit(2))
        return when(is_header, substring_index(remainder, " ", 1))

    return (
        lines.withColumn(
            "event_time", when(matches_header, parse_log_time(substring(line, 2, 15)))
        )
        .withColumn("label", when(is_header, skip_chars(line, instr(line, "\t"))))
        .withColumn("kind", regexp_extract(label, r"\A[A-Za-z_]*", 0))
        .withColumns(
            {
                "server_id": extract_header_field("server id"),
                "end_log_pos": extract_header_field("end_log_pos").try_cast("bigint"),
                "schema_name": when(
                    kind == "Table_map", extract(label, table_map_pattern, 1)
                ),
                "table_name": when(
                    kind == "Table_map", extract(label, table_map_pattern, 2)
                ),
                "xid": when(kind == "Xid", extract_number(label, r"\AXid = ([0-9]+)")),
                "gtid": when(
                    kind == "GTID", extract(label, r"\AGTID ([0-9]+-[0-9]+-[0-9]+)")
                ),
            }
        )
    )


def parse_event_headers(lines: DataFrame, label_prefix: str) -> DataFrame:
    """Parse the event headers whose label starts with `label_prefix`, keeping duplicates."""
    candidates = lines.filter(col("line").contains(f"\t{label_prefix}"))
    return with_header_fields(candidates).filter(col("label").startswith(label_prefix))


def events(lines: DataFrame) -> DataFrame:
    """Return one typed row per event header, with its offset and any logged statement."""
    line, header = col("line"), col("header")
    fields = when(
        col("event_time").isNotNull(), struct(*_HEADER_FIELDS, *_LABEL_FIELDS)
    )
    comment = when(line.startswith("# ") & col("offset").isNull(), skip_chars(line, 2))
    parsed = (
        with_header_fields(lines)
        .withColumn("offset", parse_event_offset())
        .select(*LINE_KEY, fields.alias("header"), "offset", comment.alias("comment"))
    )
    statement = when(header["kind"] == "Rows_query", col("next_comment"))
    return (
        group_in_line_order(lines)
        .scan(parsed, pos=last_seen("offset"), next_comment=lead("comment"))
        .filter(header.isNotNull())
        .select(*LINE_KEY, "pos", "header.*", statement.alias("statement_text"))
    )


def parse_row_changes(
    lines: DataFrame,
    file_groups: OrderedGroups | None = None,
    table_filter: Column | None = None,
) -> DataFrame:
    """Return one row per row change, with its decoded before/after images and commit status.

    A change is committed if the next begin, commit or rollback line in its file is a commit.
    If `lines` is expensive to count, pass `file_groups` built from its source table.
    `table_filter`, a predicate on `schema_name` and `table_name`, limits which images are decoded.
    """
    file_groups = file_groups or group_in_line_order(lines)
    outcome = col("outcome")
    table_filter = lit(True) if table_filter is None else table_filter
    return (
        file_groups.scan(
            _parse_changes_and_boundaries(lines, file_groups, table_filter),
            outcome=next_non_null("boundary"),
        )
        .filter(col("change").isNotNull())
        .select(
            *LINE_KEY,
            "change.*",
            "before_values",
            "after_values",
            coalesce(outcome["committed"], lit(False)).alias("committed"),
            when(outcome["committed"], col("outcome.header.event_time")).alias(
                "commit_at"
            ),
            when(outcome["committed"], col("outcome.header.end_log_pos")).alias(
                "commit_pos"
            ),
        )
    )


def _parse_changes_and_boundaries(
    lines: DataFrame, file_groups: OrderedGroups, table_filter: Column
) -> DataFrame:
    """Return one row per row change, with its row images, and one per transaction boundary.

    Each line is grouped by its anchor: the nearest line at or before it that is not a continuation
    line of a row change.
    """
    line = col("line")
    change = col("change")
    image = col("image")
    change_fields = struct(
        substring(line, 5, 6).alias("operation"),
        regexp_extract(line, _ROW_CHANGE_PATTERN, 1).alias("schema_name"),
        regexp_extract(line, _ROW_CHANGE_PATTERN, 2).alias("table_name"),
    )
    is_value = line.startswith("###   @") & line.rlike(_IMAGE_VALUE_PATTERN)
    is_boundary = line.isin(*TRANSACTION_START_LINES, COMMIT_LINE, ROLLBACK_LINE)
    header = when(col("event_time").isNotNull(), struct("event_time", "end_log_pos"))
    parsed = with_header_fields(lines).select(
        *LINE_KEY,
        header.alias("header"),
        when(line.contains("`") & line.rlike(_ROW_CHANGE_PATTERN), change_fields).alias(
            "change"
        ),
        when(is_boundary, line == COMMIT_LINE).alias("committed"),
        when(line.isin(BEFORE_IMAGE_LINE, AFTER_IMAGE_LINE), line).alias("image"),
        when(is_value, skip_chars(line, instr(line, "="))).alias("literal"),
        line.startswith("###").alias("in_change"),
    )

    is_anchor = change.isNotNull() | ~col("in_change")
    is_selected = (change.isNotNull() & table_filter) | col("committed").isNotNull()
    annotated = file_groups.scan(
        parsed.select("*", "change.schema_name", "change.table_name"),
        anchor=last_seen(when(is_anchor, col("line_no"))),
        wanted=last_seen(when(is_anchor, is_selected)),
        image=last_seen(when(is_anchor, "").otherwise(image)),
        header=last_seen("header"),
    )

    def collect_image_values(image_marker: str) -> Column:
        in_image = image == image_marker
        values = collect_in_order(
            "value", "line_no", in_image & col("literal").isNotNull()
        )
        return when(bool_or(in_image), values)

    boundary = when(col("committed").isNotNull(), struct("committed", "header"))
    return (
        annotated.filter("wanted")
        .withColumn("value", decode("literal"))
        .groupBy(*FILE_KEY, "anchor")
        .agg(
            F.max(change).alias("change"),
            F.max(boundary).alias("boundary"),
            collect_image_values(BEFORE_IMAGE_LINE).alias("before_values"),
            collect_image_values(AFTER_IMAGE_LINE).alias("after_values"),
        )
        .withColumnRenamed("anchor", "line_no")
    )


def is_transaction_timing_line() -> Column:
    """Return a predicate matching the lines whose text `long_transactions` may read."""
    line = col("line")
    is_event = line.startswith("# at ") | line.contains("end_log_pos")
    return is_event | line.isin(*TRANSACTION_START_LINES, COMMIT_LINE)


def long_transactions(lines: DataFrame, min_secs: int = 1) -> DataFrame:
    """Return committed transactions whose first and last events are at least `min_secs` apart.

    A begin line discards any open transaction, and a commit without an open one is ignored.
    """
    line = col("line")
    line_no = col("line_no")
    is_begin = col("opens")
    parsed = with_header_fields(lines).select(
        *LINE_KEY,
        "event_time",
        parse_event_offset().alias("offset"),
        when(line.isin(*TRANSACTION_START_LINES), True)
        .when(line == COMMIT_LINE, False)
        .alias("opens"),
    )
    annotated = group_in_line_order(lines).scan(
        parsed,
        begin_line=last_seen(when(is_begin, line_no)),
        was_open=last_seen(is_begin, inclusive=False),
        last_offset=last_seen("offset"),
        next_offset=lead("offset"),
    )
    header_line = when(col("event_time").isNotNull(), line_no)
    return (
        annotated.filter(is_begin | col("was_open"))
        .groupBy(*FILE_KEY, "begin_line")
        .agg(
            F.max(when(is_begin, col("last_offset"))).alias("start_pos"),
            F.max(when(~is_begin, coalesce("next_offset", "last_offset"))).alias(
                "end_pos"
            ),
            min_by("event_time", header_line).alias("started_at"),
            max_by("event_time", header_line).alias("ended_at"),
            bool_or(~is_begin).alias("closed"),
        )
        .withColumn("runtime_secs", seconds_between("started_at", "ended_at"))
        .filter(col("closed") & (col("runtime_secs") >= min_secs))
        .drop("closed")
    )


def extract_transaction_texts(
    lines: DataFrame, start_positions: DataFrame
) -> DataFrame:
    """Extract the log text from each start position through the next commit line.

    `start_positions` holds a file key and `pos`. Rows whose offset or commit is missing are dropped.
    """
    commit_line = when(col("line") == COMMIT_LINE, col("line_no"))
    candidate_lines = lines.join(
        start_positions.select(*FILE_KEY).distinct(), FILE_KEY, "left_semi"
    )
    annotated = group_in_line_order(lines).scan(
        candidate_lines, commit_line=next_non_null(commit_line)
    )
    line_ranges = (
        annotated.withColumn("pos", parse_event_offset())
        .join(start_positions, [*FILE_KEY, "pos"], "semi")
        .groupBy(*FILE_KEY, "pos")
        .agg(
            F.min("line_no").alias("first_line"),
            F.min("commit_line").alias("commit_line"),
        )
    )
    return (
        annotated.join(line_ranges, [*FILE_KEY, "commit_line"])
        .filter(col("line_no") >= col("first_line"))
        .groupBy(*FILE_KEY, "pos")
        .agg(join_in_order("line", "line_no").alias("captured_text"))
    )
