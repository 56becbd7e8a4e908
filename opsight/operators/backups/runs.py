"""Preflight checks and post-run bookkeeping for backups."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    bool_or,
    coalesce,
    col,
    concat_ws,
    explode,
    expr,
    forall,
    greatest,
    isnotnull,
    lit,
    md5,
    min_by,
    regexp_extract,
    sequence,
    split,
    struct,
    substring,
    transform,
    try_sum,
    try_to_timestamp,
    when,
)

from opsight.functions.coordinates import file_sort_key, log_number
from opsight.functions.text import SPACE, extract, extract_all, non_empty
from opsight.functions.times import timestamp_literal
from opsight.operators.backups.inventory import (
    FULL,
    INCREMENTAL,
    LOGS,
    PHYSICAL_TOOLS,
    start_sort_key,
    successful_backups,
    with_activity,
)
from opsight.operators.joins import salted_join
from opsight.operators.logs.binlog import with_header_fields
from opsight.operators.logs.lines import FILE_KEY, LINE_KEY, group_in_line_order
from opsight.operators.logs.positions import locate_gtids
from opsight.operators.ordered import position

# Tools whose full backups can be the base of incremental or log backups, and the log backup tools.
INCREMENTAL_BASE_TOOLS = ("mariabackup",)
LOG_BASE_TOOLS = (*PHYSICAL_TOOLS, "mariaunpacked")
LOG_TOOL = "binlogs"
LOG_RESET_TOOL = "reset-binlogs"

MIN_FREE_PERCENT = 20

# Backup tool messages, and the number of trailing log lines to search for them.
_SUCCESS, _SUCCESS_TAIL = "completed OK", 5
_COORDINATE = r"binlog position: filename '([^']*)', position '([0-9]+)'"
_COORDINATE_TAIL = 10
_LOCK_TIMEOUT = "BACKUP STAGE START: Lock wait timeout exceeded"

_FIRST_EVENT_OFFSET = "4"


def preflight(
    instances: DataFrame,
    backups: DataFrame,
    free_disk: DataFrame,
    staleness: DataFrame,
    min_free_percent: int = MIN_FREE_PERCENT,
) -> DataFrame:
    """Return `ok` or the first failed preflight check for each instance and backup level."""
    level = col("level")
    free_percent = col("free_percent")
    tool = col("backup_tool")
    base_backups = (
        successful_backups(backups, FULL)
        .groupBy("instance_id")
        .agg(
            bool_or(tool.isin(*INCREMENTAL_BASE_TOOLS)).alias("incremental_base"),
            bool_or(tool.isin(*LOG_BASE_TOOLS)).alias("log_base"),
        )
    )
    verdict = (
        when(
            (level == INCREMENTAL) & ~col("incremental_base").eqNullSafe(True),
            "no_base",
        )
        .when((level == LOGS) & ~col("log_base").eqNullSafe(True), "no_base")
        .when(free_percent <= 0, "disk_full")
        .when((level == FULL) & (free_percent < min_free_percent), "low_disk")
        .when((level != LOGS) & col("stale"), "stale_replica")
        .otherwise("ok")
    )
    return (
        instances.join(base_backups, "instance_id", "left")
        .join(free_disk, "instance_id", "left")
        .join(staleness, "instance_id", "left")
        .withColumn("level", explode(sequence(lit(FULL), lit(LOGS))))
        .select("instance_id", level, free_percent, verdict.alias("verdict"))
    )


def log_outcomes(lines: DataFrame) -> DataFrame:
    """Parse the status, binlog coordinate and completion date from each backup log."""
    line = col("line")
    from_end = col("from_end")
    succeeded = col("succeeded")
    coordinate = struct(
        regexp_extract(line, _COORDINATE, 1).alias("file"),
        regexp_extract(line, _COORDINATE, 2).alias("pos"),
    )
    parsed = lines.select(
        *LINE_KEY,
        line.contains(_SUCCESS).alias("says_ok"),
        line.contains(_LOCK_TIMEOUT).alias("says_timeout"),
        when(line.rlike(_COORDINATE), coordinate).alias("coordinate"),
        when(line.contains(f": {_SUCCESS}"), substring(line, 1, 6)).alias("stamp"),
    )
    has_coordinate = col("coordinate").isNotNull() & (from_end <= _COORDINATE_TAIL)
    completed_on = try_to_timestamp(extract("stamp", "[0-9]{6}", 0), lit("yyMMdd"))
    return (
        group_in_line_order(lines)
        .scan(parsed, from_end=position(backward=True))
        .groupBy(*FILE_KEY)
        .agg(
            bool_or(col("says_ok") & (from_end <= _SUCCESS_TAIL)).alias("succeeded"),
            bool_or(col("says_timeout") & (from_end == 1)).alias("timed_out"),
            min_by("coordinate", when(has_coordinate, from_end)).alias("coordinate"),
            min_by("stamp", when(col("stamp").isNotNull(), from_end)).alias("stamp"),
        )
        .select(
            *FILE_KEY,
            (~succeeded).cast("int").alias("new_status"),
            (~succeeded & col("timed_out")).alias("lock_timeout"),
            when(succeeded, col("coordinate.file")).alias("binlog_file"),
            when(succeeded, col("coordinate.pos")).alias("binlog_position"),
            completed_on.cast("date").alias("completed_on"),
        )
    )


def evaluate_runs(
    backups: DataFrame, instances: DataFrame, lines: DataFrame
) -> DataFrame:
    """Return the logged outcome of each full or incremental backup that is no longer running."""
    outcomes = log_outcomes(lines).withColumnRenamed("file_name", "logfile")
    return (
        with_activity(backups.filter(col("level").isin(FULL, INCREMENTAL)), instances)
        .filter(~col("running"))
        .select("uuid", "status", "instance_id", "logfile")
        .join(outcomes, ["instance_id", "logfile"])
        .select(
            "uuid",
            "new_status",
            (~col("status").eqNullSafe(col("new_status"))).alias("changed"),
            "lock_timeout",
            "binlog_file",
            "binlog_position",
            "completed_on",
        )
    )


def commit_ids(backups: DataFrame, lines: DataFrame) -> DataFrame:
    """Return the commit ID and log file of the latest GTID in each successful backup."""
    gtids = extract_all(
        "gtid_binlog_pos", rf"(?:\A|,){SPACE}*([0-9]+-[0-9]+-[0-9]+){SPACE}*(?=,|\z)", 1
    )
    parsed_gtids = transform(
        gtids, lambda gtid: split(gtid, "-").try_cast("array<bigint>")
    )
    valid_gtids = F.filter(parsed_gtids, lambda parts: forall(parts, isnotnull))
    targets = (
        successful_backups(backups)
        .withColumn(
            "sequence", array_max(transform(valid_gtids, lambda parts: parts[2]))
        )
        .select("uuid", "instance_id", "sequence")
        .dropna()
    )
    return locate_gtids(targets, lines).select(
        "uuid",
        "instance_id",
        col("sequence").alias("target_sequence"),
        "file_name",
        "xid",
    )


def log_backup_starts(backups: DataFrame, reset: bool = False) -> DataFrame:
    """Return the `base_uuid` and log `start_number` per instance with an eligible full backup.

    Each log backup records the binlog file that was still open, and the next one resumes there.
    The first log backup, or one after a `reset`, starts at the full backup's binlog file.
    """
    base_backups = (
        successful_backups(backups, FULL)
        .filter(col("backup_tool").isin(*LOG_BASE_TOOLS))
        .groupBy("instance_id")
        .agg(F.max(start_sort_key("binlog_file")).alias("base"))
    )
    previous_log_backups = (
        successful_backups(backups)
        .filter(col("backup_tool").isin(LOG_TOOL, LOG_RESET_TOOL))
        .groupBy("instance_id")
        .agg(F.max(struct("end_time", "uuid", "binlog_file")).alias("previous"))
    )
    resume_file = when(lit(not reset), non_empty("previous.binlog_file"))
    return base_backups.join(previous_log_backups, "instance_id", "left").select(
        "instance_id",
        log_number(coalesce(resume_file, "base.binlog_file")).alias("start_number"),
        col("base.uuid").alias("base_uuid"),
        col("previous.end_time").alias("previous_end"),
    )


def pending_logs(logs: DataFrame, starts: DataFrame) -> DataFrame:
    """Return each instance's logs from `start_number` (inclusive) to `open_file` (exclusive)."""
    open_files = logs.groupBy("instance_id").agg(
        F.max(file_sort_key()).alias("open_file")
    )
    bounds = starts.join(open_files, "instance_id")
    file_number = col("log_number")
    return salted_join(
        logs, bounds, ["instance_id"], spread="file_name", how="inner"
    ).filter(
        (file_number >= col("start_number"))
        & (file_number < col("open_file.log_number"))
    )


def log_backup_rows(
    pending: DataFrame, saved_lines: DataFrame, location: str, now: datetime
) -> DataFrame:
    """Build the inventory row for each instance's new log backup.

    `end_time` is always later than the previous log backup's, even with clock skew, because the
    next run resumes from the log backup with the latest `end_time`.
    """
    last_event_times = (
        with_header_fields(saved_lines)
        .groupBy("instance_id")
        .agg(F.max("event_time").alias("binlog_last_ts"))
    )
    end_time = greatest(
        timestamp_literal(now), col("previous_end") + expr("INTERVAL 1 SECOND")
    )
    return (
        pending.groupBy("instance_id", "base_uuid", "open_file", "previous_end")
        .agg(
            F.min(file_sort_key())["file_name"].alias("binlog_first"),
            F.max(file_sort_key())["file_name"].alias("binlog_last"),
            try_sum("size_bytes").alias("backup_size"),
        )
        .join(last_event_times, "instance_id", "left")
        .select(
            md5(concat_ws("/", lit(LOG_TOOL), "instance_id", end_time)).alias("uuid"),
            timestamp_literal(now).alias("start_time"),
            end_time.alias("end_time"),
            lit(location).alias("bulocation"),
            lit(0).alias("status"),
            lit(LOGS).alias("level"),
            lit(LOG_TOOL).alias("backup_tool"),
            col("base_uuid").alias("ref_full_backup"),
            col("open_file.file_name").alias("binlog_file"),
            lit(_FIRST_EVENT_OFFSET).alias("binlog_position"),
            "backup_size",
            "binlog_first",
            "binlog_last",
            "binlog_last_ts",
            "instance_id",
        )
    )
