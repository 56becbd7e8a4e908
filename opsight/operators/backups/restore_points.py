"""Validate restore requests against the inventory and plan the backup chain for each.

A request specifies a backup and an optional restore point: a timestamp or `file:offset`.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    lit,
    posexplode,
    struct,
    translate,
    when,
)

from opsight.functions.coordinates import coordinate, log_number
from opsight.functions.text import (
    extract,
    extract_number,
    non_empty,
    parse_unsigned_long,
)
from opsight.functions.times import parse_time
from opsight.operators.backups.inventory import (
    FULL,
    INCREMENTAL,
    LOGS,
    latest_valid,
    restore_attributes,
    start_sort_key,
    successful_backups,
)
from opsight.operators.backups.runs import LOG_TOOL
from opsight.operators.joins import salted_join, as_of_join_min, union_by_name
from opsight.operators.ordered import OrderedGroups, last_seen, position, running_max
from opsight.session import materialize

REQUEST = ["instance_id", "request_no"]
FOUND = "found"

_POSITION_POINT = r"(?s)\A(.*):([0-9]+)\z"
_BACKUP_JOIN_KEYS = ["instance_id", "backup_id"]


def restore_requests(instances: DataFrame) -> DataFrame:
    """Return one row per request, parsing `point` into `requested_at` or `requested_position`."""
    return (
        instances.select(
            "instance_id", posexplode("restore_requests").alias("offset", "request")
        )
        .filter(col("request").isNotNull())
        .select("instance_id", (col("offset") + 1).alias("request_no"), "request.*")
        .transform(_with_restore_point)
    )


def with_requested_backup(requests: DataFrame, backups: DataFrame) -> DataFrame:
    """Join each request to its backup's level, tool and `restore_attributes`.

    These columns are null, and `known` is false, if the request's instance has no such backup.
    """
    backup_metadata = backups.withColumnRenamed("uuid", "backup_id").select(
        *_BACKUP_JOIN_KEYS, "level", "backup_tool", *restore_attributes()
    )
    backup_exists = col("level").isNotNull().alias("known")
    return requests.join(backup_metadata, _BACKUP_JOIN_KEYS, "left").select(
        *REQUEST,
        "backup_id",
        backup_exists,
        *backup_metadata.drop(*_BACKUP_JOIN_KEYS).columns,
    )


def drill_requests(backups: DataFrame) -> DataFrame:
    """Build a validated request per instance for the chain of its latest restorable full backup."""
    null_string = lit(None).cast("string")
    return (
        latest_valid(backups)
        .filter("restore_default")
        .select(
            "instance_id", lit(1).alias("request_no"), col("uuid").alias("backup_id")
        )
        .withColumns(
            {
                "point": null_string,
                "piece_uuid": null_string,
                "better_full": null_string,
            }
        )
        .transform(_with_restore_point)
        .withColumn("outcome", lit(FOUND))
    )


def _with_restore_point(requests: DataFrame) -> DataFrame:
    point = col("point")
    file_name = extract(point, _POSITION_POINT)
    offset = extract_number(point, _POSITION_POINT, 2)
    return requests.withColumns(
        {
            "requested_at": parse_time(translate(point, "T", " ")),
            "requested_position": coordinate(file_name, offset),
        }
    )


def _reached_position() -> Column:
    return coordinate("binlog_file", parse_unsigned_long("binlog_position"))


def _backup_restore_time() -> Column:
    """Return a backup's own restore point, adding one second as restore points are exclusive."""
    return col("binlog_last_ts") + expr("INTERVAL 1 SECOND")


def _successful_full_backups(backups: DataFrame, *columns: Column) -> DataFrame:
    backup_id = col("uuid").alias("backup_id")
    return successful_backups(backups, FULL).select("instance_id", backup_id, *columns)


def check_times(requests: DataFrame, backups: DataFrame) -> DataFrame:
    """Validate requests whose restore point is a timestamp.

    Adds `outcome` and, where applicable, the target backup (`piece_uuid`) or an alternative full
    backup (`better_full`).
    """
    requested_at = col("requested_at")
    full_restore_time = col("full_moment")
    outcome = col("outcome")
    full_uuid = non_empty("ref_full_backup").alias("full")
    backup_struct = struct("binlog_last_ts", "start_time", "uuid", full_uuid)
    backups_by_restore_time = (
        successful_backups(backups, FULL, INCREMENTAL)
        .groupBy("instance_id", _backup_restore_time().alias("requested_at"))
        .agg(F.min(backup_struct).alias("exact"))
    )
    log_backups = successful_backups(backups, LOGS).select(
        "instance_id",
        col("binlog_last_ts").alias("requested_at"),
        backup_struct.alias("covering"),
    )
    matched_backup = coalesce("exact", "covering")
    outcome_expr = (
        when(full_restore_time.isNull(), "bad_backup")
        .when(requested_at < full_restore_time, "too_early")
        .when(
            (requested_at == full_restore_time)
            | (matched_backup["full"] == col("backup_id")),
            FOUND,
        )
        .when(matched_backup["full"].isNull(), "not_available")
        .otherwise("other_full")
    )
    target_uuid = when(requested_at == full_restore_time, col("backup_id")).otherwise(
        matched_backup["uuid"]
    )
    timestamp_requests = requests.filter(requested_at.isNotNull())
    return (
        as_of_join_min(
            timestamp_requests,
            log_backups,
            ["instance_id"],
            "requested_at",
            "covering",
            strict=True,
        )
        .join(backups_by_restore_time, ["instance_id", "requested_at"], "left")
        .join(
            _successful_full_backups(
                backups, _backup_restore_time().alias("full_moment")
            ),
            _BACKUP_JOIN_KEYS,
            "left",
        )
        .withColumn("outcome", outcome_expr)
        .select(
            *requests.columns,
            outcome,
            when(outcome == FOUND, target_uuid).alias("piece_uuid"),
            when(outcome == "other_full", matched_backup["full"]).alias("better_full"),
        )
    )


def check_positions(requests: DataFrame, backups: DataFrame) -> DataFrame:
    """Validate requests with a non-timestamp restore point, adding `outcome` and the target backup.

    Log backups are preferred, as only they can stop exactly at the requested position.
    """
    requested_position = col("requested_position")
    is_log_backup = col("backup_tool") == LOG_TOOL

    def select_candidates(
        condition: Column, last_file_column: str, priority: int
    ) -> DataFrame:
        return successful_backups(backups.filter(condition)).select(
            col("ref_full_backup").alias("backup_id"),
            log_number(last_file_column).alias("log_number"),
            struct(lit(priority).alias("preference"), "start_time", "uuid").alias(
                "piece"
            ),
        )

    candidates = union_by_name(
        select_candidates(is_log_backup, "binlog_last", 1),
        select_candidates(col("level") == INCREMENTAL, "binlog_file", 2),
    )
    outcome = (
        when(requested_position.isNull(), "malformed")
        .when(col("full_position").isNull(), "bad_backup")
        .when(requested_position < col("full_position"), "too_early")
        .when(col("piece").isNotNull(), FOUND)
        .otherwise("not_available")
    )
    position_requests = requests.filter(
        col("point").isNotNull() & col("requested_at").isNull()
    )
    position_requests = position_requests.withColumn(
        "log_number", requested_position["log_number"]
    )
    return (
        as_of_join_min(
            position_requests,
            candidates,
            ["backup_id"],
            "log_number",
            "piece",
            strict=False,
        )
        .join(
            _successful_full_backups(
                backups, _reached_position().alias("full_position")
            ),
            _BACKUP_JOIN_KEYS,
            "left",
        )
        .select(
            *requests.columns,
            outcome.alias("outcome"),
            when(outcome == FOUND, col("piece.uuid")).alias("piece_uuid"),
        )
    )


def check_plain(requests: DataFrame, backups: DataFrame) -> DataFrame:
    """Validate requests without a restore point, adding `outcome`.

    A requested incremental backup becomes `piece_uuid`, and its full backup becomes `backup_id`.
    """
    incrementals = successful_backups(backups, INCREMENTAL).select(
        col("uuid").alias("backup_id"),
        col("uuid").alias("piece_uuid"),
        "ref_full_backup",
    )
    return (
        requests.filter(col("point").isNull())
        .join(incrementals, "backup_id", "left")
        .withColumn("backup_id", coalesce(non_empty("ref_full_backup"), "backup_id"))
        .join(
            _successful_full_backups(backups, lit(FOUND).alias("outcome")),
            _BACKUP_JOIN_KEYS,
            "left",
        )
        .fillna({"outcome": "bad_backup"})
        .select(*requests.columns, "outcome", "piece_uuid")
    )


def validate_requests(requests: DataFrame, backups: DataFrame) -> DataFrame:
    """Return every request with its validation `outcome`."""
    checks = check_times, check_positions, check_plain
    return union_by_name(*(check(requests, backups) for check in checks))


def plan_chains(validated_requests: DataFrame, backups: DataFrame) -> DataFrame:
    """Plan the restore steps for each request with outcome `FOUND`.

    The full backup comes first, then incrementals up to the restore point, then log backups.
    """
    is_log_backup = col("level") == LOGS
    candidates = materialize(
        _candidate_backups(validated_requests.filter(col("outcome") == FOUND), backups)
    )
    chains = OrderedGroups.of(candidates, REQUEST, ["level", "start_time", "uuid"])
    eligible_backups = chains.scan(candidates, passed=running_max("beyond")).filter(
        is_log_backup | ~col("passed")
    )
    # Log backups that end before the last restored full or incremental backup are redundant.
    resume_at = last_seen(when(~is_log_backup, struct("last_number")))
    required_backups = chains.scan(eligible_backups, resume_at=resume_at).filter(
        ~is_log_backup | (col("last_number") >= col("resume_at.last_number"))
    )
    numbered = chains.scan(required_backups, step_no=position())
    return numbered.select(*REQUEST, col("step_no").cast("int"), "uuid", "level")


def _candidate_backups(valid_requests: DataFrame, backups: DataFrame) -> DataFrame:
    """Return each request's full backup and the dependent backups its target may require."""
    level = col("level")
    has_point = col("point").isNotNull()
    targets = backups.select(
        col("uuid").alias("piece_uuid"),
        start_sort_key().alias("target"),
        level.alias("target_level"),
    )
    full_backup_tools = _successful_full_backups(
        backups, col("backup_tool").alias("full_tool")
    )
    requests = valid_requests.join(full_backup_tools, _BACKUP_JOIN_KEYS).join(
        targets, "piece_uuid", "left"
    )
    full_uuid = when(level == FULL, col("uuid")).otherwise(col("ref_full_backup"))
    chain_backups = (
        successful_backups(backups)
        .withColumn("backup_id", full_uuid)
        .drop("instance_id")
    )

    after_target = (start_sort_key() > col("target")).eqNullSafe(True)
    same_tool = col("backup_tool") == col("full_tool")
    is_candidate = (
        when(level == LOGS, (col("target_level") == LOGS) & ~after_target)
        .when(level == INCREMENTAL, same_tool & (has_point | ~after_target))
        .otherwise(level == FULL)
    )
    at_or_before_point = (col("binlog_last_ts") <= col("requested_at")) | (
        _reached_position() <= col("requested_position")
    )
    last_file = when(level == LOGS, col("binlog_last")).otherwise(col("binlog_file"))
    return (
        salted_join(chain_backups, requests, ["backup_id"], spread="uuid", how="inner")
        .filter(is_candidate)
        .select(
            *REQUEST,
            level,
            "start_time",
            "uuid",
            log_number(last_file).alias("last_number"),
            (
                (level == INCREMENTAL)
                & has_point
                & ~at_or_before_point.eqNullSafe(True)
            ).alias("beyond"),
        )
    )
