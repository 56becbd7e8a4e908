"""Reference implementations of the backup jobs, processing one restore request or log at a time."""

from __future__ import annotations

import re
from datetime import timedelta
from itertools import takewhile

from tests.models import common
from tests.models.common import coordinate, log_number, number

SECOND = timedelta(seconds=1)


def _get_successful_backups(tables) -> list:
    backups = [backup for backup in tables["backup_history"] if backup.status == 0]
    return sorted(backups, key=lambda backup: (backup.start_time, backup.uuid))


def _iter_restore_requests(tables):
    """Yield each request's key, backup ID and restore point (raw, as a time and as a position)."""
    for instance in tables["instances"]:
        for request_no, request in enumerate(instance.restore_requests or [], 1):
            if request:
                file_name, _, offset = (request.point or "").rpartition(":")
                time = common.parse_timestamp((request.point or "").replace("T", " "))
                key = instance.instance_id, request_no
                yield key, request.backup_id, request.point, time, coordinate(
                    file_name, number(offset)
                )


def _find_full_backup(backups: list, instance_id: int, uuid: str | None):
    lookup_key = uuid, instance_id, 0
    return next(
        (b for b in backups if (b.uuid, b.instance_id, b.level) == lookup_key), None
    )


def _get_binlog_position(backup) -> tuple | None:
    return coordinate(backup.binlog_file, number(backup.binlog_position))


def _is_log_at_or_after(file_name: str | None, min_log_number: int | None) -> bool:
    return (
        None not in (log_number(file_name), min_log_number)
        and log_number(file_name) >= min_log_number
    )


def _find_backup_by_time(backups: list, full, time) -> tuple:
    if not full or not full.binlog_last_ts:
        return "bad_backup", None, None
    if time <= full.binlog_last_ts + SECOND:
        is_exact_match = time == full.binlog_last_ts + SECOND
        return (
            ("found", full.uuid, None) if is_exact_match else ("too_early", None, None)
        )
    candidates = [
        b
        for b in backups
        if b.instance_id == full.instance_id and b.binlog_last_ts
        if (b.level in (0, 1) and b.binlog_last_ts + SECOND == time)
        or (b.level == 3 and b.binlog_last_ts > time)
    ]
    earliest = min(candidates, key=lambda b: b.binlog_last_ts, default=None)
    if not earliest or not earliest.ref_full_backup:
        return "not_available", None, None
    if earliest.ref_full_backup == full.uuid:
        return "found", earliest.uuid, None
    return "other_full", None, earliest.ref_full_backup


def _find_backup_by_position(backups: list, full, position: tuple | None) -> tuple:
    if not position:
        return "malformed", None
    if not full or not _get_binlog_position(full):
        return "bad_backup", None
    if position < _get_binlog_position(full):
        return "too_early", None
    dependents = [backup for backup in backups if backup.ref_full_backup == full.uuid]
    log_backups = [b for b in dependents if b.backup_tool == "binlogs"]
    candidates = [
        b for b in log_backups if _is_log_at_or_after(b.binlog_last, position[0])
    ]
    candidates += [
        b
        for b in dependents
        if b.level == 1 and _is_log_at_or_after(b.binlog_file, position[0])
    ]
    return ("found", candidates[0].uuid) if candidates else ("not_available", None)


def restore_point_by_time(tables):
    backups = _get_successful_backups(tables)
    for key, backup_id, _, time, _ in _iter_restore_requests(tables):
        if time:
            yield *key, *_find_backup_by_time(
                backups, _find_full_backup(backups, key[0], backup_id), time
            )


def restore_point_by_position(tables):
    backups = _get_successful_backups(tables)
    for key, backup_id, restore_point, time, position in _iter_restore_requests(tables):
        if restore_point is not None and not time:
            yield *key, *_find_backup_by_position(
                backups, _find_full_backup(backups, key[0], backup_id), position
            )


def restore_chain_plan(tables):
    backups = _get_successful_backups(tables)
    by_uuid = common.index(backups, "uuid")
    rank = {b.uuid: n for n, b in enumerate(backups)}
    for key, backup_id, restore_point, time, position in _iter_restore_requests(tables):
        last_incremental = by_uuid.get(backup_id) if restore_point is None else None
        last_incremental = (
            last_incremental
            if last_incremental and last_incremental.level == 1
            else None
        )
        full = _find_full_backup(
            backups,
            key[0],
            last_incremental.ref_full_backup if last_incremental else backup_id,
        )
        target = None
        if restore_point is not None:
            find_backup, parsed_point = (
                (_find_backup_by_time, time)
                if time
                else (_find_backup_by_position, position)
            )
            lookup_result = find_backup(backups, full, parsed_point)
            target = by_uuid.get(lookup_result[1])
        if not full or (restore_point is not None and not target):
            continue

        def is_in_restore_range(backup) -> bool:
            if restore_point is None:
                return (
                    not last_incremental
                    or rank[backup.uuid] <= rank[last_incremental.uuid]
                )
            backup_end = backup.binlog_last_ts if time else _get_binlog_position(backup)
            return backup_end is not None and backup_end <= (time or position)

        dependents = [
            backup for backup in backups if backup.ref_full_backup == full.uuid
        ]
        incrementals = [
            b for b in dependents if b.level == 1 and b.backup_tool == full.backup_tool
        ]
        chain = [full, *takewhile(is_in_restore_range, incrementals)]
        if target and target.level == 3:
            log_backups = [
                b
                for b in dependents
                if b.level == 3 and rank[b.uuid] <= rank[target.uuid]
            ]
            chain += [
                b
                for b in log_backups
                if _is_log_at_or_after(b.binlog_last, log_number(chain[-1].binlog_file))
            ]
        for step_no, step_backup in enumerate(chain, 1):
            yield *key, step_no, step_backup.uuid, step_backup.level


def backup_status_record(tables):
    logs = common.files(tables["tool_lines"], "backup_log")
    active_runtimes = {
        (i.instance_id, i.active_runtime_id) for i in tables["instances"]
    }
    for b in tables["backup_history"]:
        has_active_runtime = (
            b.runtime_id is not None
            and (b.instance_id, b.runtime_id) in active_runtimes
        )
        is_running = b.status is None and has_active_runtime
        lines = [line for _, line in logs.get((b.instance_id, b.logfile), [])]
        if b.level not in (0, 1) or is_running or not lines:
            continue
        status = int("completed OK" not in "\n".join(lines[-5:]))
        is_lock_timeout = (
            status == 1
            and "BACKUP STAGE START: Lock wait timeout exceeded" in lines[-1]
        )
        tail = "" if status else "\n".join(lines[-10:])
        positions = re.findall(
            r"binlog position: filename '(.*)', position '(\d+)'", tail
        )
        completion_dates = [line[:6] for line in lines if ": completed OK" in line] or [
            ""
        ]
        completed_at = common.parse_log_timestamp(f"{completion_dates[-1]} 00:00:00")
        position = positions[-1] if positions else (None, None)
        yield b.uuid, status, b.status != status, is_lock_timeout, *position, completed_at and completed_at.date()
