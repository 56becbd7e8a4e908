"""Reference implementations of the binlog jobs, parsing each log line by line."""

from __future__ import annotations

import re
from collections import namedtuple
from datetime import UTC, datetime, timedelta
from itertools import groupby, takewhile

from tests.models import common
from tests.models.common import COLUMNS, NOW, coordinate, files, log_order, number

BEGIN_STATEMENTS = ("BEGIN", "START TRANSACTION")
COMMIT = "COMMIT/*!*/;"

Header = namedtuple("Header", "time server end label kind")
Change = namedtuple(
    "Change",
    "instance file line operation schema table before after committed time pos",
)


def header(line: str) -> Header | None:
    match = re.fullmatch(
        r"#(.{15}) server id (\d+)  end_log_pos (\d+) \t(.*)", line, re.S
    )
    if match and common.parse_log_timestamp(match[1]):
        event_type = re.match("[A-Za-z_]*", match[4])[0]
        return Header(
            common.parse_log_timestamp(match[1]),
            match[2],
            number(match[3]),
            match[4],
            event_type,
        )
    return None


def offset(line: str) -> int | None:
    return number(line[5:]) if line.startswith("# at ") else None


def binlog_event_table(tables):
    for file_key, lines in files(tables["binlog_lines"]).items():
        pos = None
        for (line_no, line), (_, next_line) in zip(lines, [*lines[1:], (0, "")]):
            pos = pos if offset(line) is None else offset(line)
            if event := header(line):
                table_match = re.match(r"Table_map: `([^`]+)`\.`([^`]+)`", event.label)
                xid = re.match(r"Xid = (\d+)", event.label)
                gtid = re.match(r"GTID (\d+-\d+-\d+)", event.label)
                has_text = next_line.startswith("# ") and offset(next_line) is None
                query_text = (
                    next_line[2:] if event.kind == "Rows_query" and has_text else None
                )
                metadata = (
                    *file_key,
                    line_no,
                    pos,
                    event.end,
                    event.time,
                    event.server,
                    event.kind,
                )
                ids = xid and number(xid[1]), gtid and gtid[1]
                yield (
                    *metadata,
                    *(table_match.groups() if table_match else (None, None)),
                    *ids,
                    query_text,
                )


def binlog_row_changes(tables):
    for file_key, lines in files(tables["binlog_lines"]).items():
        pending = []
        images = None
        image = None
        last_header = None
        for line_no, line in [*lines, (0, "BEGIN")]:
            dml_match = re.match(
                r"### (INSERT INTO|UPDATE|DELETE FROM) `([^`]+)`\.`([^`]+)`", line
            )
            value_match = re.fullmatch(r"###   @\d+=(.*)", line, re.S)
            if dml_match:
                images, image = {}, None
                pending.append(
                    (
                        (line_no, dml_match[1].split()[0], dml_match[2], dml_match[3]),
                        images,
                    )
                )
            elif not line.startswith("###"):
                images = image = None
            elif images is not None and line in ("### WHERE", "### SET"):
                image = images.setdefault(line[4:], [])
            elif image is not None and value_match:
                image.append(common.decode(value_match[1]))
            last_header = header(line) or last_header
            if line in (*BEGIN_STATEMENTS, COMMIT, "ROLLBACK/*!*/;"):
                commit_info = (
                    (last_header.time, last_header.end)
                    if line == COMMIT and last_header
                    else (None, None)
                )
                for metadata, row_images in pending:
                    before = row_images.get("WHERE")
                    after = row_images.get("SET")
                    yield Change(
                        *file_key,
                        *metadata,
                        before,
                        after,
                        line == COMMIT,
                        *commit_info,
                    )
                pending = []


def long_transaction_scan(tables):
    for file_key, lines in files(tables["binlog_lines"]).items():
        txn_start, event_times, pos = None, [], None
        for (line_no, line), (_, next_line) in zip(lines, [*lines[1:], (0, "")]):
            pos = pos if offset(line) is None else offset(line)
            if line in BEGIN_STATEMENTS:
                txn_start, event_times = (line_no, pos), []
            elif header(line):
                event_times.append(header(line).time)
            elif line == COMMIT:
                if txn_start and event_times and event_times[-1] > event_times[0]:
                    end_pos = pos if offset(next_line) is None else offset(next_line)
                    duration_seconds = int(
                        (event_times[-1] - event_times[0]).total_seconds()
                    )
                    yield (
                        *file_key,
                        *txn_start,
                        end_pos,
                        event_times[0],
                        event_times[-1],
                        duration_seconds,
                    )
                txn_start = None


def _is_table_tracked(instance, schema: str, table: str) -> bool:
    tracked_tables = (instance and instance.tracked_tables) or []
    return f"{schema}.{table}".lower() in [
        name.lower() for name in tracked_tables if name
    ]


def delete_tracker(tables):
    inactive_logs = {
        (row.instance_id, row.path)
        for row in tables["file_listings"]
        if row.listed_on == NOW.date() and common.log_number(row.path) is not None
        if row.modified_at and row.modified_at <= NOW - timedelta(minutes=10)
    }
    for (instance_id, file_name), lines in files(tables["binlog_lines"]).items():
        instance = common.instances(tables).get(instance_id)
        pending_deletes = 0
        where_clause = None
        time = None
        for line_no, line in (
            lines if (instance_id, f"logs/{file_name}") in inactive_logs else []
        ):
            event = header(line)
            if timestamp_match := re.fullmatch(r"SET TIMESTAMP=(\d+)/\*!\*/;", line):
                time = datetime.fromtimestamp(int(timestamp_match[1]), UTC)
            elif line.lower().startswith("# delete from ") and "where " in line.lower():
                pending_deletes = pending_deletes + 1
                where_clause = re.split("(?i)where ", line, maxsplit=1)[1]
            elif event and event.kind == "Table_map" and pending_deletes:
                pending_deletes -= 1
                table_match = re.match(r"Table_map: `([^`]+)`\.`([^`]+)`", event.label)
                is_tracked = table_match and _is_table_tracked(
                    instance, *table_match.groups()
                )
                if is_tracked and event.server == instance.server_id:
                    yield instance_id, file_name, line_no, time, *table_match.groups(), where_clause


def table_write_activity(tables):
    timestamped_changes = [c for c in binlog_row_changes(tables) if c.time]
    hourly_changes = [
        c._replace(time=c.time.replace(minute=0, second=0)) for c in timestamped_changes
    ]
    for key, changes in common.group(
        hourly_changes, "instance", "schema", "table", "time"
    ).items():
        counts = [
            sum(c.operation == op for c in changes)
            for op in ("INSERT", "UPDATE", "DELETE")
        ]
        is_tracked = _is_table_tracked(common.instances(tables).get(key[0]), *key[1:3])
        yield *key, *counts, len({(c.file, c.pos) for c in changes}), counts[
            2
        ] > 0 and not is_tracked


def _iter_replay_inputs(tables):
    """Yield (instance ID, snapshot position, rows, ordered later changes) per valid snapshot."""
    rows = common.get_bookings_by_instance(tables)
    changes = common.group(binlog_row_changes(tables), "instance")
    for instance in tables["instances"]:
        log = instance.snapshot_log
        if snapshot_pos := log and coordinate(log.file, log.pos):
            changes_to_replay = [
                c
                for c in changes[instance.instance_id]
                if (c.schema, c.table) == ("shop", "bookings")
                if (coordinate(c.file, c.pos) or snapshot_pos) > snapshot_pos
            ]
            changes_to_replay.sort(key=lambda c: (log_order(c.file), c.line))
            yield instance.instance_id, snapshot_pos, rows[
                instance.instance_id
            ], changes_to_replay


def _apply_change(rows: dict, change: Change, **metadata) -> None:
    images = []
    for raw_values in (change.before, change.after):
        row = dict(zip(COLUMNS, map(common.typed, COLUMNS, raw_values or [])))
        is_complete = raw_values is None or (
            len(raw_values) == 7 and raw_values[0] is not None
        )
        if not is_complete or common.INVALID in row.values():
            return
        images.append(row)
    if images[0]:
        rows.pop(images[0]["booking_id"], None)
    if images[1]:
        rows[images[1]["booking_id"]] = images[1] | metadata


def _table(instance_id: int, rows: dict, **defaults):
    columns = [*COLUMNS, *defaults]
    return [
        (instance_id, *((defaults | row)[column] for column in columns))
        for row in rows.values()
    ]


def point_in_time_restore(tables):
    for instance_id, _, rows, changes in _iter_replay_inputs(tables):
        for change in takewhile(lambda c: c.time < NOW.replace(hour=6), changes):
            _apply_change(rows, change)
        yield from _table(instance_id, rows)


def restore_to_position(tables):
    samples = common.get_latest_samples(tables, "replica")
    for instance_id, snapshot_pos, rows, changes in _iter_replay_inputs(tables):
        replica_ids = [
            i.instance_id for i in tables["instances"] if i.source_id == instance_id
        ]
        logs = [
            samples[i].sql_log
            for i in replica_ids
            if i in samples and samples[i].sql_log
        ]
        target_pos = min(
            filter(None, (coordinate(log.file, log.pos) for log in logs)), default=None
        )
        if target_pos and target_pos >= snapshot_pos:
            for change in changes:
                if coordinate(change.file, change.pos) <= target_pos:
                    _apply_change(rows, change)
            yield from _table(instance_id, rows)


def layered_delta_restore(tables):
    for instance_id, _, rows, changes in _iter_replay_inputs(tables):
        high_watermark = None
        for change in changes:
            high_watermark = max(high_watermark or change.time, change.time)
            hour_start = high_watermark.replace(minute=0, second=0)
            if high_watermark >= NOW.replace(hour=0):
                _apply_change(rows, change, layer="hourly", start=hour_start)
            else:
                _apply_change(
                    rows, change, layer="daily", start=hour_start.replace(hour=0)
                )
        yield from _table(instance_id, rows, layer="full", start=None)


def stream_binlog_apply(tables):
    for instance_id, _, rows, changes in _iter_replay_inputs(tables):
        for change in changes:
            _apply_change(rows, change, changed_at=change.time)
        yield from _table(instance_id, rows, changed_at=None)


def _get_event_headers(tables) -> dict[int, dict[str, list[Header]]]:
    """Return event headers by instance ID and file name, with files in binlog order."""
    logs = {}
    for (instance_id, name), lines in files(tables["binlog_lines"]).items():
        logs.setdefault(instance_id, {})[name] = [
            h for _, line in lines if (h := header(line))
        ]
    return {
        i: {name: log[name] for name in sorted(log, key=log_order)}
        for i, log in logs.items()
    }


def _extract_id(event: Header, pattern: str) -> int | None:
    match = re.match(pattern, event.label)
    return match and number(match[1])


def _search(
    headers_by_file: dict, pattern: str, target_id: int
) -> tuple[str | None, list[Header]]:
    """Return the file expected to contain `target_id` and its headers from that ID onward."""
    result = None, []
    for file_name, events in headers_by_file.items():
        ids = [_extract_id(event, pattern) for event in events]
        first_id = next((event_id for event_id in ids if event_id is not None), None)
        if first_id is not None and first_id <= target_id:
            result = file_name, (
                events[ids.index(target_id) :] if target_id in ids else []
            )
    return result


def replica_repoint(tables):
    logs = _get_event_headers(tables)
    pattern = r"Xid = (\d+)"
    samples = common.get_latest_samples(tables, "replica")
    for replica in tables["instances"]:
        if replica.source_id is None or replica.instance_id not in samples:
            continue
        last_applied = samples[replica.instance_id].sql_log
        events = logs.get(replica.source_id, {}).get(
            last_applied and last_applied.file, []
        )
        ids = [
            _extract_id(event, pattern)
            for event in events
            if event.end == last_applied.pos
        ]
        xid = next((event_id for event_id in ids if event_id is not None), None)
        for candidate in tables["instances"]:
            key = replica.instance_id, candidate.instance_id
            is_excluded = candidate.instance_id in (
                replica.instance_id,
                replica.source_id,
            )
            if (
                candidate.cluster_id != replica.cluster_id
                or candidate.instance_id not in logs
                or is_excluded
            ):
                continue
            if xid is None:
                yield *key, None, None, None, "no_xid"
                continue
            file_name, headers = _search(logs[candidate.instance_id], pattern, xid)
            yield *key, xid, *(
                (file_name, headers[0].end, "found")
                if headers
                else (None, None, "not_found")
            )


def backup_gtid_to_xid(tables):
    logs = _get_event_headers(tables)
    for backup in tables["backup_history"]:
        gtids = [
            gtid.strip().split("-")
            for gtid in (backup.gtid_binlog_pos or "").split(",")
        ]
        sequence_numbers = [
            int(parts[2])
            for parts in gtids
            if len(parts) == 3 and None not in map(number, parts)
        ]
        if backup.status == 0 and sequence_numbers:
            headers_by_file = logs.get(backup.instance_id, {})
            file_name, headers = _search(
                headers_by_file, r"GTID \d+-\d+-(\d+)", max(sequence_numbers)
            )
            xids = [
                xid
                for event in headers
                if (xid := _extract_id(event, r"Xid = (\d+)")) is not None
            ]
            file_and_xid = (file_name, xids[0]) if xids else (None, None)
            yield backup.uuid, backup.instance_id, max(sequence_numbers), *file_and_xid


def binlog_file_at_time(tables):
    logs = _get_event_headers(tables)
    for instance in tables["instances"]:
        file_starts = []
        for file_name, events in logs.get(instance.instance_id, {}).items():
            file_starts += [
                (file_name, e.time)
                for e in events
                if e.label.startswith("Start: binlog")
            ][:1]
        for request_no, request in enumerate(instance.restore_requests or [], 1):
            if time := request and common.parse_timestamp(
                (request.point or "").replace("T", " ")
            ):
                candidates = list(
                    takewhile(lambda start: start[1] <= time, file_starts)
                )
                latest = candidates[-1] if candidates else (None, None)
                yield instance.instance_id, request_no, time, *latest, len(candidates)


def slow_apply_capture(tables):
    logs = files(tables["binlog_lines"])
    instances = common.instances(tables)
    for key, samples in common.series(tables, "apply").items():
        valid_samples = [s for s in samples if s.sql_running and s.sql_log]
        valid_samples = [
            s for s in valid_samples if None not in (s.sql_log.file, s.sql_log.pos)
        ]
        position_groups = [
            list(group) for _, group in groupby(valid_samples, lambda s: s.sql_log)
        ]
        for group, next_group in zip(position_groups, position_groups[1:]):
            start_time, log = group[0].sampled_at, group[0].sql_log
            duration_ms = (next_group[0].sampled_at - start_time) // timedelta(
                milliseconds=1
            )
            source_id = key[0] in instances and instances[key[0]].source_id
            lines = [line for _, line in logs.get((source_id, log.file), [])]
            offsets = [*map(offset, lines), log.pos]
            lines = lines[offsets.index(log.pos) :]
            txn_text = (
                "\n".join(lines[: lines.index(COMMIT) + 1]) if COMMIT in lines else None
            )
            if len(group) >= 2 and duration_ms >= 25:
                avg_interval_ms = common.divide_truncated(duration_ms, len(group), 1)
                yield *key, start_time, log.file, log.pos, len(
                    group
                ), duration_ms, avg_interval_ms, txn_text


def restore_copy_reach(tables):
    logs = _get_event_headers(tables)
    one_second = timedelta(seconds=1)
    for instance in tables["instances"]:
        headers_by_file, log = logs.get(instance.instance_id, {}), instance.snapshot_log
        events = [
            (name, h)
            for name in headers_by_file
            for h in headers_by_file[name]
            if coordinate(name, h.end)
        ]
        earliest = None
        latest = max((h.time + one_second for _, h in events), default=None)
        if snapshot_pos := log and coordinate(log.file, log.pos):
            times_in_snapshot = [
                h.time + one_second
                for name, h in events
                if coordinate(name, h.end) <= snapshot_pos
            ]
            times_in_file = [
                h.time + one_second for name, h in events if name == log.file
            ]
            earliest = max(times_in_snapshot or times_in_file[:1], default=None)
        for request_no, request in enumerate(instance.restore_requests or [], 1):
            if time := request and common.parse_timestamp(
                (request.point or "").replace("T", " ")
            ):
                outcome = "unknown_copy"
                if earliest:
                    availability = "not_available" if time > latest else "reachable"
                    outcome = "too_early" if time < earliest else availability
                yield instance.instance_id, request_no, time, earliest, latest, outcome


def _parse_row_image(
    raw_values: list | None, reference_columns: list[str], key_size: int
):
    """Parse a row image into a tuple; return None if absent, INVALID if it violates the schema."""
    if raw_values is None:
        return None
    row = tuple(map(common.typed, reference_columns, raw_values))
    is_valid = (
        len(raw_values) == len(reference_columns)
        and common.INVALID not in row
        and None not in row[:key_size]
    )
    return row if is_valid else common.INVALID


def replay_conflict_check(tables):
    snapshot_specs = {
        ("shop", "bookings"): ("bookings", COLUMNS, 1),
        ("crm", "tags"): ("customer_tags", ["customer_id", "note", "weight"], 2),
    }
    instances = common.instances(tables)
    catalog = common.catalog(tables)
    rows = {}
    for table_key, (snapshot_table, _, key_size) in snapshot_specs.items():
        for instance_id, *values in (
            vars(row).values() for row in tables[snapshot_table]
        ):
            rows[instance_id, table_key, *values[:key_size]] = tuple(values)
    for c in sorted(
        binlog_row_changes(tables), key=lambda c: (log_order(c.file), c.line)
    ):
        table_key = (c.schema, c.table)
        log = getattr(instances.get(c.instance), "snapshot_log", None)
        snapshot_pos = log and coordinate(log.file, log.pos)
        is_after_snapshot = (
            snapshot_pos and (coordinate(c.file, c.pos) or snapshot_pos) > snapshot_pos
        )
        if (
            not is_after_snapshot
            or table_key not in snapshot_specs
            or (c.instance, *table_key) not in catalog
        ):
            continue
        _, columns, pk_size = snapshot_specs[table_key]
        before = _parse_row_image(c.before, columns, pk_size)
        after = _parse_row_image(c.after, columns, pk_size)
        primary_key, outcome = None, "bad_image"
        if common.INVALID not in (before, after) and (before or after):
            primary_key = ":".join(map(str, (before or after)[:pk_size]))
            existing_row = before and rows.pop(
                (c.instance, table_key, *before[:pk_size]), None
            )
            outcome = (
                "clean"
                if existing_row == before
                else "drifted" if existing_row else "missing_row"
            )
            if after:
                if (
                    c.instance,
                    table_key,
                    *after[:pk_size],
                ) in rows and outcome != "missing_row":
                    outcome = "duplicate_key"
                rows[c.instance, table_key, *after[:pk_size]] = after
        yield c.instance, c.file, c.line, ".".join(table_key), primary_key, outcome
