"""Reference models for range partitioning, using linear search over partitions and intervals."""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from datetime import UTC, datetime, timedelta
from itertools import count
from zoneinfo import ZoneInfo

from dateutil.relativedelta import relativedelta

from tests.models import common
from tests.models.common import NOW, deduplicate_by_name

EPOCH = datetime(1970, 1, 1, tzinfo=UTC)
STEPS = {
    "h": relativedelta(hours=1),
    "d": relativedelta(days=1),
    "w": relativedelta(days=7),
    "m": relativedelta(months=1),
    "q": relativedelta(months=3),
    "y": relativedelta(years=1),
}
UNIT_STARTS = {
    "h": "07-10 12",
    "d": "07-10 00",
    "w": "07-08 00",
    "m": "07-01 00",
    "q": "07-01 00",
    "y": "01-01 00",
}


def resolve_timespec(spec: str | None) -> datetime | None:
    try:
        if spec is None or spec == "now":
            return spec and NOW
        if re.fullmatch(r"\d+", spec):
            return EPOCH + timedelta(seconds=int(spec))
        if offset_match := re.fullmatch(r"([-+]?\d+)([hdwmqy])([. ]startof)?", spec):
            base_time = (
                common.parse_timestamp(f"2024-{UNIT_STARTS[offset_match[2]]}:00:00")
                if offset_match[3]
                else NOW
            )
            return base_time + STEPS[offset_match[2]] * int(offset_match[1])
        if spec[19:20] == " " and (local_time := common.parse_timestamp(spec[:19])):
            return local_time.replace(tzinfo=ZoneInfo(spec[20:])).astimezone(UTC)
        return common.parse_timestamp(spec)
    except (OverflowError, ValueError, KeyError):
        return None


def _parse_partition_bound(table, description: str | None) -> datetime | None:
    reference_date = datetime(2024, 1, 1, tzinfo=UTC)
    converters = {
        "to_days": lambda n: reference_date + timedelta(days=n - 739251),
        "to_seconds": lambda n: reference_date + timedelta(seconds=n - 739251 * 86400),
        "unix_timestamp": lambda n: EPOCH + timedelta(seconds=n),
        "year": lambda n: reference_date.replace(year=n),
    }
    converter = converters.get((table.partition_expression or "").split("(")[0].lower())
    try:
        return (
            converter(int(description))
            if converter and common.number(description)
            else None
        )
    except (OverflowError, ValueError):
        return None


def _get_dated_partitions(table) -> list[tuple[str, datetime]]:
    bounds = [
        (p.name, _parse_partition_bound(table, p.description))
        for p in deduplicate_by_name(table.partition_list)
    ]
    return [(name, bound) for name, bound in bounds if bound]


def _find_catch_all_partition(table):
    return next(
        (
            p
            for p in deduplicate_by_name(table.partition_list)
            if p.description == "MAXVALUE"
        ),
        None,
    )


def _find_last_numbered_partition(table) -> tuple[int, datetime] | None:
    for name, bound in _get_dated_partitions(table)[-1:]:
        if table.partition_step in STEPS and re.fullmatch(r"p\d+", name):
            return int(name[1:]), bound
    return None


def timespec_resolve(tables):
    for key, table in common.catalog(tables).items():
        for setting in ("add_until", "drop_before"):
            if (spec := getattr(table, setting)) is not None:
                yield *key, setting, spec, resolve_timespec(spec), resolve_timespec(
                    spec
                ) is not None


def partition_coverage_check(tables):
    for key, table in common.catalog(tables).items():
        if deduplicate_by_name(table.partition_list):
            max_bound = max(
                (bound for _, bound in _get_dated_partitions(table)), default=None
            )
            status = max_bound and (
                "OK" if max_bound > datetime(2024, 7, 17, tzinfo=UTC) else "CRITICAL"
            )
            yield *key, max_bound, _find_catch_all_partition(
                table
            ) is not None, status or "UNKNOWN"


def partition_row_assignment(tables):
    catalog = common.catalog(tables)
    for instance_id, rows in common.group(tables["bookings"], "instance_id").items():
        table = catalog.get((instance_id, "shop", "bookings"))
        dated_partitions, fallback = _get_dated_partitions(table) if table else [], (
            None,
            "unpartitioned",
            None,
        )
        if table and deduplicate_by_name(table.partition_list):
            catch_all = _find_catch_all_partition(table)
            fallback = (
                (catch_all.name, "catch_all", None)
                if catch_all
                else (None, "no_partition", None)
            )
        for row in rows:
            candidates = (
                (name, "dated", bound)
                for name, bound in dated_partitions
                if bound > row.created_at
            )
            yield instance_id, row.booking_id, *next(candidates, fallback)


def partition_add_run(tables):
    for key, table in common.catalog(tables).items():
        add_until = resolve_timespec(table.add_until)
        catch_all = _find_catch_all_partition(table)
        last_partition = _find_last_numbered_partition(table)
        if (
            not add_until
            or not last_partition
            or (catch_all and (catch_all.table_rows or 0) > 0)
        ):
            continue
        step, bounds = STEPS[table.partition_step], []
        while last_partition[1] + step * len(bounds) < add_until:
            bounds.append(last_partition[1] + step * (len(bounds) + 1))
        for offset, bound in enumerate(bounds + [None] * bool(bounds and catch_all), 1):
            yield *key, offset, f"p{last_partition[0] + offset}", bound, (
                "reorganize" if catch_all else "add"
            )


def partition_drop_run(tables):
    row_counts = Counter((row[0], row[2]) for row in partition_row_assignment(tables))
    for key, table in common.catalog(tables).items():
        cutoff = resolve_timespec(table.drop_before)
        expired = [
            (name, bound)
            for name, bound in _get_dated_partitions(table)
            if cutoff and bound < cutoff
        ]
        for ordinal, (name, bound) in enumerate(expired, 1):
            saved_row_count = (
                row_counts[key[0], name] if key[1:] == ("shop", "bookings") else None
            )
            yield *key, ordinal, name, bound, cutoff, saved_row_count


def catch_all_reorganize(tables):
    catalog = common.catalog(tables)
    bookings = common.get_bookings_by_instance(tables)
    ids_by_partition = defaultdict(list)
    catch_all_counts = Counter()
    for instance_id, booking_id, _, placement, _ in partition_row_assignment(tables):
        table = catalog.get((instance_id, "shop", "bookings"))
        if placement == "catch_all" and (
            last_partition := _find_last_numbered_partition(table)
        ):
            step, created_at = (
                STEPS[table.partition_step],
                bookings[instance_id][booking_id]["created_at"],
            )
            offset = next(
                k for k in count(1) if last_partition[1] + step * k > created_at
            )
            ids_by_partition[
                instance_id,
                f"p{last_partition[0] + offset}",
                last_partition[1] + step * offset,
            ].append(booking_id)
            catch_all_counts[instance_id] += 1
    for key, ids in ids_by_partition.items():
        yield *key, len(ids), min(ids), max(ids), catch_all_counts[key[0]]


def _archive_states(tables, is_expired):
    """Yield the archive state of each instance.

    Each tuple holds the instance ID, its booking keys, the expired row count, the latest
    non-empty expired partition, that partition's maximum key and the archive watermark.
    """
    assignments = defaultdict(list)
    instances = common.instances(tables)
    for instance_id, booking_id, name, _, bound in partition_row_assignment(tables):
        assignments[instance_id].append((bound, name, booking_id))
    for instance_id, rows in assignments.items():
        expired = [row for row in rows if row[0] and is_expired(row[0])]
        _, name, last_expired_key = max(expired, default=(None, None, None))
        watermark = (
            instances[instance_id].archived_booking_id
            if instance_id in instances
            else None
        )
        yield instance_id, [row[2] for row in rows], len(
            expired
        ), name, last_expired_key, watermark


def partition_archive_run(tables):
    cutoff = datetime(2024, 3, 25, tzinfo=UTC)
    for instance_id, keys, _, name, last_expired_key, watermark in _archive_states(
        tables, lambda b: b < cutoff
    ):
        archived_keys = {
            key for key in keys if watermark is not None and key <= watermark
        }
        copied_keys = set()
        if last_expired_key is None:
            decision = "nothing"
        elif watermark is not None and watermark >= last_expired_key:
            decision = (
                "already_archived" if watermark == last_expired_key else "archive_ahead"
            )
        else:
            decision = "archived"
            copied_keys = {
                key for key in keys if key <= last_expired_key
            } - archived_keys
        yield instance_id, name, last_expired_key, decision, len(copied_keys), len(
            archived_keys | copied_keys
        )


def archive_verify_and_drop(tables):
    cutoff = datetime(2024, 3, 20, tzinfo=UTC)
    for (
        instance_id,
        keys,
        expired_count,
        name,
        last_expired_key,
        watermark,
    ) in _archive_states(tables, lambda b: b <= cutoff):
        status = (
            "nothing"
            if last_expired_key is None
            else "ok" if watermark == last_expired_key else "not_ok"
        )
        dropped_count = expired_count if status == "ok" else 0
        yield instance_id, name, last_expired_key, status, dropped_count, len(
            keys
        ) - dropped_count
