"""Log timestamp parsing, calendar arithmetic and time specifications for partition maintenance."""

from __future__ import annotations

from datetime import UTC, date, datetime, time

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    coalesce,
    create_map,
    lit,
    month,
    replace,
    timestamp_add,
    timestamp_micros,
    timestamp_seconds,
    try_element_at,
    try_multiply,
    try_to_timestamp,
    unix_micros,
    when,
    year,
)

from opsight.functions.numbers import floor_div
from opsight.functions.text import (
    ColumnOrName,
    column,
    extract,
    extract_number,
    parse_unsigned_long,
)

MICROS = 1_000_000
HOUR = 3_600
DAY = 24 * HOUR
WEEK = 7 * DAY

# Unix seconds of 0001-01-01 00:00:00 and 9999-12-31 23:59:59.
FIRST_SECOND = -62_135_596_800
LAST_SECOND = 253_402_300_799

# Step codes mapped to their calendar units and lengths.
STEP_UNITS = {
    "h": "hour",
    "d": "day",
    "w": "week",
    "m": "month",
    "q": "quarter",
    "y": "year",
}
_STEP_SECONDS = {"h": HOUR, "d": DAY, "w": WEEK}
_STEP_MONTHS = {"m": 1, "q": 3, "y": 12}

_DATE = "(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_TIME_OF_DAY = "[0-9]{2}:[0-9]{2}:[0-9]{2}"
_ZONED_TIME = rf"\A{_DATE} {_TIME_OF_DAY} [A-Za-z][\w+/-]*\z"
_RELATIVE_SPEC = r"\A([-+]?[0-9]+)([hdwmqy])([. ]startof)?\z"
TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"
LOG_TIME = "[0-9]{6} [ 0-9][0-9]:[0-9]{2}:[0-9]{2}"


def as_utc(moment: datetime | date | str) -> datetime:
    """Convert a datetime, date or ISO string to a UTC datetime, treating naive values as UTC."""
    if isinstance(moment, str):
        moment = datetime.fromisoformat(moment)
    elif not isinstance(moment, datetime):
        moment = datetime.combine(moment, time())
    return moment.astimezone(UTC) if moment.tzinfo else moment.replace(tzinfo=UTC)


def timestamp_literal(moment: datetime | date | str) -> Column:
    """Build a timestamp literal that is independent of the system time zone."""
    return lit(as_utc(moment).isoformat()).cast("timestamp")


def from_unix_seconds(seconds: Column) -> Column:
    """Convert Unix seconds to a timestamp, or null if outside years 1 to 9999."""
    in_range = seconds.between(FIRST_SECOND, LAST_SECOND)
    return timestamp_seconds(when(in_range, seconds).cast("bigint"))


def micros_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the elapsed microseconds from `start` to `end`."""
    return unix_micros(end) - unix_micros(start)


def seconds_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the elapsed seconds from `start` to `end`, truncated toward zero."""
    return call_function("div", micros_between(start, end), lit(MICROS))


def parse_time(text: ColumnOrName) -> Column:
    """Parse a strict `YYYY-MM-DD HH:MM:SS` timestamp, or return null if invalid."""
    return try_to_timestamp(
        extract(text, rf"\A{_DATE} {_TIME_OF_DAY}\z", 0), lit(TIME_FORMAT)
    )


def parse_date(text: ColumnOrName) -> Column:
    """Parse a strict `YYYY-MM-DD` date, or return null if invalid."""
    return extract(text, rf"\A{_DATE}\z", 0).try_cast("date")


def parse_log_time(text: ColumnOrName) -> Column:
    """The time of a text that matches `LOG_TIME`, such as `240709  3:05:00`; null if impossible."""
    zero_padded = replace(text, lit("  "), lit(" 0"))
    return try_to_timestamp(zero_padded, lit("yyMMdd HH:mm:ss"))


def is_step(step: ColumnOrName) -> Column:
    """Check whether the value is a valid step code."""
    return column(step).isin(*STEP_UNITS)


def _lookup_by_step(step: ColumnOrName, values: dict) -> Column:
    lookup_map = create_map(*(lit(item) for pair in values.items() for item in pair))
    return try_element_at(lookup_map, column(step))


def add_steps(start: ColumnOrName, step: ColumnOrName, count: ColumnOrName) -> Column:
    """Add `count` steps to `start`. Month arithmetic clamps to the last day of the month.

    Return null if the offset exceeds 10,000 years.
    """
    max_seconds = LAST_SECOND - FIRST_SECOND
    seconds = try_multiply(
        column(count).cast("bigint"), _lookup_by_step(step, _STEP_SECONDS)
    )
    months = try_multiply(
        column(count).cast("bigint"), _lookup_by_step(step, _STEP_MONTHS)
    )
    seconds = when(seconds.between(-max_seconds, max_seconds), seconds)
    months = when(months.between(-120_000, 120_000), months)
    return coalesce(
        timestamp_micros(unix_micros(start) + seconds * MICROS),
        timestamp_add("MONTH", months, start),
    )


def steps_within(start: ColumnOrName, step: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the maximum number of steps that can be added to `start` without exceeding `end`."""
    months = (year(end) - year(start)) * 12 + month(end) - month(start)
    exceeds_end = timestamp_add("MONTH", months, start) > column(end)
    return coalesce(
        floor_div(
            floor_div(micros_between(start, end), MICROS),
            _lookup_by_step(step, _STEP_SECONDS),
        ),
        floor_div(
            months - exceeds_end.cast("int"), _lookup_by_step(step, _STEP_MONTHS)
        ),
    )


def resolve_timespec(spec: ColumnOrName, reference: Column) -> Column:
    """Resolve a time specification to a timestamp, or null if invalid or outside years 1 to 9999.

    A specification is `now`, Unix seconds, `YYYY-MM-DD HH:MM:SS` with an optional zone name, or an
    offset from the reference time such as `-2q`. With `.startof`, the reference is first truncated
    to the start of its hour, day, week (Monday), month, quarter or year.
    """
    spec = column(spec)
    step = extract(spec, _RELATIVE_SPEC, 2)
    unit_start = call_function(
        "date_trunc", _lookup_by_step(step, STEP_UNITS), reference
    )
    base_time = when(spec.endswith("startof"), unit_start).otherwise(reference)
    resolved = coalesce(
        when(spec == "now", reference),
        add_steps(base_time, step, extract_number(spec, _RELATIVE_SPEC)),
        from_unix_seconds(parse_unsigned_long(spec)),
        parse_time(spec),
        try_to_timestamp(extract(spec, _ZONED_TIME, 0), lit(f"{TIME_FORMAT} VV")),
    )
    return when(year(resolved).between(1, 9999), resolved)
