"""Constants and helpers shared by the reference models."""

from __future__ import annotations

import re
from collections import defaultdict
from datetime import UTC, datetime
from decimal import Decimal
from fractions import Fraction
from operator import attrgetter

NOW = datetime(2024, 7, 10, 12, tzinfo=UTC)
WHITESPACE = " \t\r\n"
QUOTED_PATTERN = r"'(?:[^'\\]|\\[\s\S])*'"
LITERAL_PATTERN = rf"(?:{QUOTED_PATTERN}|NULL|-?[0-9]+(?:\.[0-9]+)?)"
COLUMNS = [
    "booking_id",
    "customer_id",
    "venue_id",
    "status",
    "amount",
    "note",
    "created_at",
]
INVALID = object()


def group(rows, *key_fields: str) -> dict:
    groups = defaultdict(list)
    for row in rows:
        groups[attrgetter(*key_fields)(row)].append(row)
    return groups


def index(rows, *key_fields: str) -> dict:
    return {key: group_rows[0] for key, group_rows in group(rows, *key_fields).items()}


def files(rows, kind: str | None = None) -> dict[tuple, list[tuple[int, str]]]:
    """Return the sorted, deduplicated (line number, line) pairs for each file."""
    rows = [row for row in rows if kind is None or row.kind == kind]
    rows_by_file = group(rows, "instance_id", "file_name")
    return {
        key: sorted({(r.line_no, r.line) for r in file_rows})
        for key, file_rows in rows_by_file.items()
    }


def number(text: str | None) -> int | None:
    return (
        int(text)
        if text and re.fullmatch("[0-9]+", text) and int(text) < 2**63
        else None
    )


def log_number(name: str | None) -> int | None:
    return number(name.rpartition(".")[2]) if name and "." in name else None


def log_order(name: str) -> tuple:
    return -1 if log_number(name) is None else log_number(name), name


def coordinate(name: str | None, offset: int | None) -> tuple | None:
    return None if None in (log_number(name), offset) else (log_number(name), offset)


def parse_timestamp(text: str | None) -> datetime | None:
    try:
        format_match = re.fullmatch(r"\d{4}-\d\d-\d\d \d\d:\d\d:\d\d", text or "")
        return format_match and datetime.strptime(text, "%Y-%m-%d %H:%M:%S").replace(
            tzinfo=UTC
        )
    except ValueError:
        return None


def parse_log_timestamp(text: str) -> datetime | None:
    match = re.match(r"(\d\d)(\d\d)(\d\d) ([ \d]\d:\d\d:\d\d)", text)
    return match and parse_timestamp(
        f"20{match[1]}-{match[2]}-{match[3]} {match[4].replace(' ', '0')}"
    )


def decode(literal: str) -> str | None:
    if re.fullmatch(QUOTED_PATTERN, literal):
        escapes = {"n": "\n", "t": "\t", "r": "\r"}
        return re.sub(r"\\([\s\S])", lambda m: escapes.get(m[1], m[1]), literal[1:-1])
    return None if literal == "NULL" else literal


def typed(column: str, text: str | None):
    """Cast text to the given bookings column's type, or return INVALID if the cast fails."""
    if text is None or column in ("status", "note"):
        return text
    if column == "created_at":
        return parse_timestamp(text) or INVALID
    if column == "amount":
        return Decimal(text) if re.fullmatch(r"-?\d{1,10}(\.\d\d?)?", text) else INVALID
    limit = 2**31 if column == "weight" else 2**63
    return (
        int(text)
        if re.fullmatch("-?[0-9]+", text) and -limit <= int(text) < limit
        else INVALID
    )


def divide_truncated(dividend: int, divisor: int, decimals: int = 0) -> Decimal:
    return Decimal(int(Fraction(dividend * 10**decimals, divisor))).scaleb(-decimals)


def percent(part: int | None, total: int | None) -> int:
    """Return the percentage rounded half up, or 0 if an input is None or total is not positive."""
    return (
        (200 * part + total) // (2 * total)
        if part is not None and (total or 0) > 0
        else 0
    )


def deduplicate_by_name(entries: list | None) -> list:
    return list(
        index([e for e in entries or [] if e and e.name is not None], "name").values()
    )


def catalog(tables) -> dict:
    return index(tables["catalog_tables"], "instance_id", "schema_name", "table_name")


def instances(tables) -> dict:
    return index(tables["instances"], "instance_id")


def get_bookings_by_instance(tables) -> dict[int, dict[int, dict]]:
    """Return each instance's bookings as new dictionaries, keyed by booking ID."""
    bookings_by_instance = defaultdict(dict)
    for row in tables["bookings"]:
        bookings_by_instance[row.instance_id][row.booking_id] = {
            name: getattr(row, name) for name in COLUMNS
        }
    return bookings_by_instance


def series(tables, probe: str) -> dict[tuple, list]:
    """Return a probe's deduplicated samples in time order, grouped by instance and run."""
    rows = [row for row in tables["monitor_samples"] if row.probe == probe]
    unique_samples = index(rows, "instance_id", "sampled_at")
    return group(
        [unique_samples[key] for key in sorted(unique_samples)], "instance_id", "run_id"
    )


def get_latest_samples(tables, probe: str) -> dict:
    rows = [row for samples in series(tables, probe).values() for row in samples]
    return index(
        sorted(rows, key=attrgetter("sampled_at"), reverse=True), "instance_id"
    )


def bare(statement: str) -> str:
    text = ""
    for segment in re.sub(r"'(?:[^'\\]|\\[\s\S]?)*'?", "?", statement).split("`"):
        needs_separator = re.fullmatch(r"\w\w", text[-1:] + segment[:1], re.ASCII)
        text += f" {segment}" if needs_separator else segment
    return text


def tokens(statement: str) -> list[str]:
    return re.findall(r"\w+|[^ \t\r\n]", bare(statement).lower(), re.ASCII)


def extract_filter_columns(statement: str) -> set[str]:
    identifiers = set()
    text = bare(statement).lower() + " "
    in_where_clause = False
    for token in re.finditer(r"\w+", text, re.ASCII):
        is_identifier = not token[0][0].isdigit() and text[token.start() - 1] != "@"
        if in_where_clause and is_identifier and text[token.end()] not in ".(":
            identifiers.add(token[0])
        in_where_clause |= token[0] == "where"
    return identifiers - {"is", "not", "null", "like", "and", "or", "between", "in"}


def extract_assigned_columns(statement: str) -> set[str]:
    sql_tokens = [*tokens(statement), "where"]
    if sql_tokens[0] != "update" or "set" not in sql_tokens:
        return set()
    set_clause = sql_tokens[sql_tokens.index("set") + 1 :]
    set_clause = set_clause[: set_clause.index("where")]
    return {
        a
        for a, b in zip(set_clause, set_clause[1:])
        if b == "=" and re.fullmatch(r"\w+", a, re.ASCII)
    }
