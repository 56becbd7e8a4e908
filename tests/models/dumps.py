"""Reference models that parse schema dumps line by line."""

from __future__ import annotations

import re
from collections import Counter, defaultdict

from tests.models import common
from tests.models.common import LITERAL_PATTERN, files

_TUPLE_PATTERN = rf"\({LITERAL_PATTERN}(?:,{LITERAL_PATTERN})*\)"
_KEY_PART_PATTERN = r"`([^`]+)`(?:\(\d+\))?"


def _iter_table_definitions(lines: list[tuple]):
    table, ddl_lines = None, []
    for line_no, line in lines:
        if create_match := re.match(r"CREATE TABLE `([^`]+)`", line):
            table, ddl_lines = create_match[1], []
        ddl_lines.append((line_no, line))
        if table and line.endswith(";"):
            yield table, ddl_lines
            table = None


def _parse_columns(ddl_lines: list[tuple]):
    """Yield each column's line number, regex match (name, type, length) and key usages."""
    keys = []
    for _, line in ddl_lines:
        pattern = rf"  (PRIMARY KEY|UNIQUE KEY|KEY)(?: `([^`]+)`)? \(((?:{_KEY_PART_PATTERN},?)+)\)"
        if key_match := re.match(pattern, line):
            key_type = key_match[1].split()[0].replace("KEY", "INDEX")
            keys.append(
                (
                    f"{key_type}:{key_match[2] or 'PRIMARY'}",
                    re.findall(_KEY_PART_PATTERN, key_match[3]),
                )
            )
    for line_no, line in ddl_lines:
        if column := re.match(r"  `([^`]+)` ([A-Za-z]*)(?:\((\d+))?", line):
            matching_keys = [(key, names) for key, names in keys if column[1] in names]
            key_usages = [
                f"{key}:{names.index(column[1]) + 1}" for key, names in matching_keys
            ]
            yield line_no, column, key_usages


def dump_schema_catalog(tables):
    for file_key, lines in files(tables["tool_lines"], "dump").items():
        for table, ddl_lines in _iter_table_definitions(lines):
            for ordinal, (line_no, column, key_usages) in enumerate(
                _parse_columns(ddl_lines), 1
            ):
                length = common.number(column[3])
                yield *file_key, line_no, table, column[1], ordinal, column[
                    2
                ], length, key_usages


def dump_engine_migration(tables):
    for file_key, lines in files(tables["tool_lines"], "dump").items():
        result = {line_no: (line, None) for line_no, line in lines}
        for _, ddl_lines in _iter_table_definitions(lines):
            for line_no, column, key_usages in _parse_columns(ddl_lines):
                line, length = column.string, int(column[3] or 0)
                suffix = line[column.end() :]
                if (
                    column[2] in ("char", "varchar")
                    and length >= 128
                    and suffix.startswith(")")
                ):
                    migrated_line = f"  `{column[1]}` {'tinytext' if length < 256 else 'text'}{suffix[1:]}"
                    result[line_no] = (
                        (line, "skipped") if key_usages else (migrated_line, "replaced")
                    )
            for line_no, line in ddl_lines:
                if (engine := re.match(r"\) ENGINE=(\w+)", line)) and engine[
                    1
                ] != "InnoDB":
                    result[line_no] = ") ENGINE=InnoDB" + line[engine.end() :], "engine"
        yield from (
            (*file_key, line_no, *outcome) for line_no, outcome in result.items()
        )


def dump_row_load(tables):
    for file_key, lines in files(tables["tool_lines"], "dump").items():
        for line_no, line in lines:
            insert_match = re.fullmatch(
                rf"INSERT INTO `([^`]+)` VALUES ({_TUPLE_PATTERN}(?:,{_TUPLE_PATTERN})*);",
                line,
            )
            if insert_match:
                for tuple_no, tuple_text in enumerate(
                    re.findall(_TUPLE_PATTERN, insert_match[2]), 1
                ):
                    values = list(
                        map(common.decode, re.findall(LITERAL_PATTERN, tuple_text))
                    )
                    yield *file_key, line_no, tuple_no, insert_match[1], values


def dump_import_publish(tables):
    row_counts = Counter((*row[:2], row[4]) for row in dump_row_load(tables))
    catalog = common.catalog(tables)
    for (instance_id, file_name), lines in files(tables["tool_lines"], "dump").items():
        schema = file_name.removesuffix(".sql")
        is_complete = lines[-1][1].startswith("-- Dump completed")
        for table in {table for table, _ in _iter_table_definitions(lines)}:
            entry = catalog.get((instance_id, schema, table))
            new_count = (
                row_counts[instance_id, file_name, table] if is_complete else None
            )
            old_count = entry.table_rows if entry else 0
            if None in (new_count, old_count):
                decision = "failed"
            else:
                decision = (
                    "created"
                    if not entry
                    else "saved_old" if new_count < old_count else "replaced"
                )
            yield instance_id, file_name, table, schema, new_count, old_count, decision


def dumped_rows(tables) -> dict[tuple, list[dict]]:
    """Return each table's rows from complete dumps, using the columns of its first definition."""
    tuples_by_table = defaultdict(list)
    rows_by_table = {}
    for instance_id, file_name, _, _, table, values in dump_row_load(tables):
        tuples_by_table[instance_id, file_name, table].append(values)
    for (instance_id, file_name), lines in files(tables["tool_lines"], "dump").items():
        if file_name.endswith(".sql") and lines[-1][1].startswith("-- Dump completed"):
            for table, ddl_lines in _iter_table_definitions(lines):
                column_names = [column[1] for _, column, _ in _parse_columns(ddl_lines)]
                rows = [
                    dict([*zip(column_names, row)][::-1])
                    for row in tuples_by_table[instance_id, file_name, table]
                ]
                rows_by_table.setdefault((instance_id, file_name[:-4], table), rows)
    return rows_by_table
