"""Reference models that parse general query logs line by line."""

from __future__ import annotations

import re
from collections import Counter, defaultdict

from tests.models import common
from tests.models.common import files, deduplicate_by_name


def _parse_header(line: str) -> tuple[int, str, str] | None:
    for offset in (8, 22):
        for command in ("Query", "Connect", "Quit", "Init DB"):
            if line.startswith(f" {command}", offset):
                argument = line[offset + 1 + len(command) :].removeprefix("\t")
                return (
                    common.number(line[offset - 6 : offset].strip(" ")) or 0,
                    command,
                    argument,
                )
    return None


def general_log_thread_split(tables):
    line_counts = Counter()
    for (instance_id, file_name), lines in sorted(
        files(tables["general_log_lines"]).items()
    ):
        thread_id = None
        for line_no, line in lines:
            thread_id = _parse_header(line)[0] if _parse_header(line) else thread_id
            if thread_id is not None:
                line_counts[instance_id, thread_id] += 1
                yield instance_id, file_name, line_no, thread_id, line_counts[
                    instance_id, thread_id
                ], line


def general_log_records(tables):
    for file_key, lines in files(tables["general_log_lines"]).items():
        records = []
        timestamp = None
        sessions = defaultdict(lambda: (None, None))
        for line_no, line in lines:
            if header := _parse_header(line):
                timestamp = common.parse_log_timestamp(line) or timestamp
                records.append([line_no, *header[:2], timestamp, header[2]])
            elif records:
                records[-1][-1] += f"\n{line}"
        for line_no, thread_id, command, timestamp, argument in records:
            if command == "Connect":
                login = re.fullmatch(r"(\S+)@\S+ on (\S*)", argument)
                sessions[thread_id] = (
                    (login[1], login[2] or None) if login else (None, None)
                )
            elif command == "Init DB":
                sessions[thread_id] = sessions[thread_id][0], argument or None
            yield *file_key, line_no, thread_id, command, timestamp, argument, *sessions[
                thread_id
            ]


def _iter_queries(tables):
    for (
        instance_id,
        _,
        _,
        _,
        command,
        timestamp,
        argument,
        _,
        schema,
    ) in general_log_records(tables):
        if command == "Query":
            yield instance_id, timestamp, argument, schema


def statement_digest(tables):
    executions_by_digest = defaultdict(list)
    for instance_id, timestamp, sql, _ in _iter_queries(tables):
        sql = re.sub(r"'(?:[^'\\]|\\[\s\S]?)*'?", "?", sql)
        sql = re.sub(r"= ?[0-9]+(\.[0-9]+)?", "= ?", sql)
        executions_by_digest[re.sub("[ \t\r\n]+", " ", sql).strip(" ")].append(
            (instance_id, timestamp)
        )
    for digest, executions in executions_by_digest.items():
        timestamps = [timestamp for _, timestamp in executions if timestamp]
        time_range = min(timestamps, default=None), max(timestamps, default=None)
        yield digest, len(executions), len(
            dict(executions)
        ), *time_range, digest.upper().startswith("SELECT")


def column_usage(tables):
    usage_counts = defaultdict(lambda: [0, 0])
    catalog = common.catalog(tables)
    for instance_id, _, sql, schema in _iter_queries(tables):
        if not re.match(r"(?i)(select|delete|update)\b", sql):
            continue
        remainder = re.split(r"(?i)\Aupdate\b|\bfrom\b", common.bare(sql), maxsplit=1)[
            1:
        ]
        table_match = remainder and re.match(
            r"\s+(?:(\w+)\.)?+(\w+)", remainder[0], re.ASCII
        )
        if table_match and (table_match[1] or schema):
            columns_by_usage = common.extract_filter_columns(
                sql
            ), common.extract_assigned_columns(sql)
            for usage_index, names in enumerate(columns_by_usage):
                for name in names:
                    usage_counts[
                        instance_id, table_match[1] or schema, table_match[2], name
                    ][usage_index] += 1
    for key, (filter_count, assignment_count) in usage_counts.items():
        columns = (
            deduplicate_by_name(catalog[key[:3]].column_list)
            if key[:3] in catalog
            else []
        )
        yield *key, filter_count, assignment_count, key[3] in [
            column.name.lower() for column in columns
        ]


def unindexed_filter_report(tables):
    findings = []
    catalog = common.catalog(tables)
    ranks = Counter()
    for *key, column, filter_count, _, in_catalog in column_usage(tables):
        table = catalog.get(tuple(key))
        if not (in_catalog and filter_count and (table.table_rows or 0) >= 10000):
            continue
        candidate_indexes = [
            i
            for i in deduplicate_by_name(table.index_list)
            if (i.column_names or [""])[0].lower() == column
        ]
        selectivities = [
            common.percent((i.cardinalities or [None])[0], table.table_rows)
            for i in candidate_indexes
        ]
        if (
            all(index.name != "PRIMARY" for index in candidate_indexes)
            and max(selectivities, default=0) < 5
        ):
            reason = "low_selectivity" if candidate_indexes else "no_index"
            findings.append((*key, column, filter_count, table.table_rows, reason))
    for finding in sorted(findings, key=lambda f: (-f[4] * f[5], f)):
        ranks[finding[0]] += 1
        yield *finding, ranks[finding[0]]


def warm_up_workload(tables):
    for *line_key, _, command, timestamp, sql, _, schema in general_log_records(tables):
        quoted_pattern = "|".join(
            [common.QUOTED_PATTERN, common.QUOTED_PATTERN.replace("'", '"'), "`[^`]*`"]
        )
        masked_sql = re.sub(quoted_pattern, "?", sql).lower()
        tokens = re.findall(r"\w+", masked_sql, re.ASCII)
        is_select = (
            command == "Query"
            and masked_sql.startswith("select")
            and tokens[0] == "select"
        )
        is_unsafe = (
            {"into", "update", "lock", "share"} & set(tokens)
            or any(
                symbol in masked_sql
                for symbol in ("'", '"', "`", ";", "--", "#", "/*", "\\")
            )
            or set(re.findall(r"([\w?.@]+)\s*\(", masked_sql))
            - {"count", "from", "in", "max", "sum"}
        )
        if is_select and not is_unsafe:
            use_statement = f"USE `{schema.replace('`', '``')}`; " if schema else ""
            yield *line_key, timestamp, schema, f"{use_statement}{sql};"
