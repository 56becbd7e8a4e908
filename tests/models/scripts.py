"""Reference models that parse change scripts and run them sequentially on in-memory dicts."""

from __future__ import annotations

import re
from collections import Counter
from datetime import datetime
from itertools import takewhile

from tests.models import common
from tests.models.common import (
    COLUMNS,
    LITERAL_PATTERN,
    NOW,
    QUOTED_PATTERN,
    WHITESPACE,
    deduplicate_by_name,
)


class StatementParseError(Exception):
    """The statement is not of the expected form."""


class StatementParser:
    """Tokenizes and parses a single SQL statement."""

    def __init__(self, script, statement: str):
        self.script = script
        self.tokens = re.findall(
            rf"{QUOTED_PATTERN}|`[^`]*`|-?\d+(?:\.\d+)?\b|@?\w+|\S", statement
        )[::-1]

    def take(self) -> str:
        require(self.tokens)
        return self.tokens.pop()

    def skip(self, token: str) -> bool:
        return (
            bool(self.tokens)
            and self.tokens[-1].lower() == token
            and bool(self.tokens.pop())
        )

    def expect(self, *tokens: str) -> None:
        require(all(map(self.skip, tokens)))

    def series(self, parse_item, separator: str = ",") -> list:
        items = [parse_item()]
        while self.skip(separator):
            items.append(parse_item())
        return items

    def bracketed(self, parse_item) -> list:
        self.expect("(")
        items = self.series(parse_item)
        self.expect(")")
        return items

    def name(self) -> str:
        require(re.fullmatch(r"`.+`|\w+", token := self.take()))
        return token.strip("`")

    def table(self) -> tuple:
        names = [self.script.default_schema, *self.series(self.name, ".")]
        return self.script.instance_id, *names[-2:]

    def bookings(self) -> None:
        require(self.table()[1:] == ("shop", "bookings"))

    def clause(self) -> tuple[str, list]:
        column = self.name().lower()
        if self.skip("="):
            return column, [fitting(column, self.take())]
        self.expect("in")
        return column, [
            fitting(column, literal) for literal in self.bracketed(self.take)
        ]

    def condition(self) -> list:
        self.expect("where")
        return self.series(self.clause, "and")

    def expression(self) -> str:
        parts, depth = [], 0
        while depth or self.tokens[-1:] not in ([","], [")"]):
            parts.append(self.take())
            depth += {"(": 1, ")": -1}.get(parts[-1], 0)
        return "NULL" if " ".join(parts).upper() == "NULL" else " ".join(parts)

    def plain_change(self) -> tuple[dict | None, list]:
        """Parse an UPDATE into (assignments, predicates) or a DELETE into (None, predicates)."""
        if self.skip("delete"):
            self.expect("from")
            self.bookings()
            return None, self.condition()
        self.expect("update")
        self.bookings()
        self.expect("set")
        assignments = self.series(self.clause)
        require(
            len(dict(assignments)) == len(assignments)
            and "booking_id" not in dict(assignments)
        )
        return {column: values[0] for column, values in assignments}, self.condition()

    def insert(self) -> tuple:
        verb = self.take().upper()
        self.expect("into")
        table = self.table()
        columns = [name.lower() for name in self.bracketed(self.name)]
        self.expect("values")
        return (
            verb,
            table,
            columns,
            self.series(lambda: self.bracketed(self.expression)),
        )

    def assignment(self) -> tuple:
        """Parse a SET into (variable name, selected literal or column, predicates or None)."""
        self.expect("set")
        require((variable := self.take()).startswith("@"))
        self.expect("=", "(", "select")
        select_expr, predicates = self.take(), None
        if self.skip("from"):
            require((select_expr := select_expr.strip("`").lower()) in COLUMNS)
            self.bookings()
            predicates = self.condition()
        else:
            require(re.fullmatch(LITERAL_PATTERN, select_expr))
        self.expect(")")
        return variable[1:].lower(), select_expr, predicates


def require(condition) -> None:
    if not condition:
        raise StatementParseError


def fitting(column: str, literal: str):
    require(column in COLUMNS)
    if literal.upper() == "NULL":
        return None
    needs_quotes = column in ("status", "note", "created_at")
    require(
        re.fullmatch(LITERAL_PATTERN, literal)
        and literal.startswith("'") == needs_quotes
    )
    require(
        (value := common.typed(column, common.decode(literal))) is not common.INVALID
    )
    return value


def read(parse_method, script, statement: str):
    """Parse with a `StatementParser` method, returning None if it fails or leaves tokens unread."""
    try:
        parser = StatementParser(script, statement)
        result = parse_method(parser)
        return None if parser.tokens else result
    except StatementParseError:
        return None


def _split_statements(script) -> list[tuple[str, str]]:
    statements = []
    start = 0
    in_quotes = False
    escaped = False
    for pos, character in enumerate(script.script):
        if character == ";" and not in_quotes:
            statements.append((script.script[start:pos], "complete"))
            start = pos + 1
        in_quotes ^= character == "'" and not escaped
        escaped = in_quotes and character == "\\" and not escaped
    statements.append(
        (script.script[start:], "open_quote" if in_quotes else "no_semicolon")
    )
    return [
        (text.strip(WHITESPACE), ending)
        for text, ending in statements
        if text.strip(WHITESPACE)
    ]


def _get_complete_statements(script) -> list[tuple[int, str]]:
    return [
        (seq, text)
        for seq, (text, ending) in enumerate(_split_statements(script), 1)
        if ending == "complete"
    ]


def _has_unclosed_quote(script) -> bool:
    return any(ending == "open_quote" for _, ending in _split_statements(script))


def _get_scripts_in_run_order(tables) -> list:
    return sorted(tables["change_scripts"], key=lambda s: (s.submitted_at, s.script_id))


def _extract_verb(statement: str) -> str:
    return re.match("[A-Za-z]*", statement)[0].upper()


def _get_replies_by_seq(script) -> dict:
    return common.index(
        [r for r in script.replies or [] if r and r.seq is not None], "seq"
    )


def _get_failed_seqs(script) -> set[int]:
    return {
        seq
        for seq, r in _get_replies_by_seq(script).items()
        if max(r.errors or 0, r.warnings or 0) > 0
    }


def _filter_rows(rows: dict, predicates: list) -> list[dict]:
    return [
        r
        for r in rows.values()
        if all(r[c] is not None and r[c] in values for c, values in predicates)
    ]


def change_script_split(tables):
    for script in tables["change_scripts"]:
        for seq, (text, ending) in enumerate(_split_statements(script), 1):
            yield script.script_id, seq, text, _extract_verb(text), ending


def commit_batch_outcomes(tables):
    for script in tables["change_scripts"]:
        interval, seqs = max(script.commit_interval or 0, 0), [
            seq for seq, _ in _get_complete_statements(script)
        ]
        seqs_before_failure = list(
            takewhile(lambda seq: seq not in _get_failed_seqs(script), seqs)
        )
        num_committed = max(
            (seq for seq in seqs_before_failure if interval and seq % interval == 0),
            default=0,
        )
        if seqs_before_failure == seqs and not _has_unclosed_quote(script):
            num_committed = len(seqs)
        for seq in seqs:
            batch = -(-seq // interval) if interval else 1
            is_committed = seq <= num_committed and not script.dry_run
            yield script.script_id, seq, batch, seq in _get_failed_seqs(
                script
            ), is_committed


def _validate_statement(script, text: str, catalog: dict) -> tuple:
    verb = _extract_verb(text)
    parser = StatementParser(script, text)
    if len(text) > 65535:
        return "oversize", None
    if verb in "SELECT SHOW CREATE DROP ALTER TRUNCATE GRANT REVOKE".split():
        return "unsupported", None
    if verb in ("INSERT", "REPLACE", "SET"):
        return "unchecked", None
    try:
        parser.expect(*(["update"] if verb == "UPDATE" else ["delete", "from"]))
        table = catalog.get(parser.table())
        require(verb == "DELETE" or parser.skip("set"))
    except StatementParseError:
        return "syntax_error", None
    tokens = common.tokens(text)
    if not table or "where" not in tokens:
        return "no_where" if table else "unknown_table", None
    where_clause = f" {' '.join(tokens[tokens.index('where') :])} "
    table_columns = {
        column.name.lower() for column in deduplicate_by_name(table.column_list)
    }
    primary_keys = [
        i.column_names or []
        for i in deduplicate_by_name(table.index_list)
        if i.name == "PRIMARY"
    ]
    is_negated_update = verb == "UPDATE" and " not " in where_clause.replace(
        " not null ", "  "
    )
    checks = [
        ("unknown_column", common.extract_assigned_columns(text) - table_columns),
        (
            "key_update",
            common.extract_assigned_columns(text)
            & {n.lower() for key in primary_keys for n in key},
        ),
        (
            "bad_operator",
            is_negated_update
            or any(op in where_clause for op in (" or ", "& &", "| |", "<", ">")),
        ),
        ("unknown_column", common.extract_filter_columns(text) - table_columns),
    ]
    return next((verdict for verdict, failed in checks if failed), "accepted"), table


def change_statement_guard(tables):
    catalog = common.catalog(tables)
    for script in tables["change_scripts"]:
        for seq, text in _get_complete_statements(script):
            yield script.script_id, seq, _validate_statement(script, text, catalog)[0]


def change_index_guard(tables):
    catalog = common.catalog(tables)
    for script in tables["change_scripts"]:
        for seq, text in _get_complete_statements(script):
            verdict, table = _validate_statement(script, text, catalog)
            if verdict != "accepted":
                continue
            filter_columns, matches = common.extract_filter_columns(text), []
            for index in sorted(
                deduplicate_by_name(table.index_list), key=lambda index: index.name
            ):
                prefix = takewhile(
                    lambda name: name.lower() in filter_columns,
                    index.column_names or [],
                )
                if prefix_length := len(list(prefix)):
                    cardinality = dict(enumerate(index.cardinalities or [], 1)).get(
                        prefix_length
                    )
                    matches.append(
                        (
                            index.name,
                            prefix_length,
                            common.percent(cardinality, table.table_rows),
                        )
                    )
            usable_matches = [
                match for match in matches if match[0] == "PRIMARY" or match[2] >= 5
            ]
            row_limit = 100_000 if matches else 10_000
            is_small_table_delete = (
                _extract_verb(text) == "DELETE" and (table.table_rows or 0) < row_limit
            )
            fallback_verdict = (
                "small_table"
                if is_small_table_delete
                else "low_selectivity" if matches else "no_index"
            )
            best_match = [*usable_matches, *matches, (None, None, None)][0]
            yield script.script_id, seq, *best_match, (
                "indexed" if usable_matches else fallback_verdict
            )


def change_script_dry_run(tables):
    bookings = common.get_bookings_by_instance(tables)
    for script in tables["change_scripts"]:
        for seq, text in _get_complete_statements(script):
            if change := read(StatementParser.plain_change, script, text):
                columns = [
                    name for name in COLUMNS[1:] if name in (change[0] or COLUMNS)
                ]
                undo_action = "update" if change[0] else "insert"
                for row in _filter_rows(bookings[script.instance_id], change[1]):
                    old_values = [
                        row[name] if name in columns else None for name in COLUMNS[1:]
                    ]
                    yield script.script_id, seq, row[
                        "booking_id"
                    ], undo_action, columns, *old_values


def _apply_scripts(scripts: list, bookings: dict) -> Counter:
    """Apply the scripts to `bookings` in place and count matches per instance, booking and verb."""
    match_counts = Counter()
    for script in scripts:
        changes = [
            read(StatementParser.plain_change, script, text)
            for _, text in _get_complete_statements(script)
        ]
        if (
            script.dry_run
            or _get_failed_seqs(script)
            or _has_unclosed_quote(script)
            or None in changes
        ):
            continue
        rows = bookings[script.instance_id]
        for assignments, predicates in changes:
            for row in _filter_rows(rows, predicates):
                verb = "UPDATE" if assignments else "DELETE"
                match_counts[script.instance_id, row["booking_id"], verb] += 1
                if assignments:
                    row.update(assignments)
                else:
                    del rows[row["booking_id"]]
    return match_counts


def change_script_apply(tables):
    bookings = common.get_bookings_by_instance(tables)
    match_counts = _apply_scripts(_get_scripts_in_run_order(tables), bookings)
    for instance_id, rows in bookings.items():
        yield from (
            (instance_id, *row.values(), match_counts[instance_id, key, "UPDATE"])
            for key, row in rows.items()
        )


def change_rollback_run(tables):
    bookings = common.get_bookings_by_instance(tables)
    scripts = _get_scripts_in_run_order(tables)
    counts_before_cutoff = _apply_scripts(
        [s for s in scripts if s.submitted_at < NOW.replace(hour=0)], bookings
    )
    undo_counts = (
        _apply_scripts(scripts, common.get_bookings_by_instance(tables))
        - counts_before_cutoff
    )
    for i, rows in bookings.items():
        for key, row in rows.items():
            yield i, *row.values(), undo_counts[i, key, "UPDATE"] + undo_counts[
                i, key, "DELETE"
            ]


def _iter_value_tuples(script, target_verb: str):
    for seq, text in _get_complete_statements(script):
        verb, table, columns, tuples = read(StatementParser.insert, script, text) or (
            None,
            None,
            None,
            [],
        )
        for tuple_no, values in enumerate(tuples if verb == target_verb else [], 1):
            yield seq, tuple_no, table, columns, values


def replace_with_undo(tables):
    bookings = common.get_bookings_by_instance(tables)
    for script in _get_scripts_in_run_order(tables):
        for seq, tuple_no, table, columns, values in _iter_value_tuples(
            script, "REPLACE"
        ):
            try:
                require(not script.dry_run and table[1:] == ("shop", "bookings"))
                require(sorted(columns) == sorted(COLUMNS) and len(values) == 7)
                row = dict(zip(columns, map(fitting, columns, values)))
                require(None not in (row["booking_id"], row["created_at"]))
            except StatementParseError:
                continue
            old_row = bookings[script.instance_id].get(row["booking_id"], {})
            bookings[script.instance_id][row["booking_id"]] = row
            key = script.script_id, seq, tuple_no, script.instance_id, row["booking_id"]
            yield *key, bool(old_row), *map(old_row.get, COLUMNS[1:])


def _get_undo_key(table, column_exprs: dict, generated_id: int | None) -> tuple:
    literals = {
        name: value
        for name, value in column_exprs.items()
        if re.fullmatch(LITERAL_PATTERN, value)
    }
    explicit_values = {
        name: common.decode(value)
        for name, value in literals.items()
        if value != "NULL"
    }
    indexes = [
        index for index in deduplicate_by_name(table.index_list) if index.column_names
    ]
    candidate_keys = [
        ("unique", i.column_names)
        for i in indexes
        if i.is_unique and i.name != "PRIMARY"
    ][:1]
    candidate_keys += [
        ("primary", i.column_names) for i in indexes if i.name == "PRIMARY"
    ]
    auto_inc_keys = [
        [c.name.lower()]
        for c in deduplicate_by_name(table.column_list)
        if c.extra == "auto_increment"
    ]
    for method, key_columns in candidate_keys:
        missing_columns = [
            name.lower() for name in key_columns if name.lower() not in explicit_values
        ]
        key_values = [
            explicit_values.get(name.lower(), str(generated_id)) for name in key_columns
        ]
        if not missing_columns:
            return method, key_columns, key_values
        if (
            method == "primary"
            and missing_columns in auto_inc_keys
            and generated_id is not None
        ):
            if column_exprs.get(missing_columns[0], "NULL") == "NULL":
                return "generated", key_columns, key_values
    return "irreversible", [], []


def undo_insert_keys(tables):
    catalog = common.catalog(tables)
    increment_steps = {
        row.instance_id: row.auto_increment_step for row in tables["instances"]
    }
    for script in tables["change_scripts"]:
        for seq, tuple_no, table, columns, values in _iter_value_tuples(
            script, "INSERT"
        ):
            reply = _get_replies_by_seq(script).get(seq)
            generated_id = None
            if reply and reply.insert_id is not None:
                generated_id = reply.insert_id + (tuple_no - 1) * increment_steps.get(
                    script.instance_id, 1
                )
            if table in catalog and len(values) != len(columns):
                yield script.script_id, seq, tuple_no, "irreversible", [], []
            elif table in catalog:
                undo_key = _get_undo_key(
                    catalog[table], dict(zip(columns, values)), generated_id
                )
                yield script.script_id, seq, tuple_no, *undo_key


def _iter_variable_lookups(script, rows: dict):
    defined_variables = set()
    for seq, text in _get_complete_statements(script):
        if not (assignment := read(StatementParser.assignment, script, text)):
            continue
        name, select_expr, predicates = assignment
        values = [common.decode(select_expr)]
        if predicates:
            values = [row[select_expr] for row in _filter_rows(rows, predicates)]
        checks = {
            "duplicate": name in defined_variables,
            "no_rows": not values,
            "many_rows": len(values) > 1,
            "null_value": values == [None],
        }
        outcome = next((error for error, failed in checks.items() if failed), "ok")
        value = None
        if outcome == "ok":
            defined_variables.add(name)
            value = str(values[0])[: 19 if isinstance(values[0], datetime) else None]
        yield script.script_id, seq, name, len(values), outcome, value


def variable_lookup(tables):
    bookings = common.get_bookings_by_instance(tables)
    for script in tables["change_scripts"]:
        yield from _iter_variable_lookups(script, bookings[script.instance_id])


def variable_binding(tables):
    bookings = common.get_bookings_by_instance(tables)
    for script in tables["change_scripts"]:
        lookups = list(_iter_variable_lookups(script, bookings[script.instance_id]))
        for seq, text in _get_complete_statements(script):
            if "@" not in text or _extract_verb(text) == "SET":
                continue
            prior_lookups = [lookup for lookup in lookups if lookup[1] < seq]
            bindings = {
                name: value
                for _, _, name, _, outcome, value in prior_lookups
                if outcome == "ok"
            }
            insert_ids = [
                r.insert_id
                for reply_seq, r in sorted(_get_replies_by_seq(script).items())
                if reply_seq < seq
            ]
            insert_ids = [
                str(insert_id) for insert_id in insert_ids if insert_id is not None
            ]
            refs = list(re.finditer(r"@(\w+)", text, re.ASCII))
            bound_sql = text
            num_bound = 0
            for ref in reversed(refs):
                name, is_delimited = (
                    ref[1].lower(),
                    text[ref.end() : ref.end() + 1] in ",) +-",
                )
                if name == "last_insert_id" and insert_ids:
                    value = insert_ids[-1]
                elif name != "last_insert_id" and name in bindings and is_delimited:
                    value = (
                        "'"
                        + bindings[name].replace("\\", "\\\\").replace("'", "\\'")
                        + "'"
                    )
                else:
                    continue
                bound_sql = bound_sql[: ref.start()] + value + bound_sql[ref.end() :]
                num_bound = num_bound + 1
            yield script.script_id, seq, bound_sql, num_bound, len(refs) - num_bound


def replace_case_insensitive(
    text: str, search: str, replacement: str
) -> tuple[str, int]:
    search_chars = [c.lower() for c in search]
    text_chars = [c.lower() for c in text]
    parts, pos, count = [], 0, 0
    while pos < len(text):
        is_match = bool(search) and text_chars[pos : pos + len(search)] == search_chars
        parts.append(replacement if is_match else text[pos])
        pos = pos + (len(search) if is_match else 1)
        count = count + is_match
    return "".join(parts), count


def reword_documents(tables):
    for document in tables["documents"]:
        text, total = document.text, 0
        replacements = [("FÜR", "pour"), ("A$$$", "$1"), ("THE", "the-the"), ("", "x")]
        for pair in replacements if text else []:
            text, count = replace_case_insensitive(text, *pair)
            total += count
        yield document.doc_id, text, total
