"""Random change script generator with a sequential reference model that needs no SQL parsing."""

from __future__ import annotations

import copy
from dataclasses import dataclass, field
from random import Random

from tests.support.tables import script

# Synthetic table whose two-column composite key is not at the start of the schema.
COLUMN_TYPES = {"weight": "int", "tag": "string", "Owner": "bigint", "colour": "string"}
KEY = ["Owner", "tag"]
VALUE_POOLS = {
    "weight": [1, 2, 3, None],
    "tag": ["a", "b", "it's"],
    "Owner": [1, 2, 3, 4],
    "colour": ["red", "green", "x;\ny", None],
}
VARIABLE = "@v"


@dataclass(frozen=True)
class Statement:
    """A generated SQL statement. SET stores the matching row's weight in `VARIABLE`."""

    verb: str
    tests: dict = field(default_factory=dict)
    assignments: dict = field(default_factory=dict)
    rows: list = field(default_factory=list)

    def text(self) -> str:
        if self.rows:
            tuples = ", ".join(
                f"({_format_literals(row.values())})" for row in self.rows
            )
            return (
                f"{self.verb} INTO crm.tags ({', '.join(VALUE_POOLS)}) VALUES {tuples};"
            )
        condition = " AND ".join(
            f"{name} IN ({_format_literals(values)})"
            for name, values in self.tests.items()
        )
        if self.verb == "SET":
            return f"SET {VARIABLE} = (SELECT weight FROM crm.tags WHERE {condition});"
        set_clause = ", ".join(
            f"{name}={_format_literals([value])}"
            for name, value in self.assignments.items()
        )
        prefix = (
            f"UPDATE crm.tags SET {set_clause}"
            if set_clause
            else "DELETE FROM crm.tags"
        )
        return f"{prefix} WHERE {condition};" if condition else f"{prefix};"

    def run(self, table: dict, variables: dict) -> tuple[str | None, int]:
        """Update the table or variables in place and return (error or None, affected row count)."""
        if self.rows:
            new_rows = {get_row_key(row): dict(row) for row in self.rows}
            if self.verb == "INSERT" and len(new_rows.keys() - table.keys()) < len(
                self.rows
            ):
                return "duplicate_key", 0
            table |= new_rows
            return None, len(self.rows)
        matched_rows = [row for row in table.values() if self._matches(row)]
        if error := self._problem(matched_rows, variables):
            return error, 0
        for row in matched_rows:
            row |= {
                name: variables.get(value, value)
                for name, value in self.assignments.items()
            }
            if self.verb == "DELETE":
                del table[get_row_key(row)]
            elif self.verb == "SET":
                variables[VARIABLE] = row["weight"]
        return None, len(matched_rows)

    def _problem(self, matched_rows: list[dict], variables: dict) -> str | None:
        is_lookup = self.verb == "SET"
        checks = {
            "no_where": not self.tests,
            "unset_variable": VARIABLE in self.assignments.values() and not variables,
            "duplicate": is_lookup and variables,
            "no_rows": is_lookup and not matched_rows,
            "many_rows": is_lookup and len(matched_rows) > 1,
            "null_value": is_lookup
            and [row["weight"] for row in matched_rows] == [None],
        }
        return next((error for error, failed in checks.items() if failed), None)

    def _matches(self, row: dict) -> bool:
        return all(
            row[name] in set(values) - {None} for name, values in self.tests.items()
        )


def _format_literals(values) -> str:
    def format_literal(value) -> str:
        if isinstance(value, str) and value != VARIABLE:
            return "'" + value.replace("'", "\\'") + "'"
        return "NULL" if value is None else str(value)

    return ", ".join(map(format_literal, values))


def get_row_key(row: dict) -> tuple:
    return tuple(row[name] for name in KEY)


def random_row(rng: Random) -> dict:
    return {name: rng.choice(pool) for name, pool in VALUE_POOLS.items()}


def random_statement(rng: Random) -> Statement:
    verb = rng.choice(
        ["INSERT", "INSERT", "REPLACE", "UPDATE", "UPDATE", "DELETE", "DELETE"]
    )
    if verb in ("INSERT", "REPLACE"):
        return Statement(
            verb, rows=[random_row(rng) for _ in range(rng.choice([1, 1, 2]))]
        )
    filter_columns = rng.sample(list(VALUE_POOLS), rng.choice([0] + [1, 2, 2] * 8))
    predicates = {
        name: rng.sample(VALUE_POOLS[name], rng.choice([1, 2]))
        for name in filter_columns
    }
    assigned_columns = rng.sample(["weight", "colour"], rng.choice([1, 2])) * (
        verb == "UPDATE"
    )
    return Statement(
        verb,
        predicates,
        {name: rng.choice(VALUE_POOLS[name]) for name in assigned_columns},
    )


def random_scripts(rng: Random, count: int) -> list[tuple[dict, list[Statement]]]:
    """Generate random scripts as (`change_scripts` row, statements) pairs."""
    scripts = []
    for script_id in range(1, count + 1):
        statements = [random_statement(rng) for _ in range(rng.randrange(1, 5))]
        if rng.random() < 0.3:
            read_filter, write_filter = (
                {name: [rng.choice(VALUE_POOLS[name])] for name in KEY}
                for _ in range(2)
            )
            statements.insert(
                rng.randrange(len(statements) + 1), Statement("SET", read_filter)
            )
            statements.append(Statement("UPDATE", write_filter, {"weight": VARIABLE}))
        options = {
            "dry_run": rng.random() < 0.1,
            "commit_interval": rng.choice([None, 1, 2]),
        }
        text = "\n".join(statement.text() for statement in statements)
        scripts.append((script(script_id, text, **options), statements))
    return scripts


def _committed_count(script_row: dict, errors: list) -> int:
    num_before_error = next((i for i, error in enumerate(errors) if error), len(errors))
    if script_row["dry_run"]:
        return 0
    if num_before_error == len(errors):
        return num_before_error
    interval = script_row["commit_interval"]
    return num_before_error - num_before_error % interval if interval else 0


def run(
    scripts: list[tuple[dict, list[Statement]]], rows: list[dict]
) -> tuple[list, list]:
    """Run the scripts in order and return the audit records and the final table rows.

    Each audit record is (script ID, seq, error, outcome, affected row count).
    """
    audit = []
    table = {get_row_key(row): row for row in rows}
    for script_row, statements in scripts:
        snapshots, variables, results = [table], {}, []
        for statement in statements:
            snapshots.append(copy.deepcopy(snapshots[-1]))
            results.append(statement.run(snapshots[-1], variables))

        num_committed = _committed_count(script_row, [error for error, _ in results])
        table = snapshots[num_committed]
        for i, (error, affected_count) in enumerate(results):
            uncommitted_outcome = (
                "rejected"
                if error
                else "dry_run" if script_row["dry_run"] else "rolled_back"
            )
            outcome = "committed" if i < num_committed else uncommitted_outcome
            reported_count = 0 if outcome == "rolled_back" else affected_count
            audit.append(
                (script_row["script_id"], i + 1, error, outcome, reported_count)
            )
    return audit, list(table.values())
