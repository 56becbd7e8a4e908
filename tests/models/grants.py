"""Reference models that parse grant listings line by line."""

from __future__ import annotations

import re

from tests.models import common
from tests.models.common import files

PRIVILEGES = ["SELECT", "INSERT", "UPDATE", "DELETE"]

_OBJECT = r"(`[^`]*`|\*)"
_NAME = r"('[^']*'|`[^`]*`)"


def _parse_grants(lines: list[tuple]):
    """Yield each grant's line number, text, privileges and (user, host, schema, table) key."""
    for line_no, line in lines:
        if match := re.match(
            rf"GRANT (.+?) ON {_OBJECT}\.{_OBJECT} TO {_NAME}@{_NAME}", line
        ):
            yield line_no, line, match[1], tuple(
                match[n].strip("'`") for n in (4, 5, 2, 3)
            )


def _get_effective_grants(lines: list[tuple]) -> dict[tuple, str]:
    effective_grants = {}
    for _, _, privileges, key in _parse_grants(lines):
        normalized = (
            "" if privileges == "ALL PRIVILEGES" else privileges.replace(" ", "")
        )
        effective_grants[key] = max(normalized, effective_grants.get(key, ""))
    return effective_grants


def _get_grant_listings(tables, file_name: str) -> dict[int, list]:
    listings = files(tables["tool_lines"], "grants").items()
    return {
        instance_id: lines
        for (instance_id, name), lines in listings
        if name == file_name
    }


def grants_table(tables):
    for file_key, lines in files(tables["tool_lines"], "grants").items():
        for line_no, line, privileges, key in _parse_grants(lines):
            if (privileges, *key[2:]) == ("ALL PRIVILEGES", "*", "*"):
                continue
            for ordinal, privilege in enumerate(
                re.findall(r"(?:[^,(]|\([^)]*\))+", privileges), 1
            ):
                name, _, columns = privilege.partition("(")
                details = (
                    name.strip(),
                    re.findall(r"\w+", columns),
                    " WITH GRANT OPTION" in line,
                )
                yield *file_key, line_no, ordinal, *key, *details


def grants_matrix(tables):
    catalog = common.group(tables["catalog_tables"], "instance_id")
    for instance_id, lines in _get_grant_listings(tables, "current.sql").items():
        effective_grants = _get_effective_grants(lines)
        entries = catalog[instance_id]
        objects = [
            (t.schema_name, name) for t in entries for name in (t.table_name, "*")
        ]
        for key in {
            *effective_grants,
            *((*key[:2], *target) for key in effective_grants for target in objects),
        }:
            yield instance_id, *key, *(
                name in effective_grants.get(key, "") for name in PRIVILEGES
            )


def grants_sync(tables):
    current = _get_grant_listings(tables, "current.sql")
    desired = _get_grant_listings(tables, "wanted.sql")
    for instance_id in current.keys() & desired.keys():
        old_grants = _get_effective_grants(current[instance_id])
        new_grants = _get_effective_grants(desired[instance_id])
        for key in old_grants | new_grants:
            for action, left, right in [
                ("GRANT", new_grants, old_grants),
                ("REVOKE", old_grants, new_grants),
            ]:
                left_privileges, right_privileges = left.get(key, ""), right.get(
                    key, ""
                )
                privilege_diff = [
                    p
                    for p in PRIVILEGES
                    if p in left_privileges and p not in right_privileges
                ]
                if privilege_diff:
                    yield instance_id, *key, action, ", ".join(privilege_diff)


def grants_rehost(tables):
    for instance_id, lines in _get_grant_listings(tables, "current.sql").items():
        target_exists = ("web_app", "203.0.113.%") in [
            key[:2] for key in _get_effective_grants(lines)
        ]
        for line_no, line in lines:
            account_pattern = r"(['`])web_app\1@\1[1]92\.0\.2\.%\1"
            rehosted_line = re.sub(
                account_pattern, r"\1web_app\1@\g<1>203.0.113.%\1", line
            )
            if line.startswith("GRANT ") and rehosted_line != line:
                yield instance_id, line_no, rehosted_line.removesuffix(
                    ";"
                ) + ";", target_exists
