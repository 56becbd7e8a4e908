"""Parse and compare database account privileges from listings of GRANT statements."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    array_except,
    array_join,
    bool_or,
    col,
    explode,
    format_string,
    lit,
    posexplode,
    regexp_extract,
    regexp_replace,
    replace,
    split,
    substring_index,
    transform,
    when,
)

from opsight.functions.literals import backquote, quote
from opsight.functions.text import concat, extract_all, trim_space
from opsight.operators.joins import salted_join, union_by_name
from opsight.operators.logs.lines import LINE_KEY

CURRENT_FILE = "current.sql"
WANTED_FILE = "wanted.sql"
DATA_PRIVILEGES = ["SELECT", "INSERT", "UPDATE", "DELETE"]

ACCOUNT_KEY = ["instance_id", "user_name", "host"]
ACCOUNT_OBJECT_KEY = [*ACCOUNT_KEY, "schema_name", "table_name"]

_ALL_PRIVILEGES = "ALL PRIVILEGES"
_OBJECT_NAME_PATTERN = r"(`[^`]*`|\*)"
_ACCOUNT_NAME_PATTERN = r"('[^']*'|`[^`]*`)"
_GRANT_PATTERN = rf"(?s)\AGRANT (.+?) ON {_OBJECT_NAME_PATTERN}\.{_OBJECT_NAME_PATTERN} TO {_ACCOUNT_NAME_PATTERN}@{_ACCOUNT_NAME_PATTERN}"
_GRANT_CAPTURE_GROUPS = {"schema_name": 2, "table_name": 3, "user_name": 4, "host": 5}


def parse_grant_lines(lines: DataFrame) -> DataFrame:
    """Parse the privileges, object and account from each GRANT on an object, keeping duplicates.

    Any text after the account, such as a password hash, is excluded from the output.
    """

    def extract_unquoted(group: int) -> Column:
        return regexp_replace(
            regexp_extract("line", _GRANT_PATTERN, group), r"\A['`]|['`]\z", ""
        )

    return lines.filter(col("line").rlike(_GRANT_PATTERN)).select(
        *LINE_KEY,
        *(
            extract_unquoted(group).alias(name)
            for name, group in _GRANT_CAPTURE_GROUPS.items()
        ),
        regexp_extract("line", _GRANT_PATTERN, 1).alias("privileges"),
        col("line").contains(" WITH GRANT OPTION").alias("grant_option"),
    )


def build_privilege_table(lines: DataFrame) -> DataFrame:
    """Return one row per granted privilege with any column restrictions, excluding superusers."""
    is_global = (col("schema_name") == "*") & (col("table_name") == "*")
    privilege_specs = split("privileges", r",(?![^()]*+\))")
    column_list = replace(regexp_extract("piece", r"\(([^)]*)", 1), lit("`"))
    column_names = F.filter(
        transform(extract_all(column_list, "[^,]+"), trim_space),
        lambda name: name != "",
    )
    return (
        parse_grant_lines(lines)
        .filter(~(is_global & (col("privileges") == _ALL_PRIVILEGES)))
        .distinct()
        .select("*", posexplode(privilege_specs).alias("offset", "piece"))
        .select(
            *LINE_KEY,
            (col("offset") + 1).alias("privilege_no"),
            *ACCOUNT_OBJECT_KEY[1:],
            trim_space(substring_index("piece", "(", 1)).alias("privilege"),
            column_names.alias("column_names"),
            "grant_option",
        )
    )


def _aggregate_file_privileges(file_name: str) -> Column:
    """Build an aggregate of the data privileges that a file grants for an account and object.

    If several lines match, the one whose privilege text sorts last is used. ALL PRIVILEGES grants
    are not managed here and are ignored.
    """
    is_eligible = (col("file_name") == file_name) & (
        col("privileges") != _ALL_PRIVILEGES
    )
    selected_privileges = F.max(when(is_eligible, replace("privileges", lit(" "))))
    return array_compact(
        array(*(when(selected_privileges.contains(p), p) for p in DATA_PRIVILEGES))
    )


def build_privilege_matrix(lines: DataFrame, catalog: DataFrame) -> DataFrame:
    """Return each current account's data privileges on every table and schema of its instance."""
    current_grants = parse_grant_lines(lines.filter(col("file_name") == CURRENT_FILE))
    objects = catalog.select(
        "instance_id",
        "schema_name",
        explode(array("table_name", lit("*"))).alias("table_name"),
    ).distinct()
    accounts = current_grants.select(*ACCOUNT_KEY).distinct()
    account_objects = salted_join(
        objects, accounts, ["instance_id"], spread="table_name", how="inner"
    )
    flags = [
        array_contains("held", p).alias(f"can_{p.lower()}") for p in DATA_PRIVILEGES
    ]
    privileges = (
        union_by_name(current_grants, account_objects)
        .groupBy(*ACCOUNT_OBJECT_KEY)
        .agg(_aggregate_file_privileges(CURRENT_FILE).alias("held"))
    )
    return privileges.select(*ACCOUNT_OBJECT_KEY, *flags)


def diff_privileges(lines: DataFrame) -> DataFrame:
    """Return the data privileges to GRANT and REVOKE on instances that have both listings."""
    listings = lines.filter(col("file_name").isin(CURRENT_FILE, WANTED_FILE))
    is_current = col("file_name") == CURRENT_FILE
    comparable_instances = (
        listings.groupBy("instance_id")
        .agg((bool_or(is_current) & bool_or(~is_current)).alias("has_both"))
        .filter("has_both")
    )
    changes = (
        parse_grant_lines(listings)
        .groupBy(*ACCOUNT_OBJECT_KEY)
        .agg(
            _aggregate_file_privileges(CURRENT_FILE).alias("held"),
            _aggregate_file_privileges(WANTED_FILE).alias("wanted"),
        )
        .withColumn("GRANT", array_join(array_except("wanted", "held"), ", "))
        .withColumn("REVOKE", array_join(array_except("held", "wanted"), ", "))
        .unpivot(ACCOUNT_OBJECT_KEY, ["GRANT", "REVOKE"], "action", "privileges")
        .filter(col("privileges") != "")
    )
    return salted_join(
        changes, comparable_instances, ["instance_id"], spread="user_name", how="semi"
    )


def build_sync_script(changes: DataFrame) -> DataFrame:
    """Add a `line` column with the GRANT or REVOKE statement for each `diff_privileges` row."""
    schema, table = (
        when(col(name) == "*", "*").otherwise(backquote(name))
        for name in ("schema_name", "table_name")
    )
    direction = when(col("action") == "GRANT", "TO").otherwise("FROM")
    format_args = (
        "action",
        "privileges",
        schema,
        table,
        direction,
        quote("user_name"),
        quote("host"),
    )
    return changes.withColumn(
        "line", format_string("%s %s ON %s.%s %s %s@%s;", *format_args)
    )


def rehost_grants(
    lines: DataFrame, user: str, old_host: str, new_host: str
) -> DataFrame:
    """Rewrite a user's current grants, of any kind, for the same user at `new_host`."""
    current_lines = lines.filter(col("file_name") == CURRENT_FILE)
    line = rehosted_line = col("line")
    matches_account = lit(False)
    for quote_char in "'`":
        old_account, new_account = (
            f"{quote_char}{user}{quote_char}@{quote_char}{host}{quote_char}"
            for host in (old_host, new_host)
        )
        matches_account |= line.contains(old_account)
        rehosted_line = replace(rehosted_line, lit(old_account), lit(new_account))
    statement = when(line.endswith(";"), rehosted_line).otherwise(
        concat(rehosted_line, ";")
    )
    rehosted_grants = current_lines.filter(
        line.startswith("GRANT ") & matches_account
    ).select("instance_id", "line_no", statement.alias("statement"))
    existing_targets = (
        parse_grant_lines(current_lines.filter(line.contains(new_host)))
        .filter((col("user_name") == user) & (col("host") == new_host))
        .select("instance_id", lit(True).alias("target_exists"))
        .distinct()
    )
    flagged = salted_join(
        rehosted_grants.distinct(), existing_targets, ["instance_id"], spread="line_no"
    )
    return flagged.fillna({"target_exists": False})


def build_rehost_script(
    rehosted_grants: DataFrame, account_to_drop: tuple[str, str] | None
) -> DataFrame:
    """Build script lines from `rehost_grants`, appending DROP USER if `account_to_drop` is set."""
    script = rehosted_grants.select(
        "instance_id", "line_no", col("statement").alias("line")
    )
    if account_to_drop is None:
        return script
    user, host = (quote(lit(name)) for name in account_to_drop)
    drop_lines = script.groupBy("instance_id").agg(
        (F.max("line_no") + 1).alias("line_no")
    )
    return union_by_name(
        script,
        drop_lines.withColumn("line", concat("DROP USER ", user, "@", host, ";")),
    )
