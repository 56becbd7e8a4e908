"""Build, read and compare small test tables as Python rows, Parquet files and DataFrames."""

from __future__ import annotations

import math
from datetime import UTC, date, datetime, timedelta
from decimal import Decimal
from functools import cache
from pathlib import Path
from types import SimpleNamespace

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from opsight.sources.fleet import SCHEMAS
from opsight.sources.store import Store

ALL_SCHEMAS = SCHEMAS | {
    "documents": "doc_id bigint, text string",
    "orders": """o_orderkey bigint, o_orderstatus string, o_totalprice double,
        o_orderdate timestamp_ntz, o_orderpriority string""",
}


def utc(text: str) -> datetime:
    return datetime.fromisoformat(text).replace(tzinfo=UTC)


def create_arrow_table(name: str, rows: list[dict]) -> pa.Table:
    """Build an Arrow table with the named table's schema, filling missing columns with nulls."""
    return pa.Table.from_pylist(
        rows, to_arrow_schema(StructType.fromDDL(ALL_SCHEMAS[name]))
    )


def create_df(spark, name: str, rows: list[dict]) -> DataFrame:
    return spark.createDataFrame(create_arrow_table(name, rows))


def write_fleet(data_dir: Path, **tables: list[dict]) -> str:
    """Write all tables as Parquet and return the directory path. Omitted tables are empty."""
    data_dir.mkdir(parents=True, exist_ok=True)
    for name in ALL_SCHEMAS:
        pq.write_table(
            create_arrow_table(name, tables.get(name, [])), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


def make_line_rows(
    lines: list[str], file_name: str, instance_id: int = 1, **extra
) -> list[dict]:
    """Build one row per line of a file, numbered from 1."""
    file_fields = {"instance_id": instance_id, "file_name": file_name, **extra}
    return [
        file_fields | {"line_no": line_no, "line": line}
        for line_no, line in enumerate(lines, 1)
    ]


class Tables:
    """Read the Parquet tables in a directory as lists of rows with attribute access."""

    def __init__(self, folder: str):
        self.folder = str(folder)

    @cache
    def __getitem__(self, name: str) -> list:
        return _with_attribute_access(self.records(name))

    def records(self, name: str) -> list[dict]:
        """Return the rows of a table as dictionaries."""
        return pq.read_table(f"{self.folder}/{name}.parquet").to_pylist()

    def query(self, sql: str) -> list[tuple]:
        """Run a SQL query and return all rows."""
        return self.relation(sql).fetchall()

    def relation(self, sql: str) -> duckdb.DuckDBPyRelation:
        """Return a DuckDB relation for the query, with each table registered as a view."""
        connection = duckdb.connect()
        connection.execute("SET TimeZone = 'UTC'")
        for path in Path(self.folder).glob("*.parquet"):
            connection.execute(f"CREATE VIEW {path.stem} AS FROM '{path}'")
        return connection.sql(sql)


def _with_attribute_access(value):
    if isinstance(value, dict):
        return SimpleNamespace(
            **{name: _with_attribute_access(item) for name, item in value.items()}
        )
    return (
        [_with_attribute_access(item) for item in value]
        if isinstance(value, list)
        else value
    )


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as tuples in a deterministic order, with timestamps in UTC."""
    table = (df.select(*columns) if columns else df).toArrow()
    return _sort_rows(zip(*(column.to_pylist() for column in table.columns)))


def assert_same_rows(actual, expected) -> None:
    """Assert that DataFrames or row tuples are equal as multisets, with a tolerance for floats."""
    left, right = (
        collect_sorted_rows(data) if isinstance(data, DataFrame) else _sort_rows(data)
        for data in (actual, expected)
    )
    if len(left) == len(right) and all(map(_rows_match, left, right)):
        return
    unexpected = [row for row in left if row not in right][:3]
    missing = [row for row in right if row not in left][:3]
    raise AssertionError(
        f"{len(left)} rows for {len(right)}\nsurplus {unexpected}\nmissing {missing}"
    )


def _rows_match(left: tuple, right: tuple) -> bool:
    return all(
        (
            math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
            if isinstance(a, float) and b is not None
            else a == b
        )
        for a, b in zip(left, right, strict=True)
    )


def _sort_rows(rows) -> list[tuple]:
    def sort_key(value):
        if isinstance(value, float):
            return 1, float(f"{value:.6g}")
        if isinstance(value, (int, Decimal, str, date)):
            return 1, value
        return (0, "") if value is None else (1, repr(value))

    return sorted(map(tuple, rows), key=lambda row: [sort_key(value) for value in row])


def read_stored_lines(store: Store, table: str, subfolder: str = "") -> list[str]:
    """Read the lines of a stored text table directly from its part files."""
    files = [
        f
        for d in store.folders(table)
        for f in sorted(Path(d, subfolder).rglob("part-*"))
    ]
    return [line for file in files for line in file.read_text().splitlines()]


def backup(uuid: str, start: str, level: int = 0, **overrides) -> dict:
    """Build a backup history row, defaulting to a successful backup of instance 1."""
    defaults = {"instance_id": 1, "backup_tool": "mariabackup", "status": 0}
    return (
        defaults | {"uuid": uuid, "start_time": utc(start), "level": level} | overrides
    )


def make_booking(booking_id: int, created_at: str = "2024-01-05", **overrides) -> dict:
    """Build a booking row for instance 1."""
    return {
        "instance_id": 1,
        "booking_id": booking_id,
        "created_at": utc(created_at),
    } | overrides


def instance(instance_id: int = 1, **overrides) -> dict:
    """Build an instance row with defaults for the non-nullable columns only."""
    identifiers = {
        "host_name": f"db{instance_id}.example",
        "server_id": str(instance_id),
    }
    return (
        {"instance_id": instance_id, "cluster_id": 1, "auto_increment_step": 1}
        | identifiers
        | overrides
    )


def make_catalog_entry(
    name: str, columns: list[str], primary_key: list[str], **overrides
) -> dict:
    """Build a catalog row for instance 1 from a `schema.table` name."""
    schema_name, table_name = name.split(".")
    return {
        "instance_id": 1,
        "schema_name": schema_name,
        "table_name": table_name,
        "column_list": [{"name": column} for column in columns],
        "index_list": [
            {"name": "PRIMARY", "is_unique": True, "column_names": primary_key}
        ],
    } | overrides


def script(script_id: int, text: str, **overrides) -> dict:
    """Build a script row for instance 1. Submission times are one second apart, in ID order."""
    submitted_at = utc("2024-07-09") + timedelta(seconds=script_id)
    defaults = {
        "instance_id": 1,
        "default_schema": "shop",
        "dry_run": False,
        "ticket": "CHG-1",
    }
    return (
        defaults
        | {"script_id": script_id, "submitted_at": submitted_at, "script": text}
        | overrides
    )
