"""A job's output directory: named tables with atomic multi-table commits.

Spark writes every change to a new directory, `<root>/<table>/written=<commit>/`. A small numbered
manifest in `<root>/_commits/` then lists the paths that make up each table, and readers use the
latest manifest. A run that fails midway therefore has no effect.

The listed paths contain exactly a table's rows, so any Parquet reader can use them. Deletes are
copy-on-write: files with matching rows are removed from the manifest and their remaining rows are
rewritten; other files are untouched. Files are never overwritten or physically deleted.
`Store.unused_folders` lists the directories that can be cleaned up.
"""

from __future__ import annotations

import copy
import json
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import asdict
from functools import reduce
from itertools import accumulate
from typing import Any
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from opsight.functions.text import is_among
from opsight.session import (
    run_concurrently,
    configure_bulk_listing,
    make_scratch_path,
    spool,
)
from opsight.sources.files import Files
from opsight.sources.layouts import SOURCE_FILE_COLUMN, Layout

_WRITE_DIR_PREFIX = "written="


class Store:
    """Reads the tables in a directory and modifies them through `transaction`.

    `root` defaults to a new directory under the session's shared scratch directory. If two writers
    start from the same commit, the second to commit fails with `FileExistsError`.
    """

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = spark
        self.root = (root or make_scratch_path(spark)).rstrip("/")
        self._files = Files(spark)
        self._state = self._newest_commit()
        self._scans: dict[str, DataFrame] = {}

    def __contains__(self, name: str) -> bool:
        return name in self._state["tables"]

    def note(self, key: str, default: Any = None) -> Any:
        """Return a metadata value saved by an earlier transaction."""
        return self._state["notes"].get(key, default)

    def folders(self, name: str) -> list[str]:
        """Return a table's data directories, oldest first. May include files after a delete."""
        return [f"{self.root}/{path}" for path in self._table(name)["data"]]

    def read(
        self, name: str, default_schema: StructType | str | None = None
    ) -> DataFrame:
        """Read the table's current snapshot; later commits do not affect the returned DataFrame.

        If `default_schema` is given, a missing table is returned as an empty DataFrame.
        """
        if name not in self and default_schema is not None:
            return create_empty_df(self.spark, default_schema)
        return self._scan(name).drop(SOURCE_FILE_COLUMN)

    @contextmanager
    def transaction(self) -> Iterator[Transaction]:
        """Stage changes and commit them atomically when the block exits without an error."""
        txn = Transaction(self._state)
        yield txn
        run_concurrently(
            self.spark, lambda name: self._write(txn, name), txn.rows | txn.keys
        )
        self._files.create_text(self._commit_file(txn.number), json.dumps(txn.state))
        tables = txn.state["tables"]
        self._scans = {
            n: self._scans[n] for n in self._scans if tables.get(n) == self._table(n)
        }
        self._state = txn.state

    def save(self, name: str, df: DataFrame, layout: Layout = Layout()) -> None:
        """Overwrite one table. Saving a table's own rows compacts its small files."""
        with self.transaction() as txn:
            txn.replace(name, df, layout)

    def publish(self, name: str, df: DataFrame, layout: Layout = Layout()) -> DataFrame:
        """Overwrite one table and read it back."""
        self.save(name, df, layout)
        return self.read(name)

    def seed(self, name: str, df: DataFrame, layout: Layout = Layout()) -> DataFrame:
        """Read the table, initializing it from `df` if it does not exist."""
        return self.read(name) if name in self else self.publish(name, df, layout)

    def unused_folders(self) -> list[str]:
        """List directories left by old versions and failed runs. Use only with no active writer."""
        tables = self._state["tables"].values()
        active_dirs = {
            _get_path_prefixes(path)[1] for table in tables for path in table["data"]
        }
        return [
            f"{self.root}/{table}/{version}"
            for table in self._files.names(self.root)
            for version in self._files.names(f"{self.root}/{table}")
            if version.startswith(_WRITE_DIR_PREFIX)
            and f"{table}/{version}" not in active_dirs
        ]

    def _table(self, name: str) -> dict:
        if name not in self:
            raise KeyError(
                f"{self.root} has no table {name}, only {sorted(self._state['tables'])}"
            )
        return self._state["tables"][name]

    def _scan(self, name: str) -> DataFrame:
        """Read the table with `SOURCE_FILE_COLUMN`. Files are listed once per table version."""
        if name not in self._scans:
            table = self._table(name)
            schema = StructType.fromJson(table["schema"])
            layout = Layout(**table["layout"])
            if not table["data"]:
                return create_empty_df(
                    self.spark, schema.add(SOURCE_FILE_COLUMN, "string")
                )
            configure_bulk_listing(self.spark)
            reader = self.spark.read.options(basePath=f"{self.root}/{table['parent']}")
            self._scans[name] = layout.read(reader, self.folders(name), schema)
        return self._scans[name]

    def _write(self, txn: Transaction, name: str) -> None:
        """Write a table's new rows, plus the remaining rows of any files affected by deletes."""
        table = txn.state["tables"][name]
        dfs = [txn.rows[name]] if name in txn.rows else []
        if name in txn.keys and _keys_match_partitions(table, txn.keys[name]):
            table["data"] = self._other_subfolders(table, txn.keys[name])
        elif name in txn.keys:
            keys_df = spool(txn.keys[name])
            table_df = self._scan(name)
            if affected_files := _find_files_with_keys(table_df, keys_df):
                affected_df = table_df.filter(
                    is_among(SOURCE_FILE_COLUMN, affected_files)
                ).drop(SOURCE_FILE_COLUMN)
                dfs.append(
                    affected_df.join(keys_df, keys_df.columns, "left_anti").to(
                        affected_df.schema
                    )
                )
                files = _to_relative_paths(table, table_df.inputFiles())
                table["data"] = _exclude_paths(
                    table, files, _to_relative_paths(table, affected_files)
                )
        if dfs:
            folder = f"{table['parent']}/{_WRITE_DIR_PREFIX}{txn.label}"
            layout = Layout(**table["layout"])
            layout.write(reduce(DataFrame.unionByName, dfs), f"{self.root}/{folder}")
            table["data"].append(folder)

    def _other_subfolders(self, table: dict, keys_df: DataFrame) -> list[str]:
        """Return the table's paths, excluding the partitions that match the keys.

        No files are opened, and only the ancestor directories of those partitions are listed.
        """
        layout, paths = Layout(**table["layout"]), table["data"]
        to_drop = layout.subfolders(keys_df)
        ancestors = {
            folder
            for name in to_drop
            for folder in ["", *_get_path_prefixes(name)[:-1]]
        }

        def get_partition(path: str) -> str:
            return unquote("/".join(path.split("/")[2 : 2 + len(layout.by)]))

        for depth, column in enumerate(layout.by, 1):
            parents = {
                p
                for p in paths
                if p.count("/") == depth and get_partition(p) in ancestors
            }
            other_paths = [path for path in paths if path not in parents]
            paths = other_paths + self._files.subfolders(self.root, parents, column)
        return _exclude_paths(
            table, paths, [path for path in paths if get_partition(path) in to_drop]
        )

    def _commit_file(self, version: int) -> str:
        return f"{self.root}/_commits/{version:010d}.json"

    def _newest_commit(self) -> dict:
        """Load the latest commit using exponential search, as commit numbers have no gaps."""
        latest, step = 0, 1
        while step:
            found = self._files.exists(self._commit_file(latest + step))
            latest, step = (latest + step, step * 2) if found else (latest, step // 2)
        if latest == 0:
            return {"commit": 0, "tables": {}, "notes": {}}
        return json.loads(self._files.read_text(self._commit_file(latest)))


class Transaction:
    """Staged changes for one commit: per table, new `rows` and at most one set of delete `keys`."""

    def __init__(self, previous: dict):
        self.number = previous["commit"] + 1
        self.label = f"{self.number:010d}-{uuid.uuid4().hex[:8]}"
        self.state = copy.deepcopy(previous) | {"commit": self.number}
        self.rows: dict[str, DataFrame] = {}
        self.keys: dict[str, DataFrame] = {}
        self._tables = self.state["tables"]

    def replace(self, name: str, df: DataFrame, layout: Layout = Layout()) -> None:
        """Overwrite the table with the given rows."""
        self.drop(name)
        self.append(name, df, layout)

    def append(self, name: str, df: DataFrame, layout: Layout = Layout()) -> None:
        """Append rows to a table. `layout` applies only if this creates the table."""
        if name in self.rows:
            df = self.rows[name].unionByName(df)
        if name in self._tables:
            layout = Layout(**self._tables[name]["layout"])
        schema = StructType([df.schema[column] for column in layout.stored_columns(df)])
        table = self._tables.setdefault(
            name,
            {
                "schema": schema.jsonValue(),
                "layout": asdict(layout),
                "parent": name,
                "data": [],
            },
        )
        if column_types(schema) != column_types(StructType.fromJson(table["schema"])):
            raise ValueError(
                f"{schema.simpleString()} does not fit the stored table {name}"
            )
        self.rows[name] = df

    def delete(self, name: str, keys_df: DataFrame) -> None:
        """Delete previously committed rows that match a row of `keys_df` on all of its columns."""
        if self._tables.get(name, {}).get("data"):
            self.keys[name] = keys_df

    def upsert(
        self,
        name: str,
        df: DataFrame,
        key_cols: Sequence[str],
        layout: Layout = Layout(),
    ) -> None:
        """Insert the rows, replacing all previously committed rows that match on `key_cols`."""
        self.delete(name, df.select(*key_cols).distinct())
        self.append(name, df, layout)

    def rename(self, name: str, new_name: str) -> None:
        """Rename a table, replacing any table with the new name. No files are moved."""
        self._tables[new_name] = self._tables.pop(name)

    def drop(self, name: str) -> None:
        """Drop a table from the manifest if it exists, along with its staged changes."""
        for mapping in (self._tables, self.rows, self.keys):
            mapping.pop(name, None)

    def note(self, key: str, default: Any = None) -> Any:
        """Return a metadata value, including this transaction's uncommitted changes."""
        return self.state["notes"].get(key, default)

    def set_note(self, key: str, value: Any) -> None:
        """Save a small JSON-serializable value in the commit metadata."""
        self.state["notes"][key] = value


def column_types(schema: StructType) -> dict[str, str]:
    """Map column names to types, for comparing schemas regardless of order and nullability."""
    return {field.name: field.dataType.simpleString() for field in schema}


def create_empty_df(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Create a DataFrame that the optimizer knows is empty, so joins with it are eliminated."""
    fields = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    null_cols = [lit(None).cast(field.dataType).alias(field.name) for field in fields]
    return spark.range(0).select(*null_cols).limit(0)


def _keys_match_partitions(table: dict, keys_df: DataFrame) -> bool:
    """Return whether each key identifies one entire Parquet partition of the table."""
    layout = Layout(**table["layout"])
    types = column_types(StructType.fromJson(table["schema"]))
    partition_types = {name: types[name] for name in layout.by}
    return (
        layout.format == "parquet" and column_types(keys_df.schema) == partition_types
    )


def _find_files_with_keys(table_df: DataFrame, keys_df: DataFrame) -> list[str]:
    """Find files containing any of the keys, pruning partitions and files by the keys' min/max."""
    aggs = [
        agg(name).cast("string") for name in keys_df.columns for agg in (F.min, F.max)
    ]
    bounds = keys_df.agg(*aggs).first()
    if None in bounds:
        return []
    for field, low, high in zip(keys_df.schema, bounds[::2], bounds[1::2]):
        typed_bounds = (lit(bound).cast(field.dataType) for bound in (low, high))
        table_df = table_df.filter(col(field.name).between(*typed_bounds))
    files_df = (
        table_df.join(keys_df, keys_df.columns, "left_semi")
        .select(SOURCE_FILE_COLUMN)
        .distinct()
    )
    return [url for (url,) in files_df.collect()]


def _to_relative_paths(table: dict, urls: list[str]) -> list[str]:
    """Convert a table's file URLs to paths relative to the store root."""
    return [
        "/".join(unquote(url).split("/")[-len(table["layout"]["by"]) - 3 :])
        for url in urls
    ]


def _exclude_paths(table: dict, paths: list[str], removed: list[str]) -> list[str]:
    """Return the fewest paths, within the table's current ones, covering `paths` minus `removed`."""
    current = set(table["data"])
    affected = {p for path in removed for p in _get_path_prefixes(path)}
    retained = set()
    for prefixes in map(_get_path_prefixes, paths):
        start = next(
            depth for depth, prefix in enumerate(prefixes) if prefix in current
        )
        retained.update(
            [prefix for prefix in prefixes[start:] if prefix not in affected][:1]
        )
    return sorted(retained)


def _get_path_prefixes(path: str) -> list[str]:
    """Return a relative path's ancestors, outermost first, followed by the path itself."""
    return list(accumulate(path.split("/"), "{}/{}".format))
