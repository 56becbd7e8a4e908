"""Jobs that parse schema dumps and load data through staging tables."""

from __future__ import annotations

import logging
from dataclasses import astuple, dataclass

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat_ws

from opsight.operators.capacity.catalog import TABLE
from opsight.operators.joins import salted_join
from opsight.operators.loads import dumps, migration, publishing
from opsight.operators.loads.publishing import DUMPED_TABLE_KEY
from opsight.operators.logs.lines import FILE_KEY
from opsight.session import run_concurrently, materialize, spool
from opsight.sources.files import Files
from opsight.sources.fleet import Fleet
from opsight.sources.layouts import Layout, build_text_layout
from opsight.sources.log_files import encode_file_name, load_log_lines, shortened_names
from opsight.sources.store import Store

_LOG = logging.getLogger(__name__)

_ROW_ORDER = ["instance_id", "file_name", "line_no", "tuple_no"]
_IMPORT_REPORT_SCHEMA = """
    table_name string, old_rows bigint, new_rows bigint, outcome string, published_rows bigint,
    saved_rows bigint"""


def dump_schema_catalog(
    spark: SparkSession, data_dir: str, *, out: str | None = None
) -> DataFrame:
    """Build the `columns` and `keys` tables from the table definitions in dumps."""
    store = Store(spark, out)
    ddl_df = materialize(
        dumps.extract_definition_lines(Fleet(spark, data_dir).tool_lines("dump"))
    )
    with store.transaction() as txn:
        txn.replace("columns", dumps.build_schema_catalog(ddl_df))
        txn.replace("keys", dumps.parse_key_columns(ddl_df))
    return store.read("columns")


def dump_row_load(
    spark: SparkSession, data_dir: str, *, out: str | None = None
) -> DataFrame:
    """Parse dump INSERTs into `rows`, partitioned by table. Malformed lines go to `quarantine`."""
    lines_df = Fleet(spark, data_dir).tool_lines("dump")
    store = Store(spark, out)
    parsed_df = materialize(dumps.parse_insert_rows(lines_df))
    with store.transaction() as txn:
        txn.replace("rows", parsed_df, Layout(by=["table_name"], order=_ROW_ORDER))
        txn.replace("quarantine", dumps.find_malformed_inserts(lines_df))
    return store.read("rows")


def dump_engine_migration(
    spark: SparkSession,
    logs: DataFrame | str,
    *,
    out: str | None = None,
    wide_from: int = migration.WIDE_COLUMN_MIN_LENGTH,
) -> DataFrame:
    """Rewrite a directory of dumps for the transactional engine and save them as text in `dumps`.

    Character columns of length `wide_from` or more are converted to text unless used in a key. Both
    cases are recorded in `column_log`. Unterminated definitions are left unchanged and listed in
    `unfinished`. File names too long for a directory name are shortened, with the mapping saved in
    `shortened_names`.
    """
    lines_df = materialize(load_log_lines(spark, logs))
    ddl_df = materialize(dumps.extract_definition_lines(lines_df))
    rewrite_plan_df = materialize(migration.plan_rewrites(ddl_df, wide_from))
    migrated_df = materialize(migration.rewrite_dump_lines(lines_df, rewrite_plan_df))
    with Store(spark, out).transaction() as txn:
        text_df = migrated_df.withColumns(
            {"file_name": encode_file_name(), "line": col("new_line")}
        )
        txn.replace("dumps", text_df, build_text_layout(by=FILE_KEY, order=["line_no"]))
        txn.replace("shortened_names", shortened_names(migrated_df))
        txn.replace(
            "column_log",
            rewrite_plan_df.dropna(subset=["column_name"]).drop("new_line"),
        )
        txn.replace(
            "unfinished",
            dumps.get_table_definitions(ddl_df).filter(~col("ends")).drop("ends"),
        )
    return migrated_df


def dump_import_publish(
    spark: SparkSession, data_dir: str, *, out: str | None = None
) -> DataFrame:
    """Load dumped tables into `staged`, skipping failed ones, then overwrite them in `published`.

    If a table's row count drops, its previous rows are backed up to `saved` and a warning is
    written to `transcript`.
    """
    fleet = Fleet(spark, data_dir)
    store = Store(spark, out)
    lines_df = fleet.tool_lines("dump")
    parsed_df = materialize(dumps.parse_insert_rows(lines_df))
    tables_df = publishing.get_dumped_tables(lines_df, fleet["catalog_tables"])
    decisions_df = spool(publishing.decide_publish_actions(tables_df, parsed_df))

    decision = col("decision")
    accepted_df = decisions_df.filter(decision != "failed").select(
        *DUMPED_TABLE_KEY, "schema_name"
    )
    valid_df = salted_join(
        parsed_df, accepted_df, DUMPED_TABLE_KEY, spread="line_no", how="inner"
    )
    staged_df = store.publish("staged", valid_df)
    shrunk_df = decisions_df.filter(decision == "saved_old").select(*TABLE)
    line = publishing.format_load_log_line(concat_ws(".", *TABLE), decision)
    with store.transaction() as txn:
        if "published" in store:
            published_df = store.read("published")
            backup_df = salted_join(
                published_df, shrunk_df, TABLE, spread="line_no", how="semi"
            )
            txn.upsert("saved", backup_df, TABLE)
        txn.delete("published", accepted_df.select(*TABLE))
        txn.append(
            "published", staged_df, Layout(order=[*TABLE, "line_no", "tuple_no"])
        )
        txn.replace(
            "transcript",
            decisions_df.withColumn("line", line),
            build_text_layout(order=TABLE),
        )
        txn.drop("staged")
    return decisions_df


@dataclass(frozen=True)
class _ImportResult:
    table_name: str
    old_rows: int | None
    new_rows: int | None
    outcome: str
    published_rows: int | None
    saved_rows: int | None


def parallel_table_import(
    spark: SparkSession,
    config: str,
    target: str,
    *,
    attempts: int = 3,
    discard_staging: bool = False,
) -> DataFrame:
    """Refresh the tables listed in a config file concurrently, using staging tables.

    Each config line holds a table name and its source directory, separated by whitespace. Each
    table has its own store at `<target>/tables/<name>` with `published`, `staging` and `saved`, so
    one failure does not affect other imports. The `transcript` is written to the `target` store.

    An import is rejected if `staging` is not empty. Pass `discard_staging` to drop rows left by an
    interrupted run.
    """
    source_dirs = _read_import_sources(Files(spark).read_text(config))

    def refresh_table(table_name: str) -> _ImportResult:
        store = Store(spark, f"{target}/tables/{table_name}")
        if discard_staging and "staging" in store:
            with store.transaction() as txn:
                txn.drop("staging")
        return _import_table(
            Fleet(spark, source_dirs[table_name]), table_name, store, attempts
        )

    rows = [
        astuple(result)
        for result in run_concurrently(spark, refresh_table, source_dirs)
    ]
    report_df = spark.createDataFrame(rows, _IMPORT_REPORT_SCHEMA)
    line = publishing.format_load_log_line(col("table_name"), col("outcome"))
    layout = build_text_layout(order=["table_name"])
    Store(spark, target).save("transcript", report_df.withColumn("line", line), layout)
    return report_df


def _read_import_sources(config_text: str) -> dict[str, str]:
    """Map tables to source directories. Raise on conflicts, as a table can have only one source."""
    source_dirs = {}
    for fields in (line.strip().split(maxsplit=1) for line in config_text.splitlines()):
        if len(fields) == 2 and not fields[0].startswith("#"):
            name, path = fields
            if source_dirs.setdefault(name, path) != path:
                raise ValueError(
                    f"{name} is to come from both {source_dirs[name]} and {path}"
                )
    return source_dirs


def _import_table(
    source: Fleet, table_name: str, store: Store, max_attempts: int
) -> _ImportResult:
    """Stage one table, compare row counts and swap it into `published`.

    The import is rejected if `staging` has rows, since they may belong to another run.
    """

    def count_rows(table: str) -> int | None:
        return store.read(table).count() if table in store else None

    old_rows, new_rows = count_rows("published"), None
    if count_rows("staging"):
        outcome = "refused"
    elif not _stage_table(source, table_name, store, max_attempts):
        outcome = "failed"
    else:
        new_rows = count_rows("staging")
        has_fewer_rows = old_rows is not None and new_rows < old_rows
        outcome = (
            "created"
            if old_rows is None
            else "saved_old" if has_fewer_rows else "replaced"
        )
        with store.transaction() as txn:
            if has_fewer_rows:
                txn.rename("published", "saved")
            txn.rename("staging", "published")
    published_rows = old_rows if new_rows is None else new_rows
    return _ImportResult(
        table_name, old_rows, new_rows, outcome, published_rows, count_rows("saved")
    )


def _stage_table(
    source: Fleet, table_name: str, store: Store, max_attempts: int
) -> bool:
    """Copy the source to `staging` and return True on success. Each attempt uses a new directory."""
    for attempt in range(1, max_attempts + 1):
        try:
            store.save("staging", source[table_name])
            return True
        except (PySparkException, Py4JJavaError) as error:
            reason = str(error).splitlines()[0]
            _LOG.warning(
                "attempt %d of %d to extract %s: %s",
                attempt,
                max_attempts,
                table_name,
                reason,
            )
    return False
