"""Tests for how dump and import jobs publish, back up and quarantine data."""

from __future__ import annotations

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException

from opsight.plans import loads
from opsight.sources.fleet import Fleet
from opsight.sources.store import Store
from tests.support.tables import (
    make_catalog_entry,
    create_df,
    make_line_rows,
    collect_sorted_rows,
    read_stored_lines,
    write_fleet,
)

# Synthetic dumps. One INSERT, one CREATE TABLE and the second file are deliberately truncated.
SHOP = [
    "CREATE TABLE `notes` (",
    "  `title` varchar(200) NOT NULL,",
    "  `body` varchar(300) COMMENT 'was char(300)',",
    "  `code` char(20),",
    "  KEY `by_title` (`title`(10))",
    ") ENGINE=MyISAM;",
    "INSERT INTO `notes` VALUES ('a),(b',NULL,''),('c','NULL',1);",
    "INSERT INTO `notes` VALUES ('cut",
    "CREATE TABLE `endless` (",
    "-- Dump completed on 2024-07-10",
]
CRM_DUMP_LINES = [
    "CREATE TABLE `tags` (",
    ") ENGINE=InnoDB;",
    "INSERT INTO `tags` VALUES (1);",
]
DUMPS = make_line_rows(SHOP, "shop.sql", kind="dump") + make_line_rows(
    CRM_DUMP_LINES, "crm.sql", kind="dump"
)


def test_rows_columns_and_keys_are_parsed_from_dumps(spark, tmp_path, out):
    data_dir = write_fleet(tmp_path, tool_lines=DUMPS)
    loads.dump_row_load(spark, data_dir, out=out)
    loads.dump_schema_catalog(spark, data_dir, out=out)

    store = Store(spark, out)
    notes_df = spark.read.parquet(f"{store.folders('rows')[0]}/table_name=notes")
    assert collect_sorted_rows(notes_df, "field_values") == [
        (["a),(b", None, ""],),
        (["c", "NULL", "1"],),
    ]
    assert collect_sorted_rows(store.read("quarantine"), "file_name", "line_no") == [
        ("shop.sql", 8)
    ]
    assert collect_sorted_rows(store.read("keys"), "key_name", "column_name") == [
        ("by_title", "title")
    ]


def test_dump_migration_is_idempotent(spark, out):
    lines_df = create_df(spark, "binlog_lines", make_line_rows(SHOP, "shop.sql"))
    loads.dump_engine_migration(spark, lines_df, out=out, wide_from=20)

    store, expected = Store(spark, out), list(SHOP)
    expected[2:4] = ["  `body` text COMMENT 'was char(300)',", "  `code` tinytext,"]
    expected[5] = ") ENGINE=InnoDB;"
    assert read_stored_lines(store, "dumps") == expected
    assert collect_sorted_rows(store.read("unfinished"), "table_name") == [("endless",)]
    assert collect_sorted_rows(
        store.read("column_log"), "column_name", "action", "key_uses"
    ) == [
        ("body", "replaced", []),
        ("code", "replaced", []),
        ("title", "skipped", ["INDEX:by_title:1"]),
    ]
    rerun_df = loads.dump_engine_migration(
        spark, store.folders("dumps")[0], wide_from=20
    )
    assert collect_sorted_rows(rerun_df, "line_no", "new_line") == list(
        enumerate(expected, 1)
    )


def test_long_dump_name_is_shortened_in_partition_path(spark, out):
    name = "雲" * 30 + ".sql"
    loads.dump_engine_migration(
        spark,
        create_df(spark, "binlog_lines", make_line_rows(CRM_DUMP_LINES, name)),
        out=out,
    )
    store = Store(spark, out)
    [(short_name, full_name)] = collect_sorted_rows(store.read("shortened_names"))
    assert full_name == name
    assert (
        read_stored_lines(store, "dumps", f"instance_id=1/file_name={short_name}")
        == CRM_DUMP_LINES
    )


def test_import_rejects_conflicting_sources_for_a_table(spark, tmp_path, out):
    (tmp_path / "import.conf").write_text("orders /one\norders /one \norders /other\n")
    with pytest.raises(ValueError, match="both /one and /other"):
        loads.parallel_table_import(spark, str(tmp_path / "import.conf"), out)


def test_only_complete_dumps_are_published(spark, tmp_path, out):
    catalog = [make_catalog_entry("shop.notes", ["title"], ["title"], table_rows=5)]
    data_dir = write_fleet(tmp_path, tool_lines=DUMPS, catalog_tables=catalog)
    for _ in range(2):
        loads.dump_import_publish(spark, data_dir, out=out)

    store = Store(spark, out)
    assert "staged" not in store
    assert set(
        collect_sorted_rows(spark.read.parquet(f"{out}/staged"), "table_name")
    ) == {("notes",)}
    assert (
        collect_sorted_rows(store.read("published"), "table_name") == [("notes",)] * 2
    )
    assert collect_sorted_rows(store.read("saved"), "table_name") == [("notes",)] * 2
    assert read_stored_lines(store, "transcript") == [
        "ERROR 1.crm.tags: failed (0 rows before, no rows loaded)",
        "WARNING 1.shop.notes: saved_old (5 rows before, 2 rows loaded)",
    ]


def test_parallel_import_reports_outcome_per_table(spark, tmp_path, out):
    table_names = ["busy", "fresh", "grown", "lost", "shrunk"]
    for name in set(table_names) - {"lost"}:
        pq.write_table(pa.table({"id": [7, 7, None]}), tmp_path / f"{name}.parquet")
    for name, row_count in {"busy": 1, "grown": 2, "lost": 4, "shrunk": 9}.items():
        Store(spark, f"{out}/tables/{name}").save("published", spark.range(row_count))
    Store(spark, f"{out}/tables/busy").save("staging", spark.range(1))
    config_path = tmp_path / "import.conf"
    entries = [
        "# a comment",
        "incomplete",
        *(f"{name} {tmp_path}" for name in table_names),
    ]
    config_path.write_text("\n".join(entries))

    assert collect_sorted_rows(
        loads.parallel_table_import(spark, str(config_path), out)
    ) == [
        ("busy", 1, None, "refused", 1, None),
        ("fresh", None, 3, "created", 3, None),
        ("grown", 2, 3, "replaced", 3, None),
        ("lost", 4, None, "failed", 4, None),
        ("shrunk", 9, 3, "saved_old", 3, 9),
    ]
    assert collect_sorted_rows(
        Store(spark, f"{out}/tables/shrunk").read("published")
    ) == [(None,), (7,), (7,)]
    assert len(read_stored_lines(Store(spark, out), "transcript")) == len(table_names)

    config_path.write_text(f"busy {tmp_path}")
    retry_report_df = loads.parallel_table_import(
        spark, str(config_path), out, discard_staging=True
    )
    assert collect_sorted_rows(retry_report_df) == [("busy", 1, 3, "replaced", 3, None)]


def test_failed_extract_is_retried(spark, tmp_path, out, monkeypatch):
    responses = [AnalysisException("the source is not there yet"), spark.range(2)]

    def flaky_getitem(_fleet, _name):
        if isinstance(response := responses.pop(0), Exception):
            raise response
        return response

    monkeypatch.setattr(Fleet, "__getitem__", flaky_getitem)
    (tmp_path / "import.conf").write_text(f"late {tmp_path}\n")
    report_df = loads.parallel_table_import(spark, str(tmp_path / "import.conf"), out)
    assert collect_sorted_rows(report_df, "outcome", "published_rows") == [
        ("created", 2)
    ]
