"""Tests for text logs, status files, directory listings and the shared checkpoint directory."""

from __future__ import annotations

import gzip
from datetime import date
from pathlib import Path
from unittest.mock import Mock

import pytest

from opsight import session
from opsight.plans.capacity import folder_listing
from opsight.plans.logs import log_file_ingest
from opsight.sources import log_files
from opsight.sources.fleet import Fleet
from opsight.sources.log_files import read_log_folder, write_log_folder
from opsight.sources.status_files import read_status_folder, write_status_folder
from tests.support.tables import (
    assert_same_rows,
    create_df,
    make_line_rows,
    collect_sorted_rows,
    utc,
)

EDGE_CASE_LINES = ["", "same", "same", "  padded\t", "carriage\rreturn", "雲 🎫", ""]


def write_file(path: Path, content: bytes) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes(content)


@pytest.fixture
def small_splits(spark):
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")
    yield
    spark.conf.unset("spark.sql.files.maxPartitionBytes")


def test_line_numbers_do_not_depend_on_splits_or_compression(
    spark, tmp_path, small_splits
):
    lines = [*EDGE_CASE_LINES, *(f"line {number}" for number in range(10_000))]
    text = "".join(f"{line}\n" for line in lines).encode()
    write_file(tmp_path / "7" / "general log+1.log", text)
    write_file(tmp_path / "7" / "general log+1.log.gz", gzip.compress(text))
    write_file(tmp_path / "8" / "general.log.gz", gzip.compress(text))
    write_file(tmp_path / "8" / "_still_copying", text)
    write_file(tmp_path / "notes.txt", b"outside any instance\n")

    files = [(7, "general log+1.log"), (8, "general.log")]
    expected = [(*file, *line) for file in files for line in enumerate(lines, 1)]
    assert_same_rows(log_file_ingest(spark, str(tmp_path)), expected)


@pytest.mark.parametrize("compression", ["none", "gzip"])
def test_edge_case_file_names_round_trip(spark, out, compression):
    names = [
        "db.000001",
        "_hidden",
        "a/b c%20+=.gz",
        "",
        "Ünï",
        "x@listed1",
        "雲" * 99,
        "雲" * 100,
    ]
    rows = [
        row
        for name in names
        for row in make_line_rows(EDGE_CASE_LINES, name, instance_id=-3)
    ]
    write_log_folder(
        create_df(spark, "binlog_lines", rows[::-1] + rows[:5]), out, compression
    )
    assert_same_rows(
        read_log_folder(spark, out), create_df(spark, "binlog_lines", rows)
    )


def test_edge_case_lines_round_trip(spark, out, monkeypatch):
    monkeypatch.setattr(log_files, "LINES_PER_STRETCH", 4)
    bom_rows = make_line_rows(["\ufeffstarts with a mark"] * 6, "marked")
    special_char_rows = make_line_rows(
        [*EDGE_CASE_LINES, "NULL", "two\nlines \\n 'quoted'", "1\t'looks listed'"],
        "a\tb",
    )
    df = create_df(
        spark,
        "binlog_lines",
        bom_rows
        + special_char_rows
        + make_line_rows(EDGE_CASE_LINES * 2, "gaps")[1::2],
    )
    write_log_folder(df, out)
    assert_same_rows(read_log_folder(spark, out), df)


def test_only_requested_logs_are_opened(spark, out):
    df = create_df(
        spark,
        "binlog_lines",
        make_line_rows(["a"], "雲" * 99) + make_line_rows(["b"], "db.2"),
    )
    write_log_folder(df, out)
    # This file is intentionally corrupt: opening it would fail the job.
    write_file(Path(out, "1", "db.1.gz"), b"not compressed")
    assert_same_rows(
        read_log_folder(spark, out, df.select("instance_id", "file_name")), df
    )


def test_dump_containing_sample_delimiter_round_trips(spark, out):
    body = (
        "-- sampled at one\nA\n-- sampled at noon\n>>-- sampled at B\r>-- sampled at "
    )
    dump = {"instance_id": 1, "sampled_at": utc("2024-07-10"), "body": body}
    write_status_folder(create_df(spark, "status_dumps", [dump]), out)
    assert collect_sorted_rows(read_status_folder(spark, out), "body") == [(body,)]


def test_status_samples_round_trip(spark, messy, out):
    dumps = Fleet(spark, messy.folder)["status_dumps"]
    write_status_folder(dumps, out)
    assert_same_rows(read_status_folder(spark, out), dumps.fillna({"body": ""}))


def test_relisting_a_day_overwrites_only_that_day(spark, tmp_path, out):
    servers_dir, path = tmp_path / "servers", "data/shop/a#P#p1.ibd"
    for day, size in [(1, 10), (2, 20), (2, 30)]:
        write_file(servers_dir / "4" / path, bytes(size))
        listings = folder_listing(
            spark, str(servers_dir), out=out, today=date(2024, 7, day)
        )
    assert collect_sorted_rows(
        listings, "instance_id", "listed_on", "path", "size_bytes"
    ) == [
        (4, date(2024, 7, 1), path, 10),
        (4, date(2024, 7, 2), path, 30),
    ]


def mock_cluster_session(checkpoint_dir: str | None) -> Mock:
    spark = Mock()
    spark.conf.get.return_value = checkpoint_dir
    spark.sparkContext.master = "yarn"
    spark.sparkContext.getCheckpointDir.return_value = None
    return spark


def test_cluster_uses_configured_checkpoint_dir():
    assert session.make_scratch_path(
        mock_cluster_session("hdfs:///shared/")
    ).startswith("hdfs:///shared/")


def test_cluster_never_falls_back_to_local_checkpoint_dir():
    with pytest.raises(ValueError, match=session.CHECKPOINT_SETTING):
        session.get_checkpoint_dir(mock_cluster_session(None))
