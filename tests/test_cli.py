"""Tests for the command-line interface."""

from __future__ import annotations

import json
from datetime import date
from pathlib import Path

import pytest

from opsight import cli
from tests.support.tables import backup, instance, collect_sorted_rows, utc, write_fleet

NOW = utc("2030-05-06 07:08:09")


def parse_args(*arguments: str):
    return cli.build_parser(NOW).parse_args(arguments)


def test_readme_lists_every_job():
    readme = (
        Path(__file__).parent.parent.joinpath("README.md").read_text(encoding="utf-8")
    )
    assert [name for name in cli.JOBS if f"| `{name}` |" not in readme] == []


def test_now_and_today_default_to_current_time():
    assert parse_args("backup_expire_purge", "data").now == NOW
    assert parse_args("backup_smart_purge", "data").today == NOW.date()
    assert parse_args(
        "backup_smart_purge", "data", "--today", "2024-07-01"
    ).today == date(2024, 7, 1)


def test_point_in_time_restore_requires_a_target():
    with pytest.raises(SystemExit):
        parse_args("point_in_time_restore", "data")


def test_main_prints_and_saves_result_and_sets_exit_code(spark, tmp_path, out, capsys):
    history = [backup("full", "2024-07-01", end_time=utc("2024-07-01 01:00:00"))]
    data_dir = write_fleet(tmp_path, instances=[instance()], backup_history=history)
    check_args = [
        "--fail-if",
        "backup_kind = 'full' AND status = 'ERROR'",
        "backup_freshness_check",
    ]

    assert (
        cli.main(["--save", out, *check_args, data_dir, "--today", "2024-07-02"]) == 0
    )
    assert "YESTERDAY" in capsys.readouterr().out
    assert ("full", "YESTERDAY") in collect_sorted_rows(
        spark.read.parquet(out), "backup_kind", "label"
    )
    assert cli.main([*check_args, data_dir, "--today", "2024-07-03"]) == 1
