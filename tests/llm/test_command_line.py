"""Test running corpus queries from the command line."""

from __future__ import annotations

from opsight import cli
from opsight.llm.queries import JOBS
from tests.llm.corpora import read_rows, get_table_folder


def test_saves_full_result_and_sets_exit_code(spark, out):
    arguments = ["--show", "0", "--save", out, "--fail-if", "contaminated"]
    assert (
        cli.main([*arguments, "benchmark_contamination", get_table_folder()], JOBS) == 1
    )
    assert spark.read.parquet(out).count() == len(read_rows("documents"))
