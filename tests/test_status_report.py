"""Tests that the status report processes saved samples in a single pass, regardless of content.

All dumps in this module are synthetic.
"""

from __future__ import annotations

import pytest
from pyspark.sql.functions import udf

from opsight.plans.engine_status import status_sample_report
from tests.support import tables

NOT_STARTED = "---TRANSACTION 1, not started\n"
IDLE = "---TRANSACTION 2, ACTIVE 4 sec\nMySQL thread id 7, OS thread handle 1, query id 9 web app\n"
RUNNING = f"{IDLE}SELECT 1\n--------\n"
SAMPLING = f"{IDLE}show engine innodb status\n--------\n"


def dump(second: int, body: str | None, **overrides) -> dict:
    sampled_at = tables.utc(f"2024-07-01 00:00:{second:02d}")
    return {"instance_id": 1, "sampled_at": sampled_at, "body": body} | overrides


@pytest.fixture(params=["ordinary", "hot"])
def either_size(request):
    if request.param == "hot":
        request.getfixturevalue("hot_groups")


def test_each_sample_is_read_once(spark, either_size):
    read_count = spark.sparkContext.accumulator(0)
    count_read = udf(lambda: read_count.add(1) or True, "boolean").asNondeterministic()
    dumps = tables.create_df(
        spark, "status_dumps", [dump(second, RUNNING) for second in range(6)]
    )
    report = status_sample_report(spark, dumps.filter(count_read()))
    assert tables.collect_sorted_rows(report, "sample_no") == [
        (number,) for number in range(1, 7)
    ]
    assert read_count.value == 6


@pytest.mark.parametrize("include_idle", [False, True])
def test_non_empty_samples_are_numbered_even_without_output_rows(
    spark, either_size, include_idle
):
    bodies = [None, "", "no blocks", NOT_STARTED, SAMPLING, IDLE, NOT_STARTED + RUNNING]
    rows = [dump(second, body) for second, body in enumerate(bodies)] * 2 + [
        dump(7, RUNNING, instance_id=None),
        dump(7, RUNNING, instance_id=2, sampled_at=None),
        dump(7, RUNNING, instance_id=2),
        dump(7, RUNNING.replace("SELECT 1", "SELECT 2"), instance_id=2),
    ]
    dumps = tables.create_df(spark, "status_dumps", rows)
    report = status_sample_report(spark, dumps, include_idle=include_idle)
    expected_idle = [(1, 4, 1, None)] if include_idle else []
    expected_running = [
        (1, 5, 2, "SELECT 1"),
        (2, 2, 1, "SELECT 1"),
        (2, 2, 1, "SELECT 2"),
    ]
    actual = tables.collect_sorted_rows(
        report, "instance_id", "sample_no", "block_no", "query_text"
    )
    assert actual == expected_idle + expected_running


@pytest.mark.parametrize("bodies", [[], [None, ""]])
def test_report_is_empty_when_no_sample_has_a_body(spark, bodies):
    dumps = tables.create_df(
        spark, "status_dumps", [dump(*args) for args in enumerate(bodies)]
    )
    assert status_sample_report(spark, dumps, include_idle=True).isEmpty()
