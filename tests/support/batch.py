"""Run the Spark jobs of parametrized tests concurrently.

On small tables a job spends most of its time in query planning, which uses a single core.
"""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import Future, ThreadPoolExecutor

from opsight.operators.ordered import HOT_ROWS_SETTING
from tests.support.tables import collect_sorted_rows

FLEETS = ["sample", "messy"]

_NUM_THREADS = 6


def run_selected(request, run_job: Callable) -> dict[tuple, Future]:
    """Call `run_job(spark, job, folder)` for each selected (`job`, `fleet_name`) test in the module.

    Return a future per case, holding (fleet tables, result columns, result rows) or the exception
    raised. The messy fleet runs with a low hot-key threshold to exercise skew handling.
    """
    spark = request.getfixturevalue("spark")
    fleets = {name: request.getfixturevalue(name) for name in FLEETS}

    def run_case(job, fleet_name: str) -> tuple:
        session = spark.newSession()
        tables = fleets[fleet_name]
        if fleet_name == "messy":
            session.conf.set(HOT_ROWS_SETTING, "3")
        result_df = run_job(session, job, tables.folder)
        return tables, result_df.columns, collect_sorted_rows(result_df)

    cases = [
        (test.callspec.params["job"], test.callspec.params["fleet_name"])
        for test in request.session.items
        if test.module is request.module and "fleet_name" in test.fixturenames
    ]
    with ThreadPoolExecutor(_NUM_THREADS) as pool:
        return {case: pool.submit(run_case, *case) for case in cases}
