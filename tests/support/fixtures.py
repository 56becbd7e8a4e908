"""The Spark session and the data sets that tests run on."""

from __future__ import annotations

import os
from contextlib import contextmanager

import pytest

from opsight.operators.ordered import HOT_ROWS_SETTING
from opsight.session import build_session
from opsight.sources.files import Files
from tests.support.messy_fleet import messy_fleet
from tests.support.tables import Tables, write_fleet

# Tests run many small queries, so they gain from a quick compiler and from small memory pages.
_SPARK_CONF = {
    "spark.sql.shuffle.partitions": "8",
    "spark.driver.memory": "4g",
    "spark.driver.extraJavaOptions": (
        "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC -Xmn512m"
    ),
    "spark.buffer.pageSize": "1m",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.ui.retainedExecutions": "10",
}


class SimulatedStop(Exception):
    """The end of a process that a test has staged."""


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[*]", _SPARK_CONF)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def sample() -> Tables:
    """The sample fleet."""
    return Tables(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01"))


@pytest.fixture(scope="session")
def messy(spark, tmp_path_factory) -> Tables:
    """The made-up fleet. Set MESSY_SEED to try another one."""
    rows = messy_fleet(int(os.environ.get("MESSY_SEED", "1")))
    return Tables(write_fleet(tmp_path_factory.mktemp("messy"), **rows))


@pytest.fixture
def hot_groups(spark):
    """Treat all but the smallest groups as hot, so that they are cut into blocks."""
    spark.conf.set(HOT_ROWS_SETTING, "3")
    yield
    spark.conf.unset(HOT_ROWS_SETTING)


@pytest.fixture(params=["sample", "messy"])
def fleet(request) -> Tables:
    """The sample tables, and then the made-up fleet with its groups taken to be hot."""
    if request.param == "messy":
        request.getfixturevalue("hot_groups")
    return request.getfixturevalue(request.param)


@pytest.fixture
def out(tmp_path) -> str:
    """An output folder that does not exist yet."""
    return str(tmp_path / "out")


@contextmanager
def stopped_before_commit_of(table: str | None):
    """Expect the job in the block to die with its files written, just as it commits the table.

    With None, it dies at its first commit.
    """
    create_text = Files.create_text

    def stop(files: Files, path: str, text: str) -> None:
        if table is None or f'"{table}"' in text:
            raise SimulatedStop
        create_text(files, path, text)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(Exception) as caught:
        patch.setattr(Files, "create_text", stop)
        yield
    assert SimulatedStop.__name__ in f"{caught.typename} {caught.value}"
