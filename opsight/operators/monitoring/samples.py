"""Helpers for polled samples. A *series* is one monitor run on one instance, ordered by time."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, max_by

from opsight.operators.ordered import OrderedGroups

SERIES_KEY = ["instance_id", "run_id"]
SAMPLE_KEY = [*SERIES_KEY, "sampled_at"]


def probe(samples: DataFrame, name: str) -> DataFrame:
    """Filter samples by probe name."""
    return samples.filter(col("probe") == name)


def get_latest_values(samples: DataFrame, column: str) -> DataFrame:
    """Return `column` from each instance's latest sample, even if the value is null."""
    return samples.groupBy("instance_id").agg(
        max_by(column, "sampled_at").alias(column)
    )


def group_in_time_order(samples: DataFrame) -> OrderedGroups:
    """Group samples into time-ordered series for window calculations."""
    return OrderedGroups.of(samples, SERIES_KEY, ["sampled_at"])
