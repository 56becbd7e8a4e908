"""Helpers for inspecting a Spark job's physical plans and per-stage task counts."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

import pytest
from pyspark.sql import DataFrame


def get_broadcast_columns(df: DataFrame) -> set[str]:
    """Return the columns broadcast in the initial plan, before runtime statistics are available."""
    return get_exchange_columns(df, "BroadcastExchange")


def get_exchange_columns(df: DataFrame, exchange_type: str) -> set[str]:
    """Return the columns of all exchanges of the given type in the initial physical plan."""
    columns = set()
    nodes = [df._jdf.queryExecution().executedPlan()]
    while nodes:
        node = nodes.pop()
        if node.nodeName() == "AdaptiveSparkPlan":
            nodes.append(node.initialPlan())
        if node.nodeName() == exchange_type:
            columns.update(node.schema().fieldNames())
        children = node.children()
        nodes.extend(children.apply(i) for i in range(children.size()))
    return columns


@contextmanager
def computed_frames(spark) -> Iterator[list[tuple[set[str], list[str]]]]:
    """Record the broadcast columns and input files of each write or checkpoint in the block."""
    captured, df_class = [], type(spark.range(0))

    def spy_on(method):
        def wrapper(df: DataFrame):
            captured.append((get_broadcast_columns(df), df.inputFiles()))
            return method(df)

        return wrapper

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(df_class, "write", property(spy_on(df_class.write.fget)))
        patch.setattr(df_class, "checkpoint", spy_on(df_class.checkpoint))
        yield captured


def get_job_broadcast_columns(spark, job, *args) -> set[str]:
    """Run a job and return the broadcast columns of its result, writes and checkpoints."""
    with computed_frames(spark) as captured:
        result_df = job(spark, *args)
    return get_broadcast_columns(result_df).union(*(columns for columns, _ in captured))


@contextmanager
def stage_widths(spark) -> Iterator[list[int]]:
    """Yield a list populated on exit with the task count of each stage started in the block."""
    sc = spark.sparkContext
    job_group_id = uuid.uuid4().hex
    task_counts = []
    sc.setLocalProperty("spark.jobGroup.id", job_group_id)
    try:
        yield task_counts
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    for job_id in tracker.getJobIdsForGroup(job_group_id):
        stages = map(tracker.getStageInfo, tracker.getJobInfo(job_id).stageIds)
        task_counts.extend(stage.numTasks for stage in stages if stage)
