"""End-to-end tests for the five-stage pipeline. The insult and IP address are synthetic."""

from __future__ import annotations

import pytest
from pyspark.sql.functions import col, length

import corpus_pipeline
from opsight.llm import bpe
from opsight.llm.frames import stage
from tests.llm.corpora import (
    create_docs_df,
    make_edge_case_rows,
    random_text,
    with_conflicting_columns,
)

IP_ADDRESS = "10.0.0.1"
INJECTED_ROWS = [
    (10, f"{random_text(10, 200)} you are an idiot"),
    (11, random_text(10, 200)),
    (12, f"{random_text(10, 200)} indeed"),
    (13, f"{random_text(13, 50)} {random_text(99, 10)}"),
    (14, f"{random_text(14, 50)} {IP_ADDRESS}"),
]


@pytest.fixture
def folder_with(spark, out):
    def write_input_tables(rows: list[tuple]) -> str:
        docs_df = with_conflicting_columns(create_docs_df(spark, rows)).withColumn(
            "n_chars", length("text").cast("long")
        )
        docs_df.write.parquet(f"{out}/documents.parquet")
        create_docs_df(spark, [(1, random_text(99, 30))], "item_id").write.parquet(
            f"{out}/benchmark.parquet"
        )
        labels_df = docs_df.select(
            "doc_id", (col("doc_id") == 10).cast("int").alias("toxic")
        )
        labels_df.write.parquet(f"{out}/labels.parquet")
        return out

    return write_input_tables


def test_each_stage_processes_previous_stage_output(spark, folder_with):
    input_dir = folder_with(make_edge_case_rows() + INJECTED_ROWS)
    docs_df, affected_ids = spark.read.parquet(f"{input_dir}/documents.parquet"), []
    for _, transform in corpus_pipeline.STAGES[:-1]:
        output_df = stage(transform(spark, docs_df, input_dir))
        assert output_df.dtypes == docs_df.dtypes
        affected_ids.append(
            sorted(row.doc_id for row in docs_df.exceptAll(output_df).collect())
        )
        docs_df = output_df
    assert affected_ids == [[10], [4, 5, 12], [13], [14]]
    results = bpe.decode(
        corpus_pipeline.STAGES[-1][1](spark, docs_df, input_dir)
    ).collect()
    assert len(results) == len(make_edge_case_rows() + INJECTED_ROWS) - 5
    for row in results:
        assert row.decoded == (row.text or "") and IP_ADDRESS not in row.decoded
        assert len(row.decoded) == (row.n_chars or 0)


def test_handles_empty_input(spark, folder_with):
    result_df = corpus_pipeline.run(spark, folder_with([]))
    assert result_df.collect() == [] and "token_ids" in result_df.columns
