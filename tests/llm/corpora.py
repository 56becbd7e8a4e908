"""Helpers for building small test corpora. All text here is synthetic."""

from __future__ import annotations

import os
import random

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

# Column names that collide with those the operators create.
CONFLICTING_COLUMNS = (
    """bucket clauses component component_id count data digest hit_words item_ids kept
    kept_bytes lang_pred n_tokens n_words node pii_kinds position predicted removed_spans role row
    score shard start token_ids toxic variant virtual_slot""".split()
)


def get_table_folder(scale: str = "sf0.01") -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def read_rows(table_name: str, scale: str = "sf0.01") -> list[dict]:
    return pq.read_table(f"{get_table_folder(scale)}/{table_name}.parquet").to_pylist()


def random_text(seed: int, num_words: int, vocabulary: int = 5000) -> str:
    """Generate random words, deterministic for a given seed."""
    rng = random.Random(str(seed))
    digits_to_letters = str.maketrans("0123456789", "aeioukmnrs")
    return " ".join(
        str(rng.randrange(vocabulary)).translate(digits_to_letters)
        for _ in range(num_words)
    )


def make_edge_case_rows() -> list[tuple[int | None, str | None]]:
    """Return edge cases: nulls; empty, blank and very long texts; duplicate texts, rows and IDs."""
    duplicate_text = random_text(1, 60)
    return [
        (1, None),
        (2, ""),
        (3, " \t\r\n"),
        (4, duplicate_text),
        (4, duplicate_text),
        (5, duplicate_text),
        (6, random_text(2, 40)),
        (6, random_text(3, 40)),
        (None, random_text(4, 40)),
        (None, None),
        (-7, "Ünïcödé 漢字 🙂 \x00 " * 20),
        (2**62, random_text(5, 60_000)),
    ]


def create_docs_df(
    spark: SparkSession, rows: list[tuple], id_col: str = "doc_id"
) -> DataFrame:
    """Create a DataFrame with multiple partitions from (id, text) tuples."""
    ids, texts = zip(*rows) if rows else ([], [])
    table = pa.table(
        {id_col: pa.array(ids, pa.int64()), "text": pa.array(texts, pa.string())}
    )
    return spark.createDataFrame(table).repartition(3)


def with_conflicting_columns(docs: DataFrame) -> DataFrame:
    return docs.withColumns({name: lit("mine") for name in CONFLICTING_COLUMNS})


def collect_by_id(df: DataFrame) -> dict:
    return {row.doc_id: row for row in df.collect()}
