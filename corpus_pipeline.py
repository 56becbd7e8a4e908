"""A five-stage pipeline that converts raw documents into token IDs for training.

Each stage takes the Spark session, the previous stage's output, and the directory containing the
`documents`, `labels` and `benchmark` tables. All stages except the last preserve the input columns.
No stage rejects a document for having null or empty text, and empty input produces empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, size, struct, when

from opsight.llm import bpe
from opsight.llm.decontamination import drop_contaminated
from opsight.llm.frames import stage
from opsight.llm.minhash import drop_near_duplicates
from opsight.llm.pii import pseudonymize
from opsight.llm.queries import pii_key, read_table, toxicity_lexicon
from opsight.llm.toxicity import drop_toxic


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents flagged by the toxicity grammar, using a lexicon learned from the labels."""
    return drop_toxic(docs, toxicity_lexicon(spark, sf_dir))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document per near-duplicate cluster (5-word shingles, similarity >= 0.8)."""
    return drop_near_duplicates(docs, similarity=0.8, shingle_words=5)


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that share a 10-word n-gram with a benchmark item."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"), window=10)


def replace_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Pseudonymize PII and recompute `n_chars`, if present, for modified documents."""
    pseudonymized_df = pseudonymize(
        docs.select("text", struct("*").alias("row")), pii_key(spark)
    )
    row = col("row").withField("text", col("text"))
    if "n_chars" in docs.columns:
        length = F.length("text").cast(docs.schema["n_chars"].dataType)
        is_changed = size("pii_kinds") > 0
        row = row.withField(
            "n_chars", when(is_changed, length).otherwise(row["n_chars"])
        )
    return pseudonymized_df.select(row.alias("row")).select("row.*")


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add `n_tokens` and `token_ids` (packed little-endian uint32 values)."""
    return bpe.encode(docs)


STAGES = [
    ("toxicity", remove_toxic),
    ("minhash_near_dedup", remove_near_duplicates),
    ("benchmark_decontamination", remove_contaminated),
    ("pii", replace_personal_data),
    ("bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`, writing each output to the shared directory as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    for _, transform in STAGES:
        docs = stage(transform(spark, docs, sf_dir))
    return docs
