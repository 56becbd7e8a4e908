"""Jobs that run each corpus operator on a data directory and return compact per-row results.

The directory contains `documents`, `labels`, `benchmark` and `embeddings` as `<table>.parquet`.
Models are trained only on documents outside a held-out fold, assigned by the CRC-32 of `doc_id`.
"""

from __future__ import annotations

import warnings

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array_join, col, crc32, length, lit, sha2, size

from opsight.llm import bpe, neighbours, sharding
from opsight.llm.columns import text_bytes
from opsight.llm.decontamination import find_contamination
from opsight.llm.language_id import identify_language, train_classifier
from opsight.llm.language_model import score_documents
from opsight.llm.minhash import near_duplicate_groups
from opsight.llm.pii import pseudonymize
from opsight.llm.substring_dedup import remove_duplicate_substrings
from opsight.llm.toxicity import Lexicon, score_toxicity
from opsight.llm.toxicity_training import learn_lexicon
from opsight.session import make_scratch_path

PII_KEY_SETTING = "spark.opsight.pii.secret"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the named Parquet table from `data_dir`."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def toxicity_lexicon(spark: SparkSession, data_dir: str) -> Lexicon:
    """Train a toxicity lexicon on the labelled documents, holding out one third."""
    labels = read_table(spark, data_dir, "labels").filter(~_in_fold(1, of=3))
    return learn_lexicon(read_table(spark, data_dir, "documents"), labels)


def pii_key(spark: SparkSession) -> str:
    """Return the session's pseudonymization key, or warn and fall back to a public trial key."""
    if key := spark.conf.get(PII_KEY_SETTING, None):
        return key
    warnings.warn(
        f"{PII_KEY_SETTING} is not set, so anyone can undo the pseudonyms", stacklevel=2
    )
    return "public trial key"


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score, predicted label and contributing clauses."""
    docs = read_table(spark, data_dir, "documents")
    scored = score_toxicity(docs, toxicity_lexicon(spark, data_dir))
    held_out = _in_fold(1, of=3).alias("held_out")
    return scored.select("doc_id", held_out, "score", "predicted", "clauses")


def suffix_array_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate substrings of 100+ bytes; return per-document counts and an output digest."""
    n_bytes = length(text_bytes()).cast("long")
    return remove_duplicate_substrings(
        read_table(spark, data_dir, "documents"), min_bytes=100
    ).select(
        "doc_id",
        n_bytes.alias("n_bytes"),
        (n_bytes - length("kept_bytes")).alias("n_removed"),
        size("removed_spans").cast("long").alias("n_spans"),
        sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count, with digests of its token ids and decoded text."""
    return bpe.encode_and_decode(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_tokens",
        sha2("token_ids", 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under a trigram model fit on 90% of the corpus."""
    scored = score_documents(
        read_table(spark, data_dir, "documents"), ~_in_fold(0, of=10)
    )
    metric_cols = ["n_tokens", "n_known", "train_tokens", "base_score", "score"]
    return scored.select(
        "doc_id", (~col("is_training")).alias("held_out"), *metric_cols
    )


def pii_pseudonyms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's pseudonymized text, with the count and types of replaced values."""
    pseudonymized = pseudonymize(
        read_table(spark, data_dir, "documents"), pii_key(spark)
    )
    return pseudonymized.select(
        "doc_id", "text", size("pii_kinds").alias("n_replaced"), "pii_kinds"
    )


def balanced_shards(
    spark: SparkSession, data_dir: str, *, map_folder: str | None = None
) -> DataFrame:
    """Assign documents to 24 shards balanced by byte size; `slot` is the position in the shard."""
    docs = read_table(spark, data_dir, "documents")
    slot_map = sharding.rebalance(
        docs, map_folder or make_scratch_path(spark), shards=24
    )
    assigned = sharding.assign_shards(docs, slot_map).select(
        "doc_id",
        sharding.record_size().alias("size"),
        crc32(text_bytes()).alias("text_crc32"),
        "shard",
        "virtual_slot",
    )
    return sharding.number_within_shards(assigned).select(
        "doc_id",
        "size",
        "text_crc32",
        lit("bytes").alias("law"),
        "shard",
        col("position").alias("slot"),
        lit(None).cast("int").alias("grown_shard"),
        "virtual_slot",
        lit(slot_map.version).alias("map_version"),
    )


def minhash_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster at 0.85 similarity and its `kept` flag."""
    groups = near_duplicate_groups(
        read_table(spark, data_dir, "documents"), similarity=0.85
    )
    return groups.drop("variant")


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words covered by benchmark 10-grams and summarize the matched items."""
    docs, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return find_contamination(docs, benchmark, window=10).select(
        "doc_id",
        "n_words",
        size("hit_words").cast("long").alias("n_hit"),
        size("item_ids").cast("long").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        (size("hit_words") > 0).alias("contaminated"),
    )


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out one third of the corpus from training."""
    docs = read_table(spark, data_dir, "documents")
    held_out = _in_fold(1, of=3)
    predictions = identify_language(docs, train_classifier(docs.filter(~held_out)))
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 20 neighbours by inner product for each `vec_id` divisible by 20."""
    vectors = read_table(spark, data_dir, "embeddings")
    index = neighbours.build_index(vectors, neighbours=20)
    return neighbours.search(
        index, vectors.filter(col("vec_id") % 20 == 0), neighbours=20
    )


JOBS = {
    job.__name__: job
    for job in (
        balanced_shards,
        benchmark_contamination,
        bpe_round_trip,
        language_model_scores,
        language_predictions,
        minhash_components,
        nearest_neighbours,
        pii_pseudonyms,
        suffix_array_dedup,
        toxicity_scores,
    )
}


def _in_fold(fold: int, of: int) -> Column:
    """Check whether `doc_id` hashes to the given fold. A null `doc_id` belongs to no fold."""
    return (crc32(col("doc_id").cast("string")) % of).eqNullSafe(fold)
