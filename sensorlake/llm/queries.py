"""Queries that run the operators with production settings on a directory of Parquet tables.

The directory contains `documents` (doc_id, text, lang, source, n_chars), `labels` (doc_id, quality, toxic) and
`benchmark` (item_id, text), each stored as `<name>.parquet`.
"""

from __future__ import annotations

import os
import warnings

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, crc32, lit, octet_length, size, when

from sensorlake.llm import (
    decontamination,
    jaccard,
    mixing,
    passages,
    pseudonyms,
    quality,
    token_counts,
    toxicity,
)

MIX_WEIGHTS = (3, 1, 2)
MIX_SHARE = 1.5
MIX_MAX_EPOCHS = 2
TOXIC_SCORE = 0.7
JUNK, OFFENSIVE, GOOD = range(3)
PSEUDONYM_KEY_SETTING = "spark.sensorlake.pseudonym.secret"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def pseudonym_key(spark: SparkSession) -> str:
    """Return the session's pseudonymization key, falling back to a publicly known key suitable only for testing."""
    key = spark.conf.get(PSEUDONYM_KEY_SETTING, None)
    if not key:
        warnings.warn(
            f"{PSEUDONYM_KEY_SETTING} is not set, so anyone can undo the pseudonyms.",
            stacklevel=2,
        )
    return key or "public trial key"


def is_held_out() -> Column:
    """Flag the holdout set: the third of documents excluded from training and reserved for evaluation."""
    return crc32(col("doc_id").cast("string").cast("binary")) % 3 == 1


def training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "labels").filter(~is_held_out())


def toxicity_model(spark: SparkSession, data_dir: str) -> toxicity.ToxicityModel:
    return toxicity.fit_toxicity(
        read_table(spark, data_dir, "documents"), training_labels(spark, data_dir)
    )


def benchmark_items(spark: SparkSession, data_dir: str) -> DataFrame:
    return decontamination.split_questions_and_answers(
        read_table(spark, data_dir, "benchmark")
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find benchmark items that appear in documents, with their question and answer coverage."""
    return decontamination.find_leaks(
        read_table(spark, data_dir, "documents"), benchmark_items(spark, data_dir)
    )


def quality_grades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's expected grade (0 junk, 1 well written but toxic, 2 good) and probability of grade 2."""
    docs = read_table(spark, data_dir, "documents")
    grade = (
        when(col("quality") == 0, JUNK)
        .when(col("toxic") == 1, OFFENSIVE)
        .otherwise(GOOD)
    )
    ratings = (
        training_labels(spark, data_dir)
        .dropna(subset="quality")
        .select("doc_id", grade.alias("grade"))
    )
    graded = quality.with_quality(
        docs, quality.fit_quality(docs, ratings), min_grade=GOOD
    )
    return graded.select("doc_id", "expected_grade", "tail_probability", "keep")


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity probability and whether it reaches the rejection threshold."""
    docs = read_table(spark, data_dir, "documents")
    score = toxicity.toxicity_score(spark, toxicity_model(spark, data_dir))
    scored = docs.select(
        "doc_id", is_held_out().alias("held_out"), score.alias("score")
    )
    return scored.withColumn("predicted", (scored.score >= TOXIC_SCORE).cast("int"))


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's cluster of exact and near duplicates, and the number of documents linked to it."""
    return jaccard.near_duplicate_classes(read_table(spark, data_dir, "documents"))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find passages of at least 50 words that are exact or near duplicates of a passage in an earlier document."""
    return passages.repeated_passages(read_table(spark, data_dir, "documents"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plan the words to take from each document for a mix of 150% of the corpus, with at most two epochs per source."""
    docs = read_table(spark, data_dir, "documents")
    return mixing.plan_mix(
        docs,
        mixing.assign_round_robin_weights(docs, MIX_WEIGHTS),
        MIX_SHARE,
        MIX_MAX_EPOCHS,
    )


def document_token_counts(
    spark: SparkSession,
    data_dir: str,
    tokenizer_file: str | None = None,
    max_tokens: int = 512,
) -> DataFrame:
    """Return each document's byte and token counts, and whether it exceeds a context window of `max_tokens`."""
    tokenizer_file = tokenizer_file or os.path.join(
        os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"
    )
    with_counts = token_counts.with_token_counts(
        read_table(spark, data_dir, "documents"), tokenizer_file
    )
    n_bytes = coalesce(octet_length("text"), lit(0)).cast("long").alias("n_bytes")
    return with_counts.select(
        "doc_id",
        n_bytes,
        "n_tokens",
        (with_counts.n_tokens > max_tokens).alias("over_limit"),
    )


def pseudonymized_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text with PII replaced, along with the pseudonyms used."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    pseudonymized = pseudonyms.pseudonymize(docs, pseudonym_key(spark))
    return pseudonymized.select(
        "doc_id", "text", size("pseudonyms").alias("n_replaced"), "pseudonyms"
    )
