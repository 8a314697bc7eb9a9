"""Build a training mix from raw documents: filter, deduplicate, decontaminate, pseudonymize and mix.

Each stage takes a session, the output of the previous stage, and the directory containing the `documents`, `labels`
and `benchmark` tables. Its output is checkpointed as Parquet under `spark.checkpoint.dir`, so losing an executor never
recomputes an earlier stage. All stages except the last preserve the input columns.

Every stage accepts nulls in any column, empty and very long texts, duplicate rows, extra columns and empty input;
see each operator's module for how it handles them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from sensorlake.llm import (
    decontamination,
    jaccard,
    mixing,
    pseudonyms,
    queries,
    toxicity,
)
from sensorlake.runtime import materialize, new_scratch_path


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic by a model trained on the labelled documents in `sf_dir`.

    Each row is scored independently on its full text. Null text is scored as an empty string.
    """
    return docs.filter(
        toxicity.toxicity_score(spark, queries.toxicity_model(spark, sf_dir))
        < queries.TOXIC_SCORE
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one document from each group of exact and near duplicates.

    Keeps the lowest `doc_id` (nulls last) and one copy of identical rows. Null and empty texts form one group.
    """
    return jaccard.drop_near_duplicates(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item. Rows are checked independently; those without text are kept."""
    return decontamination.decontaminate(docs, queries.benchmark_items(spark, sf_dir))


def replace_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII with pseudonyms, preserving all rows, text lengths and nulls."""
    return docs.withColumn(
        "text",
        pseudonyms.pseudonymize_column(docs["text"], queries.pseudonym_key(spark))[
            "text"
        ],
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document and epoch of the mix, adding `epoch` and `taken` and recomputing `n_chars`.

    A null source is treated as its own source. Duplicate rows count separately; documents without words are excluded.
    """
    weights = mixing.assign_round_robin_weights(docs, queries.MIX_WEIGHTS)
    mixed = mixing.mix(docs, weights, queries.MIX_SHARE, queries.MIX_MAX_EPOCHS)
    return mixed.withColumn("n_chars", length("text").cast("long"))


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("pii", replace_personal_data),
    ("mixing", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir`."""
    docs = queries.read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), new_scratch_path(spark, name))
    return docs
