"""Two exact pruning strategies for hot MinHash buckets. Cost scales with the number of sets, not the number of pairs.

A bucket becomes hot for one of two reasons. Either many unrelated texts share boilerplate, in which case most have too
many unique n-grams to match any other text, or they are near-duplicates of one text, in which case their distance from
it already proves that they match. Only candidates that neither rule resolves are compared pairwise.

`sets` has one row per node, with `copies`, `ngrams` and the columns from `assign_primary_buckets`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_intersect,
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    explode,
    pmod,
    size,
    xxhash64,
)

from sensorlake.operators.frames import (
    first_per_key,
    join_skewed_aggregate,
    with_columns_evaluated_once,
)
from sensorlake.runtime import BROADCAST_ROW_LIMIT, materialize, pin

# Approximate number of nodes sampled per centroid. Any centroid gives correct results; a good one prunes more pairs.
_CENTROID_SAMPLE_SIZE = 31
_ROUNDING_TOLERANCE = 1e-9


def assign_primary_buckets(memberships_df: DataFrame) -> DataFrame:
    """Assign each node the hot bucket with the most of its bands (`home`), a `block` and a sample flag (`votes`)."""
    primary_df = first_per_key(
        memberships_df, ["node"], [size("bands").desc(), "anchor"]
    )
    primary_df = primary_df.selectExpr(
        "node", "row_key", "anchor AS home", "pmod(node, blocks) AS block"
    )
    is_sampled = (pmod(xxhash64("node"), "count") < _CENTROID_SAMPLE_SIZE).alias(
        "votes"
    )
    return materialize(
        join_skewed_aggregate(
            primary_df, primary_df.groupBy("home").count(), ["home"]
        ).select(*primary_df.columns, is_sampled)
    )


def compute_centroids(sets: DataFrame) -> DataFrame:
    """Return (home, centre), where the centroid holds the n-grams found in a majority of the sampled sets.

    A centroid is always smaller than twice the average sampled set.
    """
    sample_df = sets.filter("votes")
    counts_df = (
        sample_df.selectExpr("home", "explode(ngrams) AS ngram")
        .groupBy("home", "ngram")
        .count()
    )
    counts_df = join_skewed_aggregate(
        counts_df, sample_df.groupBy("home").agg(count("*").alias("voters")), ["home"]
    )
    return pin(
        counts_df.filter("2 * count > voters")
        .groupBy("home")
        .agg(collect_list("ngram").alias("centre"))
    )


def find_isolated_nodes(
    sets: DataFrame, centres: DataFrame, threshold: float
) -> DataFrame:
    """Return nodes with too many unique n-grams to reach `threshold` with any other node in `sets`.

    Centroid n-grams are treated as shared, so each set only shuffles the n-grams that are not in its centroid.
    """
    residual_ngram = explode(array_except("ngrams", "centre")).alias("ngram")
    ngrams_df = (
        _join_centroids(sets, centres)
        .withColumn("size", size("ngrams"))
        .select("node", "size", residual_ngram)
    )
    ngrams_df = ngrams_df.unionByName(
        centres.selectExpr("explode(centre) AS ngram"), allowMissingColumns=True
    )
    node_aggs = (F.min(name).alias(name) for name in ("node", "size"))
    frequencies_df = ngrams_df.groupBy("ngram").agg(
        count("*").alias("holders"), *node_aggs
    )
    unique_counts_df = (
        frequencies_df.filter("holders = 1 AND node IS NOT NULL")
        .groupBy("node", "size")
        .count()
    )
    return unique_counts_df.filter(
        (col("size") - col("count")) / col("size") < threshold
    ).select("node")


def cliques(sets: DataFrame, centres: DataFrame, threshold: float) -> DataFrame:
    """Return (node, core, links) for fully connected cores. `links` counts the documents of the core's other nodes.

    Jaccard distance obeys the triangle inequality, so two sets within half the maximum distance of a centroid match.
    """
    return _assign_cores(
        _with_centroid_similarity(sets, centres),
        (1 + threshold) / 2 + _ROUNDING_TOLERANCE,
    )


def stars(sets: DataFrame, centres: DataFrame, threshold: float) -> DataFrame:
    """Like `cliques`, but return larger cores that are only guaranteed to be connected.

    Every member matches the hub, which is the sampled node closest to the centroid.
    """
    hubs_df = first_per_key(
        _with_centroid_similarity(sets.filter("votes"), centres),
        ["home"],
        [desc("similarity"), "node"],
    )
    return _assign_cores(
        _with_centroid_similarity(
            sets, pin(hubs_df.selectExpr("home", "ngrams AS centre"))
        ),
        threshold,
    )


def _join_centroids(sets: DataFrame, centres: DataFrame) -> DataFrame:
    """Join each set to its centroid, broadcasting the centroids if their total n-gram count is small.

    Otherwise, replicate each centroid per block and use `block` as a salt in the join key to avoid skew.
    """
    if (centres.agg(F.sum(size("centre"))).first()[0] or 0) <= BROADCAST_ROW_LIMIT:
        joined_df = sets.join(broadcast(centres), "home", "left")
    else:
        replicated_df = (
            sets.select("home", "block").distinct().join(centres.hint("merge"), "home")
        )
        joined_df = sets.join(replicated_df.hint("merge"), ["home", "block"], "left")
    return joined_df.withColumn("centre", coalesce("centre", array()))


def _with_centroid_similarity(sets: DataFrame, centres: DataFrame) -> DataFrame:
    overlap_df = with_columns_evaluated_once(
        _join_centroids(sets, centres),
        {"shared": size(array_intersect("ngrams", "centre"))},
    )
    return overlap_df.selectExpr(
        *sets.columns, "shared / (size(ngrams) + size(centre) - shared) AS similarity"
    )


def _assign_cores(scored_df: DataFrame, min_similarity: float) -> DataFrame:
    """Group each bucket's nodes that reach `min_similarity` into a core, identified by its minimum node ID."""
    members_df = materialize(
        scored_df.filter(col("similarity") >= min_similarity).select(
            "node", "copies", "home"
        )
    )
    totals_df = members_df.groupBy("home").agg(
        F.min("node").alias("core"), F.sum("copies").alias("documents")
    )
    return join_skewed_aggregate(members_df, totals_df, ["home"]).selectExpr(
        "node", "core", "documents - copies AS links"
    )
