"""Mix the sources of a corpus according to target weights.

Each document gets a pseudo-random hash key. A source's budget is allocated to full epochs first. The remainder is
allocated to its documents in key order, and the document that exhausts the budget is truncated. Only keys and sizes are
sorted and summed. This gives one cutoff per source, which is compared with each document's key, so no text is shuffled.

Edge cases: null text has size 0, and a null source is treated as a regular source. A source without a positive weight
gets no budget. Duplicate rows each count; they are included or excluded together, and at the cutoff they split the
remaining budget equally, rounded down. A null `doc_id` is allowed. Empty input produces empty output.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_repeat,
    coalesce,
    col,
    count,
    count_if,
    expr,
    format_string,
    get,
    greatest,
    least,
    lit,
    posexplode,
    regexp_count,
    regexp_substr,
    struct,
    when,
    xxhash64,
)

from sensorlake.llm.prefix_sums import with_exclusive_prefix_sum
from sensorlake.operators.frames import with_columns_evaluated_once
from sensorlake.runtime import broadcast_if_small, materialize


def word_count(text: Column | str) -> Column:
    """Count the words in `text`, delimited by ASCII whitespace."""
    return coalesce(regexp_count(text, lit(r"\S+")), lit(0)).cast("long")


def assign_round_robin_weights(docs: DataFrame, pattern: Sequence[float]) -> DataFrame:
    """Return (source, weight), assigning the weights in `pattern` round-robin to the sorted sources, nulls last."""
    sources = docs.select("source").distinct().select("source", lit(1).alias("size"))
    weight_index = (col("before") % len(pattern)).cast("int")
    ranked = with_exclusive_prefix_sum(sources, [], col("source").asc_nulls_last())
    return ranked.select(
        "source",
        get(lit([float(weight) for weight in pattern]), weight_index).alias("weight"),
    )


def plan_mix(
    docs: DataFrame,
    weights: DataFrame,
    total_share: float = 1.0,
    max_epochs: float = 1.0,
    size: Column | None = None,
    seed: int = 0,
) -> DataFrame:
    """Return how much of each document to sample: (doc_id, size, source_size, target, taken, source).

    A budget of `total_share` times the corpus size is split across sources by `weights` (source, weight). Each target
    is capped at `max_epochs` times its source's size; the excess is redistributed by weight. `taken` includes repeats
    and sums to each source's rounded target. `size` is the document size, by default in words; pass a token count to
    budget in tokens.
    """
    doc_sizes = _compute_document_sizes(
        docs,
        word_count("text") if size is None else coalesce(size.cast("long"), lit(0)),
        seed,
    )
    planned = _join_on_source(
        doc_sizes, _compute_epoch_cutoffs(doc_sizes, weights, total_share, max_epochs)
    )
    sampled_size = col("epochs") * col("size") + _last_epoch_size()
    return planned.select(
        "doc_id", "size", "source_size", "target", sampled_size.alias("taken"), "source"
    )


def mix(
    docs: DataFrame,
    weights: DataFrame,
    total_share: float = 1.0,
    max_epochs: float = 1.0,
    seed: int = 0,
) -> DataFrame:
    """Build the mixed corpus described by `plan_mix`, sized in words, with one row per sampled document and epoch.

    Adds or replaces the columns `epoch` (zero-based) and `taken` (the row's word count). The text that exhausts a
    budget is truncated after its last sampled word. Documents without words are never sampled.
    """
    cutoffs = _compute_epoch_cutoffs(
        _compute_document_sizes(docs, word_count("text"), seed),
        weights,
        total_share,
        max_epochs,
    )
    df = docs.select(struct("*").alias("doc"), "source", _key(seed).alias("key"))
    df = _join_on_source(
        with_columns_evaluated_once(df, {"size": word_count("doc.text")}), cutoffs
    )
    epoch_sizes = array_append(
        array_repeat("size", col("epochs").cast("int")), _last_epoch_size()
    )
    df = df.select(
        "doc", "size", posexplode(epoch_sizes).alias("epoch", "taken")
    ).filter("taken > 0")
    prefix = regexp_substr("doc.text", format_string(r"^(?:\s*+\S++){%d}+", "taken"))
    doc = col("doc").withField(
        "text", when(col("taken") < col("size"), prefix).otherwise(col("doc.text"))
    )
    doc = doc.withField("epoch", col("epoch")).withField("taken", col("taken"))
    return df.select(doc.alias("doc")).select("doc.*")


def _key(seed: int) -> Column:
    return xxhash64(lit(seed), "doc_id", "text")


def _compute_document_sizes(docs: DataFrame, size: Column, seed: int) -> DataFrame:
    return materialize(
        docs.select("doc_id", "source", _key(seed).alias("key"), size.alias("size"))
    )


def _join_on_source(left: DataFrame, right: DataFrame, how: str = "inner") -> DataFrame:
    """Join on `source` using null-safe equality."""
    right = right.withColumnRenamed("source", "other_source")
    return left.join(right, expr("source <=> other_source"), how).drop("other_source")


def _allocate_targets(
    sources: DataFrame, total_share: float, max_epochs: float
) -> DataFrame:
    """Add `target` by water-filling: raise the size per unit of weight until no further source reaches its cap."""
    cap = col("source_size") * float(max_epochs)
    weight = col("weight")
    level, prev_capped_count = 0.0, -1
    while True:
        is_capped = weight * level >= cap
        capped_count, remaining_budget, uncapped_weight = sources.agg(
            count_if(is_capped),
            F.sum("source_size") * float(total_share)
            - F.sum(when(is_capped, cap).otherwise(0.0)),
            F.sum(when(~is_capped, weight)),
        ).first()
        if capped_count <= prev_capped_count or not uncapped_weight:
            return sources.withColumn("target", least(weight * level, cap))
        level = remaining_budget / uncapped_weight
        prev_capped_count = capped_count


def _compute_epoch_cutoffs(
    doc_sizes: DataFrame, weights: DataFrame, total_share: float, max_epochs: float
) -> DataFrame:
    """Return each source's size, target, full epoch count, last-epoch cutoff key and the size sampled at that key."""
    weights = weights.groupBy("source").agg(
        F.max(col("weight").cast("double")).alias("weight")
    )
    sources = _join_on_source(
        doc_sizes.groupBy("source").agg(F.sum("size").alias("source_size")),
        weights,
        "left",
    )
    sources = materialize(sources.withColumn("weight", greatest("weight", lit(0.0))))
    source_count = sources.count()
    budgets = _allocate_targets(sources, total_share, max_epochs).selectExpr(
        "source",
        "source_size",
        "target",
        "bigint(round(target)) DIV greatest(source_size, 1) AS epochs",
        "bigint(round(target)) % greatest(source_size, 1) AS rest",
    )
    key_sizes = doc_sizes.groupBy("source", "key").agg(
        F.sum("size").alias("size"), count("*").alias("copies")
    )
    key_sizes = with_exclusive_prefix_sum(key_sizes, ["source"], col("key"))
    cutoffs = _join_on_source(key_sizes, broadcast_if_small(budgets, source_count))
    cutoffs = cutoffs.filter("before <= rest AND rest < before + size")
    cutoffs = cutoffs.selectExpr(
        "source", "key AS cut_key", "(rest - before) DIV copies AS cut_size"
    )
    return broadcast_if_small(
        materialize(_join_on_source(budgets, cutoffs, "left")), source_count
    )


def _last_epoch_size() -> Column:
    return expr(
        "CASE WHEN key < cut_key THEN size WHEN key = cut_key THEN least(cut_size, size) ELSE 0 END"
    )
