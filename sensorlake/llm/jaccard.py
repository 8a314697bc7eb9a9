"""Find documents with similar word n-gram sets using MinHash LSH, and group them into near-duplicate classes.

1. Compute each document's band hashes in one pass. Documents with the same n-gram set collapse into one node.
2. Shuffle nodes by band hash. A bucket's minimum node ID is its anchor, and buckets with the same anchor form a
   neighbourhood, so near-duplicates, which share most buckets, are grouped once rather than once per band.
3. Shuffle the full sets of nodes in shared buckets to their neighbourhoods. Large neighbourhoods are split into blocks,
   with one tile per pair of blocks. A candidate pair is verified only in the neighbourhood of its first shared bucket.
4. Each tile emits one row per linked node rather than per pair, with its link count and a node in the same component.

Bucket sizes are not capped, and exact duplicates add no comparisons. A neighbourhood with more than one block is hot,
and `crowds` prunes it before step 3: nodes that cannot match there are removed, and members of a core (a group already
known to be linked) are not compared with each other. Tiles verify all remaining pairs using matrix multiplication.

Edge cases: every row is a document, even with a null or duplicate `doc_id`. A text shorter than n words has a single
n-gram of all its words. A text with no words matches only identical text, and null is treated as the empty string.
Extra columns are ignored, and empty input produces empty output. N-grams and sets are compared by 64-bit hash.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    expr,
    greatest,
    isnull,
    least,
    posexplode,
    struct,
    to_json,
    when,
    zeroifnull,
)

from sensorlake.llm import crowds
from sensorlake.llm.batches import (
    WorkerSingleton,
    row_key,
    split_batches,
    iter_sorted_groups,
    text_or_empty,
)
from sensorlake.llm.words import WordSplitter, distinct, ngram_hashes, mix64
from sensorlake.operators.components import label_components, with_component
from sensorlake.operators.frames import (
    first_per_key,
    join_skewed_aggregate,
    anti_join_large_rows,
)
from sensorlake.runtime import broadcast_if_small, materialize, pin

_COLUMN_BATCH_SIZE = 2048

_CoreFinder = Callable[[DataFrame, DataFrame, float], DataFrame]


@dataclass(frozen=True)
class JaccardJoinConfig:
    """Settings for linking documents whose sets of `ngram`-word shingles have Jaccard similarity >= `threshold`.

    A pair exactly at the threshold is found with probability at least `recall`, and more similar pairs with higher
    probability. Blocks are limited to about `block_nodes` nodes or `block_ngrams` n-grams to bound task memory.
    """

    threshold: float = 0.8
    ngram: int = 5
    recall: float = 0.9999
    max_hashes: int = 128
    block_nodes: int = 512
    block_ngrams: int = 1 << 20

    def banding(self) -> tuple[int, int]:
        """Return (bands, rows) that meet the target recall, maximizing rows per band to minimize false positives."""
        for rows in range(self.max_hashes, 0, -1):
            for bands in range(1, self.max_hashes // rows + 1):
                if 1 - (1 - self.threshold**rows) ** bands >= self.recall:
                    return bands, rows
        raise ValueError(
            f"{self.max_hashes} hashes cannot reach a recall of {self.recall} at {self.threshold}."
        )

    def blocks(self, num_nodes: Column, ngrams: Column) -> Column:
        """Return the number of blocks needed for the given node count and total n-gram count."""
        return ceil(greatest(num_nodes / self.block_nodes, ngrams / self.block_ngrams))


def near_duplicate_classes(
    docs_df: DataFrame, join: JaccardJoinConfig = JaccardJoinConfig()
) -> DataFrame:
    """Return one (doc_id, class_id, n_links) row per document.

    `n_links` is the number of other documents it is linked to, including exact duplicates. A class is a connected
    component of the link graph, identified by its minimum `doc_id`.
    """
    classified_df = _assign_duplicate_classes(docs_df, join, crowds.cliques)
    return classified_df.select(
        "doc_id", col("first.doc_id").alias("class_id"), "n_links"
    )


def drop_near_duplicates(
    docs_df: DataFrame, join: JaccardJoinConfig = JaccardJoinConfig()
) -> DataFrame:
    """Deduplicate documents, keeping the row with the lowest `doc_id` in each class and preserving all columns."""
    classified_df = _assign_duplicate_classes(docs_df, join, crowds.stars)
    flagged_df = classified_df.groupBy(
        "row_key", expr("row_key = first.row_key AS stays")
    ).count()
    flagged_df = materialize(flagged_df.filter("NOT stays OR count > 1"))
    keyed_df = docs_df.select(row_key(), struct("*").alias("doc"))
    deduped_df = anti_join_large_rows(keyed_df, flagged_df.select("row_key"))
    duplicate_keys_df = flagged_df.filter("stays").select("row_key")
    if num_keys := duplicate_keys_df.count():
        duplicates_df = keyed_df.join(
            broadcast_if_small(duplicate_keys_df, num_keys), "row_key", "left_semi"
        )
        deduped_df = deduped_df.union(
            first_per_key(duplicates_df, ["row_key"], [to_json("doc")])
        )
    return deduped_df.select("doc.*")


def _assign_duplicate_classes(
    docs_df: DataFrame, join: JaccardJoinConfig, find_cores: _CoreFinder
) -> DataFrame:
    """Return (doc_id, row_key, n_links, first), where `first` identifies the canonical row of the document's class.

    Both core strategies produce the same classes, but `n_links` is only accurate with cliques.
    """
    join.banding()
    sketcher = WorkerSingleton(docs_df.sparkSession, lambda: _MinHashSketcher(join))
    keyed_df = docs_df.select(
        col("doc_id").cast("long"), row_key(), text_or_empty().alias("text")
    )
    signatures_df = materialize(
        keyed_df.mapInArrow(
            lambda batches: sketcher.get().sign(batches), _MinHashSketcher.SIGNED
        )
    )
    canonical_row = F.min(
        struct(isnull("doc_id").alias("unnamed"), "doc_id", "row_key")
    ).alias("first")
    signature_aggs = (any_value(name).alias(name) for name in ("size", "buckets"))
    nodes_df = materialize(
        signatures_df.groupBy("node").agg(
            canonical_row, count("*").alias("copies"), *signature_aggs
        )
    )

    def load_ngram_sets(candidates_df: DataFrame) -> DataFrame:
        keys_df = broadcast_if_small(
            candidates_df.select("row_key"), candidates_df.count()
        )
        texts_df = keyed_df.join(keys_df, "row_key", "left_semi").select("text")
        sets_df = texts_df.mapInArrow(
            lambda batches: sketcher.get().full_sets(batches),
            "node long, ngrams array<long>",
        )
        return sets_df.dropDuplicates(["node"]).join(
            nodes_df.select("node", "copies", "buckets"), "node"
        )

    links_df = materialize(
        _find_links(
            materialize(_explode_neighbourhoods(nodes_df)),
            load_ngram_sets,
            join,
            find_cores,
        )
    )

    linked_nodes_df = links_df.groupBy("node").agg(F.sum("links").alias("links"))
    linked_nodes_df = with_component(
        linked_nodes_df, "node", links_df.select("node", "root"), "component"
    )
    linked_nodes_df = materialize(
        linked_nodes_df.join(nodes_df.select("node", "first"), "node")
    )
    canonical_df = linked_nodes_df.groupBy("component").agg(
        F.min("first").alias("leader")
    )
    linked_nodes_df = join_skewed_aggregate(
        linked_nodes_df.drop("first"), canonical_df, ["component"]
    )
    classes_df = nodes_df.join(linked_nodes_df, "node", "left").selectExpr(
        "node",
        "copies - 1 + coalesce(links, 0) AS n_links",
        "coalesce(leader, first) AS first",
    )
    return join_skewed_aggregate(
        signatures_df.select("doc_id", "row_key", "node"), classes_df, ["node"]
    )


def _explode_neighbourhoods(nodes_df: DataFrame) -> DataFrame:
    """Return one row per node and neighbourhood, with the bands that map the node to that neighbourhood."""
    bands_df = nodes_df.select("node", posexplode("buckets").alias("band", "bucket"))
    buckets_df = bands_df.groupBy("bucket").agg(
        F.min("node").alias("anchor"), F.max("node").alias("last")
    )
    bands_df = join_skewed_aggregate(
        bands_df, buckets_df.filter("anchor < last").drop("last"), ["bucket"]
    )
    memberships_df = bands_df.groupBy("node", "anchor").agg(
        collect_list("band").alias("bands")
    )
    return memberships_df.join(nodes_df.select("node", "size", "first.row_key"), "node")


def _find_links(
    visits: DataFrame,
    load_ngram_sets: Callable[[DataFrame], DataFrame],
    join: JaccardJoinConfig,
    find_cores: _CoreFinder,
) -> DataFrame:
    """Return (node, links, root) rows from all cores and tiles. Each link is counted in exactly one core or tile."""
    block_counts_df = visits.groupBy("anchor").agg(
        join.blocks(count("*"), F.sum("size")).alias("blocks")
    )
    hot_anchors_df = materialize(block_counts_df.filter("blocks > 1"))
    if not (num_hot_anchors := hot_anchors_df.count()):
        return _verify_candidates(
            visits.withColumn("core", col("node")), load_ngram_sets(visits), join
        )

    hot_memberships_df = visits.join(
        broadcast_if_small(hot_anchors_df, num_hot_anchors), "anchor"
    )
    primary_buckets_df = crowds.assign_primary_buckets(hot_memberships_df)
    sets_df = pin(
        load_ngram_sets(primary_buckets_df)
        .drop("buckets")
        .join(primary_buckets_df, "node")
    )
    centroids_df = crowds.compute_centroids(sets_df)
    cores_df = materialize(find_cores(sets_df, centroids_df, join.threshold))
    isolated_df = hot_memberships_df.join(
        crowds.find_isolated_nodes(sets_df, centroids_df, join.threshold), "node"
    ).select("node", "anchor")

    visits = visits.join(isolated_df, ["node", "anchor"], "left_anti").join(
        cores_df.drop("links"), "node", "left"
    )
    visits = materialize(visits.withColumn("core", coalesce("core", "node")))
    return _verify_candidates(visits, load_ngram_sets(visits), join).union(
        cores_df.select("node", "links", "core")
    )


def _in_blocks(visits: DataFrame, join: JaccardJoinConfig) -> DataFrame:
    """Add `block` and `meets` to each neighbourhood membership. The row is paired with blocks 0 to `meets` - 1.

    If a neighbourhood's largest core needs multiple blocks, the last blocks are reserved for it and are never paired
    with each other.
    """
    core_sizes_df = visits.groupBy("anchor", "core").agg(
        count("*").alias("nodes"), F.sum("size").alias("ngrams")
    )
    large_core = when(
        join.blocks(col("nodes"), col("ngrams")) > 1, struct("nodes", "ngrams", "core")
    )
    layouts_df = core_sizes_df.groupBy("anchor").agg(
        F.max(large_core).alias("main"),
        *(F.sum(c).alias(c) for c in ("nodes", "ngrams")),
    )
    core_nodes = zeroifnull("main.nodes")
    core_ngrams = zeroifnull("main.ngrams")
    layouts_df = layouts_df.select(
        "anchor",
        col("main.core").alias("main"),
        join.blocks(col("nodes") - core_nodes, col("ngrams") - core_ngrams).alias(
            "loose"
        ),
        join.blocks(core_nodes, core_ngrams).alias("settled"),
    )
    return join_skewed_aggregate(
        visits, layouts_df.filter("loose > 0"), ["anchor"]
    ).selectExpr(
        *visits.columns,
        "if(core <=> main, loose + pmod(node, settled), pmod(node, loose)) AS block",
        "if(core <=> main, loose, loose + settled) AS meets",
    )


def _verify_candidates(
    visits: DataFrame, sets_df: DataFrame, join: JaccardJoinConfig
) -> DataFrame:
    """Partition candidates by tile, verify each tile, and return (node, links, root) rows."""
    tiled_df = (
        _in_blocks(visits, join)
        .join(sets_df, "node")
        .selectExpr("*", "explode(sequence(0, meets - 1)) AS other")
    )
    tile_keys = ["anchor", "low", "high"]
    tiled_df = tiled_df.withColumns(
        {"low": least("block", "other"), "high": greatest("block", "other")}
    )
    tiled_df = tiled_df.select(*tile_keys, "block", "bands", "core", *sets_df.columns)
    tiled_df = tiled_df.repartition(*tile_keys).sortWithinPartitions(*tile_keys)

    def verify_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        results = (
            _verify_tile(group, join.threshold)
            for group in iter_sorted_groups(batches, tile_keys)
        )
        while chunk := list(islice(results, 256)):
            yield pa.record_batch(
                list(np.concatenate(chunk, axis=1)), ["node", "links", "root"]
            )

    return tiled_df.mapInArrow(verify_partition, "node long, links long, root long")


def _verify_tile(tile: dict[str, np.ndarray], threshold: float) -> np.ndarray:
    """Return a three-row array: the tile's linked nodes, their linked document counts, and their component roots."""
    nodes = tile["node"]
    doc_counts = tile["copies"]
    buckets = np.stack(tile["buckets"])
    left = np.flatnonzero(tile["block"] == tile["low"])
    right = np.flatnonzero(tile["block"] == tile["high"])
    is_local_band = np.zeros(buckets.shape, dtype=bool)
    for node_idx, bands in enumerate(tile["bands"]):
        is_local_band[node_idx, bands] = True
    same_bucket = buckets[left, None] == buckets[None, right]
    is_candidate = (
        same_bucket.any(axis=2)
        & is_local_band[left[:, None], same_bucket.argmax(axis=2)]
    )
    is_candidate &= tile["core"][left, None] != tile["core"][right]
    if tile["low"][0] == tile["high"][0]:
        is_candidate = np.triu(is_candidate, 1)
    if not is_candidate.any():
        return np.empty((3, 0), dtype=np.int64)
    sets = list(tile["ngrams"])
    sizes = np.array([len(ngrams) for ngrams in sets])
    intersections = _intersection_sizes(sets, left, right)
    rows, columns = np.nonzero(
        is_candidate
        & (
            intersections / (sizes[left, None] + sizes[right] - intersections)
            >= threshold
        )
    )
    src = np.append(left[rows], right[columns])
    dst = np.append(right[columns], left[rows])
    link_counts = np.bincount(src, doc_counts[dst], len(nodes)).astype(np.int64)
    return np.stack(
        [
            nodes,
            link_counts,
            nodes[label_components(left[rows], right[columns], len(nodes))],
        ]
    )[:, link_counts > 0]


def _intersection_sizes(
    sets: Sequence[np.ndarray], left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Compute the exact intersection size of every (left, right) pair of sets.

    Multiplies membership matrices restricted to the n-grams that occur in at least two sets.
    """
    values = np.concatenate(sets)
    set_ids = np.repeat(np.arange(len(sets)), [len(ngrams) for ngrams in sets])
    order = np.argsort(values)
    is_duplicate = np.diff(values[order]) == 0
    is_shared = np.append(is_duplicate, False) | np.append(False, is_duplicate)
    is_first = np.append(True, ~is_duplicate)
    set_ids = set_ids[order[is_shared]]
    columns = np.cumsum(is_first[is_shared]) - 1
    intersections = np.zeros((len(left), len(right)))
    num_columns = columns.max(initial=-1) + 1
    for start in range(0, num_columns, _COLUMN_BATCH_SIZE):
        batch_slice = slice(
            *np.searchsorted(columns, [start, start + _COLUMN_BATCH_SIZE])
        )
        membership = np.zeros(
            (len(sets), min(_COLUMN_BATCH_SIZE, num_columns - start)), dtype=np.float32
        )
        membership[set_ids[batch_slice], columns[batch_slice] - start] = 1
        intersections += membership[left] @ membership[right].T
    return intersections


class _MinHashSketcher:
    """Converts texts to n-gram sets and band hashes. A set's node ID is the sum of its n-gram hashes."""

    SIGNED = "doc_id long, row_key long, node long, size long, buckets array<long>"

    def __init__(self, join: JaccardJoinConfig) -> None:
        self._split = WordSplitter()
        self._ngram = join.ngram
        self._shape = join.banding()
        self._salts = mix64(np.arange(1, math.prod(self._shape) + 1, dtype=np.uint64))

    def sign(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            sets = self._sets(batch)
            sizes = np.array([len(ngrams) for ngrams in sets])
            hashes, offsets = np.concatenate(sets), np.cumsum(sizes) - sizes
            # Multiplying by an odd number permutes the odd 32-bit integers.
            odd_hashes = hashes.astype(np.uint32) | 1
            minhashes = [
                np.minimum.reduceat(odd_hashes * factor, offsets)
                for factor in self._salts.astype(np.uint32) | 1
            ]
            buckets = (
                mix64(np.column_stack(minhashes) + self._salts)
                .reshape(-1, *self._shape)
                .sum(axis=2)
            )
            sketch = {
                "node": _compute_node_ids(sets),
                "size": sizes,
                "buckets": list(buckets.view(np.int64)),
            }
            yield pa.record_batch(
                {"doc_id": batch["doc_id"], "row_key": batch["row_key"], **sketch}
            )

    def full_sets(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for sets in map(self._sets, split_batches(batches)):
            yield pa.record_batch(
                {
                    "node": _compute_node_ids(sets),
                    "ngrams": [ngrams.view(np.int64) for ngrams in sets],
                }
            )

    def _sets(self, batch: pa.RecordBatch) -> list[np.ndarray]:
        texts = batch["text"].to_pylist()
        return [
            (
                distinct(ngram_hashes(words, min(self._ngram, len(words))))
                if len(words)
                else np.frombuffer(
                    hashlib.sha256(text.encode()).digest(), dtype=np.uint64, count=1
                )
            )
            for text, words in zip(texts, self._split(texts).by_text())
        ]


def _compute_node_ids(sets: Sequence[np.ndarray]) -> np.ndarray:
    return np.array([ngrams.sum() for ngrams in sets], dtype=np.uint64).view(np.int64)
