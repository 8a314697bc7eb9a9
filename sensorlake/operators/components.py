"""Connected components of a graph of any size and diameter.

Implements the large-star/small-star algorithm of Kiveris et al., "Connected Components in MapReduce and Beyond" (2014),
whose iteration count is polylogarithmic in the number of nodes. After each iteration, every task also contracts the
edges in its partition into stars, which needs no shuffle and often saves several iterations.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    greatest,
    least,
    posexplode,
    when,
)

from sensorlake.operators.frames import join_skewed_aggregate
from sensorlake.runtime import pin

_LINK_SCHEMA = "node bigint, parent bigint"
_MAX_LINKS_PER_MERGE = 1_000_000


def with_component(
    nodes: DataFrame, node_col: str, edges: DataFrame, output_col: str
) -> DataFrame:
    """Add `output_col`, the lowest id in the connected component of `node_col`. `edges` has two bigint id columns."""
    roots = _contract_to_stars(edges).select(
        col("node").alias(node_col), col("parent").alias(output_col)
    )
    return nodes.join(roots, node_col, "left").withColumn(
        output_col, coalesce(output_col, node_col)
    )


def _contract_to_stars(edges: DataFrame) -> DataFrame:
    """Link every non-root node to the root (lowest id) of its component. Links always point to a lower id."""
    endpoint_cols = edges.columns
    links = _merge_locally(
        edges.select(
            greatest(*endpoint_cols).alias("node"),
            least(*endpoint_cols).alias("parent"),
        )
    )
    while not _has_converged(links):
        links = _merge_locally(_small_star(_large_star(links)))
    return links


def _get_min_parents(links: DataFrame) -> DataFrame:
    return links.groupBy("node").agg(F.min("parent").alias("lowest"))


def _large_star(links: DataFrame) -> DataFrame:
    """Point every link at its parent's lowest parent."""
    grandparents = _get_min_parents(links).withColumnRenamed("node", "parent")
    joined = join_skewed_aggregate(links, grandparents, ["parent"], "left")
    return joined.select("node", coalesce("lowest", "parent").alias("parent"))


def _small_star(links: DataFrame) -> DataFrame:
    """Link every node, and all its other parents, to its lowest parent."""
    relinked_node = when(col("parent") == col("lowest"), col("node")).otherwise(
        col("parent")
    )
    joined = join_skewed_aggregate(links, _get_min_parents(links), ["node"])
    return joined.select(relinked_node.alias("node"), col("lowest").alias("parent"))


def _merge_locally(links: DataFrame) -> DataFrame:
    return pin(
        links.filter("node != parent")
        .distinct()
        .mapInArrow(_merge_partition, _LINK_SCHEMA)
    )


def _merge_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Merge links in chunks of bounded size. Components that span chunks are merged in later iterations."""
    buffer: list[pa.RecordBatch] = []
    for batch in batches:
        buffer.append(batch)
        if sum(map(len, buffer)) >= _MAX_LINKS_PER_MERGE:
            yield _merge_batches(buffer)
            buffer = []
    if buffer:
        yield _merge_batches(buffer)


def _merge_batches(batches: list[pa.RecordBatch]) -> pa.RecordBatch:
    endpoints = np.concatenate(
        [column.to_numpy() for column in pa.Table.from_batches(batches).columns]
    )
    ids, endpoint_indices = np.unique(endpoints, return_inverse=True)
    parents = ids[label_components(*endpoint_indices.reshape(2, -1), len(ids))]
    return pa.record_batch(
        {"node": ids[ids != parents], "parent": parents[ids != parents]}
    )


def label_components(
    left: np.ndarray, right: np.ndarray, node_count: int
) -> np.ndarray:
    """Label each zero-indexed node with the lowest index in its component. Runs locally within one task."""
    root = np.arange(node_count)
    while (root[left] != root[right]).any():
        np.minimum.at(
            root,
            np.maximum(root[left], root[right]),
            np.minimum(root[left], root[right]),
        )
        while (root != root[root]).any():
            root = root[root]
    return root


def _has_converged(links: DataFrame) -> bool:
    """Check whether every component is a star, meaning each node with a parent appears in exactly one link."""
    endpoints = links.select(
        posexplode(array("parent", "node")).alias("is_child", "id")
    )
    nodes = endpoints.groupBy("id").agg(
        F.max("is_child").alias("is_child"), count("*").alias("links")
    )
    return nodes.filter("is_child = 1 AND links > 1").isEmpty()
