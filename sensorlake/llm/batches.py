"""Utilities for passing text to Python workers and splitting Arrow batches into chunks of bounded size."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise
from typing import Generic, TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import coalesce, lit, make_valid_utf8, xxhash64

# Small enough that the arrays derived from one slice fit in a CPU core's cache.
SLICE_BYTES = 1 << 18
# Each task holds several off-heap copies of a batch, which is costly at Spark's default batch size of 64 MB.
_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 2 << 20

T = TypeVar("T")


class WorkerSingleton(Generic[T]):
    """An object that is lazily initialized once per Python worker and cached across tasks.

    `build` is broadcast along with its closure, so a replacement worker can rebuild the object after a failure.
    Also sets a small Arrow batch size unless the session already configures one, since workers split batches anyway.
    """

    def __init__(self, spark: SparkSession, build: Callable[[], T]) -> None:
        spark.conf.set(
            _BATCH_SETTING, spark.conf.get(_BATCH_SETTING, str(_BATCH_BYTES))
        )
        self._broadcast = spark.sparkContext.broadcast(
            {"build": cloudpickle.dumps(build)}
        )

    def get(self) -> T:
        cache = self._broadcast.value
        if "built" not in cache:
            cache["built"] = cloudpickle.loads(cache["build"])()
        return cache["built"]


def text_or_empty(text: Column | str = "text") -> Column:
    """Replace null with '' and invalid UTF-8 bytes with U+FFFD, so that Python can always decode the text."""
    return coalesce(make_valid_utf8(text), lit(""))


def row_key() -> Column:
    """Hash `doc_id` and `text` into a key that distinguishes documents even if `doc_id` is null or duplicated."""
    return xxhash64("doc_id", "text").alias("row_key")


def slice_by_bytes(texts: pa.Array) -> Iterator[slice]:
    """Yield consecutive row slices with about `SLICE_BYTES` of text each. Individual texts are never split."""
    sizes = pc.binary_length(texts).to_numpy().astype(np.int64)
    for start, end in pairwise(run_bounds((np.cumsum(sizes) - sizes) // SLICE_BYTES)):
        yield slice(start, end)


def split_batches(
    batches: Iterable[pa.RecordBatch], column: str = "text"
) -> Iterator[pa.RecordBatch]:
    """Split record batches so that each holds about `SLICE_BYTES` in `column`."""
    for batch in batches:
        for row_slice in slice_by_bytes(batch[column]):
            yield batch[row_slice]


def run_bounds(*keys: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal keys, followed by the total row count."""
    is_boundary = np.ones(len(keys[0]) + 1, dtype=bool)
    is_boundary[1:-1] = np.logical_or.reduce([key[1:] != key[:-1] for key in keys])
    return np.flatnonzero(is_boundary)


def iter_sorted_groups(
    batches: Iterable[pa.RecordBatch], key_cols: Sequence[str]
) -> Iterator[dict[str, np.ndarray]]:
    """Yield the columns of each group from batches sorted by non-null `key_cols`. A group may span batches."""
    chunks: list[dict[str, np.ndarray]] = []

    def concat_chunks() -> dict[str, np.ndarray]:
        return {
            name: np.concatenate([chunk[name] for chunk in chunks])
            for name in chunks[0]
        }

    for batch in batches:
        columns = {
            name: batch[name].to_numpy(zero_copy_only=False)
            for name in batch.schema.names
        }
        for start, end in pairwise(run_bounds(*(columns[name] for name in key_cols))):
            if chunks and any(
                chunks[0][name][0] != columns[name][start] for name in key_cols
            ):
                yield concat_chunks()
                chunks = []
            chunks.append({name: values[start:end] for name, values in columns.items()})
    if chunks:
        yield concat_chunks()
