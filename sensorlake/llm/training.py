"""Shared classifier training utilities: bounded sampling of labelled texts and an L-BFGS optimizer."""

from __future__ import annotations

from collections import deque
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, octet_length, xxhash64

from sensorlake.llm.batches import text_or_empty
from sensorlake.runtime import materialize

SAMPLE_ROWS = 10_000
SAMPLE_BYTES = 48 << 20


def sample_labelled_documents(
    docs: DataFrame, labels: DataFrame, label_col: str, max_rows: int, max_bytes: int
) -> pa.Table:
    """Sample untruncated (text, label) rows by `doc_id` hash, up to `max_rows` rows and `max_bytes` of text.

    Labels with a null id or value are dropped. If an id has multiple labels or texts, the maximum is used. Texts
    larger than 1/16 of `max_bytes` are excluded.
    """
    valid = labels.select(
        "doc_id", col(label_col).cast("double").alias("label")
    ).dropna()
    valid = (
        valid.groupBy("doc_id")
        .agg(F.max("label").alias("label"))
        .join(docs.select("doc_id").distinct(), "doc_id")
    )
    sampled_labels = (
        valid.withColumn("key", xxhash64("doc_id")).orderBy("key").limit(max_rows)
    )
    texts = docs.select("doc_id", "text").join(broadcast(sampled_labels), "doc_id")
    texts = texts.groupBy("key", "label").agg(F.max(text_or_empty()).alias("text"))
    sample = materialize(
        texts.withColumn("bytes", octet_length("text")).filter(
            col("bytes") <= max_bytes // 16
        )
    )
    sizes = sample.select("key", "bytes").toArrow().sort_by("key")
    cutoff = np.searchsorted(
        sizes["bytes"].to_numpy().cumsum(dtype=np.int64), max_bytes, side="right"
    )
    if cutoff < len(sizes):
        sample = sample.filter(col("key") < sizes["key"][cutoff].as_py())
    return sample.toArrow().sort_by("key").select(["text", "label"])


def sigmoid(values: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0.0, -values))


def minimize(
    objective: Callable[[np.ndarray], tuple[float, np.ndarray]],
    point: np.ndarray,
    max_steps: int = 100,
) -> np.ndarray:
    """Minimize a smooth `objective` returning (value, gradient), using L-BFGS with backtracking line search."""
    value, gradient = objective(point)
    history: deque[tuple[np.ndarray, np.ndarray]] = deque(maxlen=8)
    for _ in range(max_steps):
        direction, alphas = -gradient, []
        for step, grad_diff in reversed(history):
            alphas.append(step @ direction / (step @ grad_diff))
            direction -= alphas[-1] * grad_diff
        step, grad_diff = history[-1] if history else (None, None)
        direction *= (
            step @ grad_diff / (grad_diff @ grad_diff)
            if history
            else 1 / max(np.linalg.norm(gradient), 1.0)
        )
        for step, grad_diff in history:
            direction += (
                alphas.pop() - grad_diff @ direction / (step @ grad_diff)
            ) * step
        for _ in range(30):
            new_value, new_gradient = objective(point + direction)
            if new_value <= value + 1e-4 * (gradient @ direction):
                break
            direction /= 2
        if not value - new_value > 1e-7 * abs(value):
            break
        if direction @ (new_gradient - gradient) > 0:
            history.append((direction, new_gradient - gradient))
        point = point + direction
        value = new_value
        gradient = new_gradient
    return point
