"""Linear models as column expressions, and single-pass grouped ridge regression."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, expm1, greatest, least, lit, pmod

from sensorlake.model import MEASURES

NUM_FOLDS = 5
_P_1 = next(measure for measure in MEASURES if measure.name == "p_1")


@dataclass(frozen=True)
class LinearModel:
    """A linear model with an intercept and one weight per feature column. The default model predicts 0."""

    intercept: float = 0.0
    weights: Mapping[str, float] = field(default_factory=dict)

    def predict(self) -> Column:
        return sum(
            (col(name) * weight for name, weight in self.weights.items()),
            lit(self.intercept),
        )


def fit_ridge(
    df: DataFrame,
    features: Sequence[str],
    target: Column,
    by: Column,
    penalty: float = 1.0,
) -> Mapping[int, LinearModel]:
    """Fit one ridge regression per value of `by`, which must have low cardinality. Missing groups predict 0.

    Rows are aggregated into sums of products, so the data is scanned once regardless of the number of models.
    """
    terms = [lit(1.0), *map(col, features)]
    upper_indices = np.triu_indices(len(terms))
    sums_df = df.groupBy(by.alias("group")).agg(
        array(*(F.sum(terms[i] * terms[j]) for i, j in zip(*upper_indices))).alias(
            "products"
        ),
        array(*(F.sum(term * target) for term in terms)).alias("moments"),
    )
    models = defaultdict(LinearModel)
    for group, products, moments in sums_df.collect():
        gram = np.zeros((len(terms), len(terms)))
        gram[upper_indices] = gram.T[upper_indices] = products
        intercept, *weights = np.linalg.solve(
            gram + penalty * np.eye(len(terms)), moments
        ).tolist()
        models[group] = LinearModel(intercept, dict(zip(features, weights)))
    return models


def assign_fold(id_col: str) -> Column:
    """Assign a cross-validation fold based on an ID column."""
    return pmod(col(id_col), lit(NUM_FOLDS)).cast("int")


def select_by_fold(fold_exprs: Sequence[Column]) -> Column:
    """Select the expression for the row's `fold`, given one expression per fold."""
    return array(*fold_exprs)[col("fold")]


def log_level_to_p_1(log_level: Column) -> Column:
    """Convert log(1 + p_1) back to p_1, clamped to the valid range."""
    return least(greatest(expm1(log_level), lit(_P_1.low)), lit(_P_1.high))
