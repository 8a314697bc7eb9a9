"""Estimate a location's daily particle level from nearby sensors."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    explode,
    floor,
    lit,
    log1p,
    posexplode,
    struct,
    try_divide,
    when,
)

from sensorlake.analytics.common import location_levels
from sensorlake.analytics.maps import coordinates
from sensorlake.models.linear import (
    NUM_FOLDS,
    fit_ridge,
    assign_fold,
    select_by_fold,
    log_level_to_p_1,
)
from sensorlake.operators.frames import with_columns_evaluated_once
from sensorlake.runtime import broadcast_if_small, pin
from sensorlake.star import StarSchema

# Grid cell sizes in degrees, from coarse to fine. The first grid is a single global cell.
_GRID_SIZES = (720.0, 8.0, 2.0, 0.5, 0.125)
FEATURES = tuple(f"refinement_{grid}" for grid in range(1, len(_GRID_SIZES)))


def estimate_held_out(star: StarSchema) -> DataFrame:
    """Return each location's actual and predicted daily p_1, holding out its fold from both features and training.

    The estimate starts from the daily network-wide mean and is refined by the mean of each finer grid cell, weighted
    by the cell's location count. A ridge regression learns the weight of each refinement. Sums are pre-aggregated by
    cell and fold, which avoids a pairwise join of locations even in dense areas.
    """
    daily_df = location_levels(star, "day").join(coordinates(star), "location_id")
    daily_df = pin(
        daily_df.withColumns(
            {"level": log1p("p_1"), "fold": assign_fold("location_id")}
        )
    )
    enriched_df = pin(_with_cell_totals(daily_df))

    splits_df = enriched_df.withColumn(
        "held_out", explode(lit(list(range(NUM_FOLDS))))
    ).filter("fold != held_out")
    training_df = _with_features(splits_df).dropna(subset="estimate")
    models = fit_ridge(
        training_df, FEATURES, col("level") - col("estimate"), by=col("held_out")
    )
    fallback_means = daily_df.agg(
        *(avg(when(col("fold") != fold, col("level"))) for fold in range(NUM_FOLDS))
    ).first()

    prediction = select_by_fold(
        [
            coalesce(
                col("estimate") + models[fold].predict(),
                lit(fallback_means[fold] or 0.0),
            )
            for fold in range(NUM_FOLDS)
        ]
    )
    return _with_features(enriched_df.withColumn("held_out", col("fold"))).select(
        "location_id",
        "day",
        "fold",
        col("p_1").alias("actual_p_1"),
        log_level_to_p_1(prediction).alias("predicted_p_1"),
    )


def _with_cell_totals(daily_df: DataFrame) -> DataFrame:
    """For each grid, add the sum and count of levels in the row's cell and day, as arrays indexed by held-out fold."""
    training_levels = [
        when(col("fold") != fold, col("level")) for fold in range(NUM_FOLDS)
    ]
    sums = array(*(coalesce(F.sum(level), lit(0.0)) for level in training_levels))
    counts = array(*(F.count(level) for level in training_levels))
    cells = [
        struct(
            floor((col("latitude") + 90) / degrees),
            floor((col("longitude") + 180) / degrees),
        )
        for degrees in _GRID_SIZES
    ]
    exploded_df = daily_df.select("*", posexplode(array(*cells)).alias("grid", "cell"))
    totals_df = pin(
        exploded_df.groupBy("grid", "day", "cell").agg(
            sums.alias("sums"), counts.alias("counts")
        )
    )
    row_counts = dict(totals_df.groupBy("grid").count().collect())
    enriched_df = daily_df
    for grid, cell in enumerate(cells):
        grid_df = (
            totals_df.filter(col("grid") == grid)
            .drop("grid")
            .toDF("day", "cell", f"sums_{grid}", f"counts_{grid}")
        )
        grid_df = broadcast_if_small(grid_df, row_counts.get(grid, 0))
        enriched_df = (
            enriched_df.withColumn("cell", cell)
            .join(grid_df, ["day", "cell"])
            .drop("cell")
        )
    return enriched_df.drop("latitude", "longitude")


def _with_features(df: DataFrame) -> DataFrame:
    """Add `estimate` and the refinement features from all other locations outside the `held_out` fold; null if none."""

    def leave_one_out(totals_col: str, row_value: Column) -> Column:
        return col(totals_col)[col("held_out")] - when(
            col("held_out") != col("fold"), row_value
        ).otherwise(0)

    totals = [
        (
            leave_one_out(f"sums_{grid}", col("level")),
            leave_one_out(f"counts_{grid}", lit(1)),
        )
        for grid in range(len(_GRID_SIZES))
    ]
    estimate = try_divide(*totals[0])
    refinements = {}
    for name, (total, count) in zip(FEATURES, totals[1:]):
        refined = (total + estimate) / (count + 1)
        estimate, refinements[name] = refined, refined - estimate
    return with_columns_evaluated_once(df, {"estimate": estimate, **refinements})
