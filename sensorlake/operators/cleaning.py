"""Validate and deduplicate raw readings.

A raw reading has typed keys and string measures. A null measure means the source file has no such column and is
allowed, whereas any non-numeric or out-of-range value invalidates the whole reading.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import and_, or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct, when

from sensorlake.functions.parsing import finite_or_null, parse_decimal
from sensorlake.model import MEASURES, Measure
from sensorlake.operators.frames import with_columns_evaluated_once

READING_KEYS = ("sensor_id", "location_id", "ts")
MISSING_KEY, NOT_A_NUMBER, OUT_OF_RANGE = REASONS = (
    "missing_key",
    "not_a_number",
    "out_of_range",
)
ERROR_COLUMNS = {"reason": "string", "bad_column": "string", "bad_value": "string"}


def text_column(measure: Measure) -> str:
    """Return the name of the column where `with_parsed_measures` keeps a measure's raw string."""
    return f"{measure.name}_text"


def with_parsed_measures(
    raw_df: DataFrame, measures: Sequence[Measure] = MEASURES
) -> DataFrame:
    """Parse each measure once into a double under its warehouse name, keeping the raw string in `text_column`."""
    renamed_df = raw_df.withColumnsRenamed(
        {measure.raw_name: text_column(measure) for measure in measures}
    )
    return with_columns_evaluated_once(
        renamed_df,
        {
            measure.name: parse_decimal(col(text_column(measure)))
            for measure in measures
        },
    )


def is_clean(measures: Sequence[Measure] = MEASURES) -> Column:
    """Return whether a `with_parsed_measures` row has all keys and every provided measure is valid. Never null."""
    key_checks = [col(key).isNotNull() for key in READING_KEYS]
    measure_checks = [
        col(text_column(m)).isNull()
        | (col(m.name).isNotNull() & col(m.name).between(m.low, m.high))
        for m in measures
    ]
    return reduce(and_, key_checks + measure_checks)


def first_validation_error(measures: Sequence[Measure] = MEASURES) -> dict[str, Column]:
    """Return the reason, column and raw value of a `with_parsed_measures` row's first error; all null if valid."""
    raw_values = {measure: col(text_column(measure)) for measure in measures}
    checks = [
        *((col(key).isNull(), MISSING_KEY, key, None) for key in READING_KEYS),
        *(
            (
                raw_values[m].isNotNull() & finite_or_null(col(m.name)).isNull(),
                NOT_A_NUMBER,
                m.raw_name,
                raw_values[m],
            )
            for m in measures
        ),
        *(
            (
                ~col(m.name).between(m.low, m.high),
                OUT_OF_RANGE,
                m.raw_name,
                raw_values[m],
            )
            for m in measures
        ),
    ]
    columns = {}
    for index, name in enumerate(ERROR_COLUMNS, start=1):
        first_case = when(checks[0][0], checks[0][index])
        columns[name] = reduce(
            lambda acc, check: acc.when(check[0], check[index]), checks[1:], first_case
        )
    return columns


def clean_readings(
    raw_df: DataFrame, measures: Sequence[Measure] = MEASURES
) -> DataFrame:
    """Return valid readings with numeric measures, preserving other columns and duplicates. Supports streaming."""
    keyed_df = raw_df.filter(
        reduce(and_, (col(key).isNotNull() for key in READING_KEYS))
    )
    return (
        with_parsed_measures(keyed_df, measures)
        .filter(is_clean(measures))
        .drop(*map(text_column, measures))
    )


def clean_readings_for_measures(raw_df: DataFrame, *measure_names: str) -> DataFrame:
    """Return valid readings with any of the given measures. Other rows are filtered at the scan and never parsed."""
    raw_names = {measure.name: measure.raw_name for measure in MEASURES}
    return clean_readings(
        raw_df.filter(
            reduce(or_, (col(raw_names[name]).isNotNull() for name in measure_names))
        )
    )


def faulty_readings(
    raw_df: DataFrame, measures: Sequence[Measure] = MEASURES
) -> DataFrame:
    """Return exactly the readings that `clean_readings` rejects, with their raw values and the `ERROR_COLUMNS`."""
    invalid_df = (
        with_parsed_measures(raw_df, measures)
        .filter(~is_clean(measures))
        .withColumns(first_validation_error(measures))
    )
    unparsed_df = invalid_df.drop(*(measure.name for measure in measures))
    return unparsed_df.withColumnsRenamed(
        {text_column(measure): measure.raw_name for measure in measures}
    )


def deduplicate_readings(
    clean_df: DataFrame, columns: Sequence[str], within: Sequence[str] = ()
) -> DataFrame:
    """Deduplicate on (sensor_id, ts), keeping the given `columns` from the earliest-arriving reading.

    `within` lists extra grouping columns determined by (sensor_id, ts). Input partitioned by them is not shuffled.
    """
    order_cols = ("staged_at", "file_name", "line_no")
    earliest = F.min(
        struct(*order_cols, *(name for name in columns if name not in order_cols))
    )
    deduplicated_df = clean_df.groupBy("sensor_id", "ts", *within).agg(
        earliest.alias("winner")
    )
    return deduplicated_df.select(
        "sensor_id", "ts", *within, *(f"winner.{name}" for name in columns)
    )
