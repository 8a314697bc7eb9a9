"""Parsing of the transformed zone's files: CSV with a header, one warehouse table per file.

A file's folder determines its table, and its header determines the column positions. A line break always ends a row,
even inside quotes. Input files are rows of (object_key, csv_text). No data row is dropped: each is either parsed into
typed columns or flagged with a validation error in `fault`.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, coalesce, col, posexplode, size, struct, when

from sensorlake.functions.clock import is_weekend
from sensorlake.functions.parsing import parse_integer, parse_number, parse_time
from sensorlake.functions.text import (
    data_lines,
    field_at,
    header_line,
    parent_name,
    header_index,
    split_quoted,
)
from sensorlake.model import (
    FACT_KEY,
    FACTS,
    LOCATION,
    MEASURES,
    SENSOR,
    SHORT_TIME_NAMES,
    TIME,
    TableSpec,
)
from sensorlake.operators.frames import with_columns_evaluated_once

ROW_ORDER = ("object_key", "line_no")
FIELD_COUNT = "field_count"

# The CSV header for each table, followed by the header-to-warehouse mapping for column names that differ.
HEADERS: dict[TableSpec, tuple[str, ...]] = {
    SENSOR: ("sensor_id", "sensor_type", "is_indoor"),
    LOCATION: (
        "location_id",
        "latitude",
        "longitude",
        "city",
        "state",
        "country",
        "country_code",
        "zipcode",
        "timezone",
    ),
    TIME: ("time_id", "year", "month", "day_of_week", "timestamp"),
    **{
        spec: (*FACT_KEY, *(m.header_name for m in MEASURES if m.name in spec.columns))
        for spec in FACTS
    },
}
COLUMN_NAMES = {
    **{short_name: name for name, short_name in SHORT_TIME_NAMES.items()},
    **{measure.header_name: measure.name for measure in MEASURES},
}

# Nullable string columns and the values that are parsed as null.
_OPTIONAL_TEXT = ("country_code", "zipcode", "timezone")
_NULL_MARKERS = ("", "None")


def get_column_mapping(spec: TableSpec) -> dict[str, str]:
    """Map a table's CSV header names to its warehouse column names."""
    return {
        header_name: COLUMN_NAMES.get(header_name, header_name)
        for header_name in HEADERS[spec]
    }


def parse_dimension_rows(files: DataFrame, spec: TableSpec) -> DataFrame:
    """Parse each data row in a dimension's folder into its source position, `line`, `fault` and the table's columns."""
    mapping = get_column_mapping(spec)
    rows = _split_rows(files, [spec], list(mapping))
    parsed = with_columns_evaluated_once(
        rows,
        {name: _parse_column(name, spec.columns[name]) for name in mapping.values()},
    )
    if spec is TIME:
        parsed = parsed.withColumn("isweekend", is_weekend(col("day_of_week")))
    required_columns = [
        name
        for name in mapping.values()
        if spec.columns[name] not in ("string", "boolean")
    ]
    return parsed.select(
        *ROW_ORDER,
        "line",
        _validation_error(required_columns).alias("fault"),
        *spec.columns,
    )


def fact_rows(files: DataFrame, specs: Sequence[TableSpec] = FACTS) -> DataFrame:
    """Parse each data row in the fact folders into its source position, `line`, `fault` and the common fact columns.

    Missing or non-numeric measures become null and are not validation errors. Value ranges are not revalidated.
    """
    rows = _split_rows(
        files, specs, [*FACT_KEY, *(measure.header_name for measure in MEASURES)]
    )
    key_columns = {name: _parse_column(name, "bigint") for name in FACT_KEY}
    measures = {
        name: when(col("folder") == spec.folder, _parse_column(name, "double"))
        for spec in FACTS
        for name in spec.attributes
    }
    label = coalesce(
        *(when(col("folder") == spec.folder, spec.label) for spec in specs)
    )
    return with_columns_evaluated_once(rows, {**key_columns, **measures}).select(
        *ROW_ORDER,
        "line",
        _validation_error(FACT_KEY).alias("fault"),
        label.alias("fact_table"),
        *FACT_KEY,
        *(measure.name for measure in MEASURES),
    )


def _split_rows(
    files: DataFrame, specs: Sequence[TableSpec], header_names: Sequence[str]
) -> DataFrame:
    """Explode the tables' files into data rows, with the requested fields in a `text` struct keyed by column name."""
    selected_files = files.withColumn("folder", parent_name(col("object_key")))
    selected_files = selected_files.filter(
        col("folder").isin([spec.folder for spec in specs])
    )
    with_header = with_columns_evaluated_once(
        selected_files, {"names": split_quoted(header_line(col("csv_text")))}
    )
    layout = {
        "width": size("names"),
        "slots": array(*(header_index(col("names"), name) for name in header_names)),
    }
    lines = with_columns_evaluated_once(with_header, layout).select(
        "object_key",
        "folder",
        *layout,
        posexplode(data_lines(col("csv_text"))).alias("position", "line"),
    )
    fields = col("fields")
    raw_values = (
        field_at(fields, col("slots")[index]).alias(COLUMN_NAMES.get(name, name))
        for index, name in enumerate(header_names)
    )
    return lines.withColumn("fields", split_quoted(col("line"))).select(
        "object_key",
        (col("position") + 1).cast("bigint").alias("line_no"),
        "line",
        "folder",
        (size(fields) == col("width")).alias("complete"),
        struct(*raw_values).alias("text"),
    )


def _parse_column(name: str, data_type: str) -> Column:
    text = col("text")[name]
    if data_type in ("bigint", "smallint"):
        return parse_integer(text).try_cast(data_type)
    if data_type == "double":
        return parse_number(text)
    if data_type == "timestamp_ntz":
        return parse_time(text)
    if data_type == "boolean":
        return text.rlike(r"(?i)\Atrue\z")
    return when(~text.isin(*_NULL_MARKERS), text) if name in _OPTIONAL_TEXT else text


def _validation_error(required_columns: Sequence[str]) -> Column:
    """Return 'field_count' on a field count mismatch, else the first null required column's name, or null if valid."""
    column_errors = (when(col(name).isNull(), name) for name in required_columns)
    return coalesce(when(~col("complete"), FIELD_COUNT), *column_errors)
