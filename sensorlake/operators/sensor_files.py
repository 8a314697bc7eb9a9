"""Parsing and validation of sensor files, whose schemas vary from file to file.

Spark's CSV reader applies one header to all files by position, which would silently put particle values under
`temperature`. Instead, each file is a row with its full content in `csv_text` and is parsed using its own header.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    col,
    concat_ws,
    count,
    get,
    lit,
    posexplode,
    size,
    sort_array,
    split,
    struct,
    when,
)

from sensorlake.functions.parsing import parse_integer, parse_number, parse_time
from sensorlake.functions.text import data_lines, field_at, header_line, header_index
from sensorlake.model import MEASURES, REQUIRED_HEADER
from sensorlake.operators.frames import with_columns_evaluated_once

SEPARATOR = ";"
KNOWN_HEADER = (*REQUIRED_HEADER, *(measure.header_name for measure in MEASURES))
ACCEPTED = "accepted"

# Maps each column that identifies a reading to its header name and parser.
_IDENTITY_PARSERS: dict[str, tuple[str, Callable[[Column], Column]]] = {
    "sensor_id": ("sensor_id", parse_integer),
    "sensor_type": ("sensor_type", lambda text: text),
    "location_id": ("location", parse_integer),
    "lat": ("lat", parse_number),
    "lon": ("lon", parse_number),
    "ts": ("timestamp", parse_time),
}
FIRST_RECORD_COLUMNS = ("sensor_id", "sensor_type", "location_id", "lat", "lon")


def header_names(text: Column) -> Column:
    """Return the column names in a file's header."""
    return split(header_line(text), SEPARATOR)


def missing_header_names(names: Column) -> Column:
    """Return the required column names that are missing from a header."""
    return array_except(lit(list(REQUIRED_HEADER)), names)


def has_required_header(text: Column) -> Column:
    """Check that a file's header has all required columns, ignoring order and extra columns."""
    return size(missing_header_names(header_names(text))) == 0


def parse_files(files: DataFrame) -> DataFrame:
    """Replace `csv_text` with `missing_columns`, the data `lines` and the known columns' indices (`slots`)."""
    with_header = with_columns_evaluated_once(
        files, {"names": header_names(col("csv_text"))}
    )
    parsed_columns = {
        "missing_columns": array_join(missing_header_names(col("names")), ","),
        "slots": array(*(header_index(col("names"), name) for name in KNOWN_HEADER)),
        "lines": data_lines(col("csv_text")),
    }
    return with_columns_evaluated_once(with_header, parsed_columns).drop(
        "csv_text", "names"
    )


def with_validation_result(parsed_files: DataFrame) -> DataFrame:
    """Add a `verdict` struct with status, missing_columns, data_rows and, for accepted files, the first record."""
    first_row = with_columns_evaluated_once(
        parsed_files, {"fields": split(get("lines", 0), SEPARATOR)}
    )
    first_record = with_columns_evaluated_once(
        first_row, _parse_identity_columns(FIRST_RECORD_COLUMNS)
    )
    has_invalid_field = reduce(
        or_, (col(name).isNull() for name in FIRST_RECORD_COLUMNS)
    )
    status = (
        when(col("missing_columns") != "", "missing_columns")
        .when(size("lines") == 0, "no_data")
        .when(has_invalid_field, "bad_first_row")
        .otherwise(ACCEPTED)
    )
    result = struct(
        status.alias("status"),
        "missing_columns",
        size("lines").cast("bigint").alias("data_rows"),
        *(
            when(status == ACCEPTED, col(name)).alias(name)
            for name in FIRST_RECORD_COLUMNS
        ),
    )
    return with_columns_evaluated_once(first_record, {"verdict": result}).select(
        *parsed_files.columns, "verdict"
    )


def parse_raw_readings(
    lines: DataFrame, id_columns: Sequence[str] = tuple(_IDENTITY_PARSERS)
) -> DataFrame:
    """Parse each `line` into typed `id_columns` and raw string measures, using the column indices in `slots`."""
    df = with_columns_evaluated_once(lines, {"fields": split("line", SEPARATOR)})
    measures = {
        m.raw_name: when(_field_index(m.header_name) >= 0, _field_value(m.header_name))
        for m in MEASURES
    }
    return with_columns_evaluated_once(
        df, {**_parse_identity_columns(id_columns), **measures}
    ).drop("fields", "slots")


def validate_files(files: DataFrame) -> DataFrame:
    """Return one row per file: its input columns except `csv_text`, followed by the validation result fields."""
    metadata_columns = [name for name in files.columns if name != "csv_text"]
    return with_validation_result(parse_files(files)).select(
        *metadata_columns, "verdict.*"
    )


def read_rows(files: DataFrame) -> DataFrame:
    """Parse files that have the required header into typed rows. Invalid fields become null."""
    metadata_columns = [name for name in files.columns if name != "csv_text"]
    header_measures = concat_ws(
        ",", *(when(_field_index(m.header_name) >= 0, m.header_name) for m in MEASURES)
    )
    valid_files = with_columns_evaluated_once(
        parse_files(files).filter(col("missing_columns") == ""),
        {"header_measures": header_measures},
    )
    lines = valid_files.select(
        *metadata_columns,
        "slots",
        "header_measures",
        posexplode("lines").alias("position", "line"),
    )
    return parse_raw_readings(lines).select(
        *metadata_columns,
        (col("position") + 1).cast("bigint").alias("line_no"),
        *_IDENTITY_PARSERS,
        *(
            parse_number(col(measure.raw_name)).alias(measure.name)
            for measure in MEASURES
        ),
        "header_measures",
    )


def summarize_header_layouts(files: DataFrame) -> DataFrame:
    """Summarize files (object_key, csv_text) by distinct header, including the columns that a load would ignore."""
    text = col("csv_text")
    names = split("header", SEPARATOR)
    layouts = files.groupBy(header_line(text).alias("header")).agg(
        count("*").alias("file_count"),
        F.sum(size(data_lines(text))).alias("data_rows"),
        F.min("object_key").alias("first_key"),
    )
    ignored_columns = sort_array(array_except(names, lit(["", *KNOWN_HEADER])))
    return layouts.select(
        "header",
        (size(missing_header_names(names)) == 0).alias("is_valid"),
        array_join(ignored_columns, SEPARATOR).alias("ignored_columns"),
        "file_count",
        "data_rows",
        "first_key",
    )


def _field_index(header_name: str) -> Column:
    return col("slots")[KNOWN_HEADER.index(header_name)]


def _field_value(header_name: str) -> Column:
    return field_at(col("fields"), _field_index(header_name))


def _parse_identity_columns(names: Sequence[str]) -> dict[str, Column]:
    return {
        name: parse(_field_value(header_name))
        for name, (header_name, parse) in _IDENTITY_PARSERS.items()
        if name in names
    }
