"""Single-pass validation and aggregation of a batch of sensor files.

A load needs three outputs from the same files: per-file validation results, hourly means of the valid readings, and
the invalid readings. Reading and parsing the text is the most expensive step, so one aggregation produces all three:
valid readings are grouped by hour, while the header line and each invalid line form single-row groups.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_prepend,
    avg,
    col,
    count,
    lit,
    posexplode,
    struct,
    when,
)

from sensorlake.functions.clock import hour_key
from sensorlake.model import FACT_KEY, MEASURE_NAMES, MEASURES, Measure
from sensorlake.operators import cleaning, sensor_files
from sensorlake.operators.frames import with_columns_evaluated_once

_HEADER_LINE_NO = 0


def build_digest_rows(
    files: DataFrame, measures: Sequence[Measure] = MEASURES
) -> DataFrame:
    """Build the rows backing a `Digest` from files (file_name, csv_text). File names must be unique."""
    validated_files = sensor_files.with_validation_result(
        sensor_files.parse_files(files)
    )
    is_accepted = col("verdict.status") == sensor_files.ACCEPTED
    padded_lines = when(is_accepted, array_prepend("lines", "")).otherwise(
        array(lit(""))
    )
    lines = validated_files.select(
        "file_name",
        "slots",
        "verdict",
        posexplode(padded_lines).alias("line_no", "line"),
    )
    readings = cleaning.with_parsed_measures(
        sensor_files.parse_raw_readings(lines, cleaning.READING_KEYS), measures
    )
    readings = with_columns_evaluated_once(
        readings, {"clean": cleaning.is_clean(measures)}
    )

    is_clean = col("clean")
    is_header = col("line_no") == _HEADER_LINE_NO
    validation_error = struct(
        *(
            value.alias(name)
            for name, value in cleaning.first_validation_error(measures).items()
        ),
        "line",
    )
    group_keys = {
        "location_id": when(is_clean, col("location_id")),
        "time_id": when(is_clean, hour_key(col("ts"))),
        "sensor_id": when(is_clean, col("sensor_id")),
        "line_no": when(~is_clean, col("line_no").cast("bigint")),
        "verdict": when(is_header, col("verdict")),
        "fault": when(~is_clean & ~is_header, validation_error),
    }
    return readings.groupBy(
        "file_name", *(value.alias(name) for name, value in group_keys.items())
    ).agg(
        count("*").alias("reading_count"),
        *(avg(name).alias(name) for name in MEASURE_NAMES),
    )


@dataclass(frozen=True)
class Digest:
    """Views over the materialized output of `build_digest_rows`."""

    rows: DataFrame

    @property
    def verdicts(self) -> DataFrame:
        """One validation result per file: file_name, status, missing_columns, data_rows and the first record."""
        return self.rows.filter(col("line_no") == _HEADER_LINE_NO).select(
            "file_name", "verdict.*"
        )

    @property
    def accepted_files(self) -> DataFrame:
        """Validation results for accepted files, each of which has a first record."""
        return self.verdicts.filter(col("status") == sensor_files.ACCEPTED)

    @property
    def refused_files(self) -> DataFrame:
        """Files that failed validation, as (file_name, reason, missing_columns)."""
        rejected = self.verdicts.filter(col("status") != sensor_files.ACCEPTED)
        return rejected.select(
            "file_name", col("status").alias("reason"), "missing_columns"
        )

    @property
    def faulty_readings(self) -> DataFrame:
        """Raw lines dropped from accepted files, each with its first validation error."""
        return self.rows.filter(col("line_no") > _HEADER_LINE_NO).select(
            "file_name", "line_no", "fault.*"
        )

    @property
    def hourly(self) -> DataFrame:
        """Means per file, sensor, location and hour, including hours from files with no measures."""
        return self.rows.filter(col("time_id").isNotNull()).select(
            "file_name", *FACT_KEY, "reading_count", *MEASURE_NAMES
        )
