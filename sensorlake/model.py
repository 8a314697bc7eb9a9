"""Definitions of the five measures and the star schema that stores their hourly means."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass


@dataclass(frozen=True)
class Measure:
    """A measured quantity with its warehouse, raw and file header column names and its valid range."""

    name: str
    raw_name: str
    header_name: str
    low: float
    high: float


# Inclusive valid ranges, in °C, percent, Pa and µg/m³.
MEASURES = (
    Measure("temperature", "temperature", "temperature", -60.0, 60.0),
    Measure("humidity", "humidity", "humidity", 0.0, 100.0),
    Measure("pressure", "pressure", "pressure", 80_000.0, 120_000.0),
    Measure("p_1", "p1", "P1", 0.0, 1_000.0),
    Measure("p_2", "p2", "P2", 0.0, 1_000.0),
)
MEASURE_NAMES = tuple(measure.name for measure in MEASURES)

# A sensor file is rejected if its header is missing any of these columns.
REQUIRED_HEADER = ("sensor_id", "sensor_type", "location", "lat", "lon", "timestamp")

# A parsed but uncleaned sensor file row, plus the file's arrival timestamp.
RAW_READING_SCHEMA = {
    "file_name": "string",
    "line_no": "bigint",
    "sensor_id": "bigint",
    "sensor_type": "string",
    "location_id": "bigint",
    "lat": "double",
    "lon": "double",
    "ts": "timestamp_ntz",
    **{measure.raw_name: "string" for measure in MEASURES},
    "staged_at": "timestamp_ntz",
}

FACT_KEY = ("location_id", "time_id", "sensor_id")

# Time dimension column aliases used in CSV files and the short SQL view.
SHORT_TIME_NAMES = {"ts": "timestamp", "cal_year": "year", "cal_month": "month"}


def to_ddl(columns: Mapping[str, str]) -> str:
    """Build a DDL schema string from a mapping of column names to types."""
    return ", ".join(f"`{name}` {data_type}" for name, data_type in columns.items())


@dataclass(frozen=True, eq=False)
class TableSpec:
    """A warehouse table definition. `label` is its name in reports; `folder` is its transformed zone directory."""

    name: str
    label: str
    folder: str
    key: tuple[str, ...]
    columns: Mapping[str, str]

    @property
    def attributes(self) -> list[str]:
        """The non-key columns. For a fact table, these are its measures."""
        return [name for name in self.columns if name not in self.key]


SENSOR = TableSpec(
    name="dim_sensor",
    label="sensor",
    folder="sensors",
    key=("sensor_id",),
    columns={"sensor_id": "bigint", "sensor_type": "string", "is_indoor": "boolean"},
)
LOCATION = TableSpec(
    name="dim_location",
    label="location",
    folder="locations",
    key=("location_id",),
    columns={
        "location_id": "bigint",
        "latitude": "double",
        "longitude": "double",
        "city": "string",
        "country": "string",
        "state": "string",
        "zipcode": "string",
        "country_code": "string",
        "timezone": "string",
    },
)
TIME = TableSpec(
    name="dim_time",
    label="time",
    folder="time",
    key=("time_id",),
    columns={
        "time_id": "bigint",
        "ts": "timestamp_ntz",
        "cal_year": "smallint",
        "cal_month": "smallint",
        "day_of_week": "smallint",
        "isweekend": "boolean",
    },
)
CONCENTRATION = TableSpec(
    name="fact_concentration",
    label="concentration",
    folder="concentration",
    key=FACT_KEY,
    columns={**dict.fromkeys(FACT_KEY, "bigint"), "p_1": "double", "p_2": "double"},
)
TEMPERATURE = TableSpec(
    name="fact_temperature",
    label="temperature",
    folder="temperature",
    key=FACT_KEY,
    columns={
        **dict.fromkeys(FACT_KEY, "bigint"),
        "temperature": "double",
        "humidity": "double",
        "pressure": "double",
    },
)

DIMENSIONS = (SENSOR, LOCATION, TIME)
FACTS = (CONCENTRATION, TEMPERATURE)
TABLES = DIMENSIONS + FACTS
