"""DataFrame access to the star schema, independent of the data source."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame

from sensorlake.model import (
    CONCENTRATION,
    LOCATION,
    SENSOR,
    SHORT_TIME_NAMES,
    TABLES,
    TEMPERATURE,
    TIME,
    TableSpec,
)


class StarSchema:
    """The five warehouse tables, each loaded lazily on first access. Fact tables include a UTC `day` column."""

    def __init__(self, read: Callable[[TableSpec], DataFrame]):
        self._read = read
        self._opened: dict[TableSpec, DataFrame] = {}

    def __getitem__(self, spec: TableSpec) -> DataFrame:
        if spec not in self._opened:
            self._opened[spec] = self._read(spec)
        return self._opened[spec]

    @property
    def sensors(self) -> DataFrame:
        return self[SENSOR]

    @property
    def locations(self) -> DataFrame:
        return self[LOCATION]

    @property
    def hours(self) -> DataFrame:
        return self[TIME]

    @property
    def concentration(self) -> DataFrame:
        return self[CONCENTRATION]

    @property
    def temperature(self) -> DataFrame:
        return self[TEMPERATURE]

    def register_views(self) -> None:
        """Register a snapshot of each table as temp views under its name and short label, for a single SQL statement.

        The `time` view uses the short column names timestamp, year and month.
        """
        for spec in TABLES:
            self[spec].createOrReplaceTempView(spec.name)
            self[spec].withColumnsRenamed(SHORT_TIME_NAMES).createOrReplaceTempView(
                spec.label
            )
