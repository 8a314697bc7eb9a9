"""Common queries for looking up measurements by location and time."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date, datetime, time, timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, count, desc, lit

from sensorlake.analytics.common import join_time_dimension
from sensorlake.functions.clock import day_of_hour, ceil_time_id
from sensorlake.model import (
    CONCENTRATION,
    DIMENSIONS,
    FACTS,
    MEASURE_NAMES,
    TEMPERATURE,
    TableSpec,
)
from sensorlake.operators.facts import outer_join_facts, union_facts
from sensorlake.star import StarSchema


@dataclass(frozen=True)
class FactFilter:
    """Time and location predicates, combined with AND. `start` is inclusive and `end` is exclusive."""

    year: int | None = None
    start: datetime | None = None
    end: datetime | None = None
    country: str | None = None
    city: str | None = None
    location_id: int | None = None

    @classmethod
    def of_day(cls, day: date, **conditions) -> FactFilter:
        """Create a filter for one UTC day."""
        start = datetime.combine(day, time())
        return cls(start=start, end=start + timedelta(days=1), **conditions)

    def hours(self, star: StarSchema) -> DataFrame:
        """Return the matching rows of the time dimension."""
        hours = self._within_range(star.hours)
        return (
            hours if self.year is None else hours.filter(col("cal_year") == self.year)
        )

    def locations(self, star: StarSchema) -> DataFrame:
        """Return the matching rows of the location dimension."""
        locations = star.locations
        for name in ("country", "city", "location_id"):
            if getattr(self, name) is not None:
                locations = locations.filter(col(name) == getattr(self, name))
        return locations

    def facts_in_time(self, star: StarSchema, spec: TableSpec) -> DataFrame:
        """Return a table's facts for the matching hours, with their `ts`.

        Predicates on the ids are also applied directly to the fact table for partition pruning and predicate pushdown.
        A year is bounded by its first and last hour in the time dimension.
        """
        start_id, end_id = (
            bound and ceil_time_id(bound) for bound in (self.start, self.end)
        )
        if self.year is not None and None in (start_id, end_id):
            # Look up the year's time_id range in the time dimension.
            time_ids = [
                row.time_id for row in self.hours(star).select("time_id").collect()
            ]
            start_id = min(time_ids, default=0)
            end_id = max(time_ids, default=-1) + 1
        facts = star[spec]
        time_id = col("time_id")
        day = col("day")
        if start_id is not None:
            facts = facts.filter(
                (time_id >= start_id) & (day >= day_of_hour(lit(start_id)))
            )
        if end_id is not None:
            facts = facts.filter(
                (time_id < end_id) & (day <= day_of_hour(lit(end_id - 1)))
            )
        if self.location_id is not None:
            facts = facts.filter(col("location_id") == self.location_id)
        return facts.join(self.hours(star).select("time_id", "ts"), "time_id")

    def facts(self, star: StarSchema, spec: TableSpec) -> DataFrame:
        """Return a table's matching facts, with their `ts` and location columns."""
        return self.facts_in_time(star, spec).join(self.locations(star), "location_id")

    def _within_range(self, df: DataFrame) -> DataFrame:
        if self.start is not None:
            df = df.filter(col("time_id") >= ceil_time_id(self.start))
        return (
            df
            if self.end is None
            else df.filter(col("time_id") < ceil_time_id(self.end))
        )


def count_locations(star: StarSchema, fact_filter: FactFilter, by: str) -> DataFrame:
    """Count locations with matching particle facts per non-empty value of the address column `by`."""
    active = (
        fact_filter.facts_in_time(star, CONCENTRATION).select("location_id").distinct()
    )
    addresses = (
        fact_filter.locations(star).filter(col(by) != "").select("location_id", by)
    )
    return (
        active.join(addresses, "location_id")
        .groupBy(by)
        .agg(count("*").alias("location_count"))
    )


def active_sensor_types(star: StarSchema, fact_filter: FactFilter) -> DataFrame:
    """Return the distinct (sensor_type, location_id) pairs with matching particle facts."""
    active = (
        fact_filter.facts_in_time(star, CONCENTRATION)
        .select("sensor_id", "location_id")
        .distinct()
    )
    enriched = active.join(fact_filter.locations(star), "location_id").join(
        star.sensors, "sensor_id"
    )
    return enriched.select("sensor_type", "location_id").distinct()


def particle_series(star: StarSchema, fact_filter: FactFilter, limit: int) -> DataFrame:
    """Return p_1, p_2, latitude, longitude and ts for the first `limit` matching facts by hour, location and sensor."""
    first_rows = (
        fact_filter.facts(star, CONCENTRATION)
        .orderBy("time_id", "location_id", "sensor_id")
        .limit(limit)
    )
    return first_rows.select("p_1", "p_2", "latitude", "longitude", "ts")


def combined_series(
    star: StarSchema, fact_filter: FactFilter, coalesce_time: bool = False
) -> DataFrame:
    """Full outer join the matching particle and climate facts, keeping hours present on only one side.

    `ts` comes from the particle side, so it is null for climate-only hours unless `coalesce_time` is set.
    """
    particles = fact_filter.facts(star, CONCENTRATION).select(
        *CONCENTRATION.columns, "ts"
    )
    climate = fact_filter.facts(star, TEMPERATURE).select(
        *TEMPERATURE.columns, col("ts").alias("climate_ts")
    )
    ts = coalesce("ts", "climate_ts") if coalesce_time else col("ts")
    return outer_join_facts(particles, climate).select(
        *CONCENTRATION.attributes, *TEMPERATURE.attributes, ts.alias("ts")
    )


def loaded_hours(star: StarSchema) -> DataFrame:
    """Return the start timestamp of every hour in the warehouse, newest first."""
    return star.hours.select("ts").orderBy(desc("ts"))


def with_dimensions(facts: DataFrame, star: StarSchema) -> DataFrame:
    """Append all sensor, location and time dimension attributes to the facts."""
    joined = facts
    for spec in DIMENSIONS:
        joined = joined.join(star[spec], list(spec.key))
    return joined.select(
        *facts.columns, *(name for spec in DIMENSIONS for name in spec.attributes)
    )


def wide_facts(star: StarSchema) -> DataFrame:
    """Denormalize the star schema into one wide table."""
    return with_dimensions(union_facts({spec: star[spec] for spec in FACTS}), star)


def aligned_facts(star: StarSchema) -> DataFrame:
    """Full outer join particle and climate facts on location and hour, returning all pairs and unmatched facts."""
    pairs = outer_join_facts(
        star.concentration.drop("day"), star.temperature.drop("day")
    )
    return join_time_dimension(pairs, star, "ts").select(
        "location_id",
        "time_id",
        "particle_sensor_id",
        "climate_sensor_id",
        "ts",
        *MEASURE_NAMES,
    )
