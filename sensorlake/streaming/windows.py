"""Streaming views over on-time readings: a sliding window aggregation and a particle/climate interval join."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    explode,
    lit,
    pmod,
    sequence,
    when,
    window,
)

from sensorlake.analytics.common import CITY, get_location_addresses, outdoor_sensors
from sensorlake.functions.clock import from_instant, timestamp_literal, time_bucket
from sensorlake.operators.cleaning import clean_readings_for_measures
from sensorlake.operators.frames import union_by_name
from sensorlake.runtime import (
    hint_hash_join,
    materialize,
    pin,
    settings,
    task_count_for,
)
from sensorlake.sources.storage import temporary_folder
from sensorlake.sources.table import Table, make_day_partition
from sensorlake.star import StarSchema
from sensorlake.streaming.base import (
    TimelyReadingJob,
    join_static_dimension,
    with_event_time,
    batch_write_name,
)

# A (location, time bucket) key is hot if it has more particle readings than this.
_HOT_KEY_THRESHOLD = 256
_LOCATION_SLICE_KEY = ["location_id", "slice"]


class CitySlidingMeans(TimelyReadingJob):
    """Aggregates outdoor p_1 per city over sliding windows of `hours` hours, starting on every full hour."""

    output_mode = "update"

    def __init__(
        self, spark: SparkSession, path: str, star: StarSchema, hours: int = 3
    ):
        super().__init__(spark, path)
        self._star = star
        self._hours = hours
        columns = {
            **dict.fromkeys(CITY, "string"),
            "window_start": "timestamp_ntz",
            "reading_count": "bigint",
            "mean_p_1": "double",
            "max_p_1": "double",
        }
        self.output = Table(
            spark, f"{path}/windows", columns, make_day_partition("window_start")
        )

    def prepare(self, raw_df: DataFrame) -> DataFrame:
        outdoor_df = join_static_dimension(
            clean_readings_for_measures(raw_df, "p_1"),
            outdoor_sensors(self._star),
            "sensor_id",
        )
        enriched_df = join_static_dimension(
            outdoor_df, get_location_addresses(self._star, "city"), "location_id"
        )
        return (
            with_event_time(enriched_df, "event_time", [*CITY, "p_1"])
            .groupBy(*CITY, window("event_time", f"{self._hours} hours", "1 hour"))
            .agg(
                count("*").alias("reading_count"),
                avg("p_1").alias("mean_p_1"),
                F.max("p_1").alias("max_p_1"),
            )
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        updates_df = pin(
            batch_df.withColumn("window_start", from_instant(col("window.start"))).drop(
                "window"
            )
        )
        affected_partitions = self.output.partitions_of(updates_df)
        unchanged_df = (
            self.output.read(affected_partitions)
            .drop("day")
            .join(updates_df, [*CITY, "window_start"], "left_anti")
        )
        self.output.replace(
            unchanged_df.unionByName(updates_df),
            affected_partitions,
            batch_write_name(batch_id),
        )


class ParticleClimatePairs(TimelyReadingJob):
    """Joins particle and climate readings from the same location that are at most `tolerance` apart.

    Spark's stream-stream join would hold three days of readings in its state store. Instead, readings are appended
    to `recent`, and each micro-batch is joined with only the nearby ones. Hot keys are salted across `salts` tasks.
    """

    _SIDES = {"particle": ["p_1"], "climate": ["temperature", "humidity"]}

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        tolerance: timedelta = timedelta(minutes=5),
        salts: int = 8,
    ):
        super().__init__(spark, path)
        self._tolerance = tolerance
        self._width = max(2 * tolerance, timedelta(minutes=1))
        self._salts = salts
        columns = {
            "location_id": "bigint",
            "particle_sensor_id": "bigint",
            "particle_ts": "timestamp_ntz",
            "p_1": "double",
            "climate_sensor_id": "bigint",
            "climate_ts": "timestamp_ntz",
            "temperature": "double",
            "humidity": "double",
        }
        self.output = Table(
            spark, f"{path}/pairs", columns, make_day_partition("particle_ts")
        )
        reading_cols = {
            "side": "string",
            "location_id": "bigint",
            "sensor_id": "bigint",
            "ts": "timestamp_ntz",
        }
        measure_cols = {
            name: "double" for names in self._SIDES.values() for name in names
        }
        self.recent = Table(
            spark,
            f"{path}/recent",
            {**reading_cols, **measure_cols, "batch_id": "bigint"},
            make_day_partition("ts"),
        )

    def prepare(self, raw_df: DataFrame) -> DataFrame:
        """Emit each clean reading once per join side whose first measure is set, nulling the other side's measures."""
        clean_df = clean_readings_for_measures(
            raw_df, *(names[0] for names in self._SIDES.values())
        )
        sides = array(
            *(
                when(col(names[0]).isNotNull(), side)
                for side, names in self._SIDES.items()
            )
        )
        labelled_df = clean_df.withColumn("side", explode(sides)).filter(
            col("side").isNotNull()
        )
        measure_cols = (
            when(col("side") == side, col(name)).alias(name)
            for side, names in self._SIDES.items()
            for name in names
        )
        return labelled_df.select(
            "side", "location_id", "sensor_id", "ts", *measure_cols
        )

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        """Append a micro-batch to `recent`, then write the new pairs. If the job stops between the two writes, the
        stored `batch_id` still distinguishes this batch's readings from earlier ones on retry.
        """
        if self.is_done(batch_id):
            return
        with temporary_folder(self.spark, "readings") as temp_dir:
            new_df, metrics = self._arrived(batch_df, batch_id, temp_dir)
            history_df = self._earlier(
                new_df, metrics["first"], metrics["last"], batch_id, temp_dir
            )
            if not self.recent.has_write(batch_write_name(batch_id)):
                self.recent.append(new_df, batch_write_name(batch_id))
            num_partitions = task_count_for(
                self.spark, metrics["rows"] + history_df.count()
            )
            super().process(self._pairs(new_df, history_df, num_partitions), batch_id)

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        self.output.append(batch_df, batch_write_name(batch_id))

    def _slices(self) -> tuple[Column, Column]:
        """Return a reading's time bucket and a generator expression over all buckets that could contain a match."""
        ts = col("ts")
        tolerance = lit(self._tolerance)
        min_bucket, bucket, max_bucket = (
            time_bucket(ts_col, self._width)
            for ts_col in (ts - tolerance, ts, ts + tolerance)
        )
        return bucket, explode(sequence(min_bucket, max_bucket))

    def _arrived(
        self, batch_df: DataFrame, batch_id: int, temp_dir: str
    ) -> tuple[DataFrame, dict]:
        """Materialize a micro-batch, partitioned so that each side can be read separately. Return it with the metrics
        observed during the write: the row count (`rows`) and the time range of possible matches (`first`, `last`).
        """
        observation = Observation()
        tolerance = lit(self._tolerance)
        ts_bounds = (F.min("ts") - tolerance).alias("first"), (
            F.max("ts") + tolerance
        ).alias("last")
        observed_df = batch_df.withColumn("batch_id", lit(batch_id)).observe(
            observation, count("*").alias("rows"), *ts_bounds
        )
        # Spark sorts a task's rows by partition column unless the concurrent writer limit exceeds the partition count.
        with settings(
            batch_df.sparkSession,
            {"spark.sql.maxConcurrentOutputFileWriters": str(len(self._SIDES) + 1)},
        ):
            new_df = materialize(
                observed_df, f"{temp_dir}/arrived", partition_by="side"
            )
        return new_df, observation.get

    def _earlier(
        self,
        new_df: DataFrame,
        min_ts: datetime | None,
        max_ts: datetime | None,
        batch_id: int,
        temp_dir: str,
    ) -> DataFrame:
        """Return prior batches' readings in the locations and buckets this batch can match. Other days are pruned."""
        day_partitions = [
            day
            for day in self.recent.partitions()
            if min_ts and str(min_ts.date()) <= day <= str(max_ts.date())
        ]
        if not day_partitions:
            return new_df.limit(0)
        bucket, candidate_buckets = self._slices()
        is_in_range = col("ts").between(
            timestamp_literal(min_ts), timestamp_literal(max_ts)
        )
        history_df = (
            self.recent.read(day_partitions)
            .filter(is_in_range & (col("batch_id") < batch_id))
            .withColumn("slice", bucket)
        )
        join_keys_df = materialize(
            new_df.select("location_id", candidate_buckets.alias("slice")).distinct(),
            f"{temp_dir}/cells",
        )
        candidates_df = history_df.join(
            hint_hash_join(join_keys_df), _LOCATION_SLICE_KEY, "left_semi"
        )
        return materialize(candidates_df.select(*new_df.columns), f"{temp_dir}/earlier")

    def _pairs(
        self, new_df: DataFrame, history_df: DataFrame, num_partitions: int
    ) -> DataFrame:
        """Return the pairs that include at least one new reading. Two historical readings are never compared.

        The join key is the location and a time bucket. Hot keys are also salted to reduce skew: each particle
        reading is hashed to one salt, and each climate reading is replicated across all salts.
        """
        combined_df, tolerance, (bucket, candidate_buckets) = (
            union_by_name([new_df, history_df]),
            lit(self._tolerance),
            self._slices(),
        )
        key_counts_df = (
            combined_df.filter("side = 'particle'")
            .groupBy("location_id", bucket.alias("slice"))
            .count()
        )
        hot_keys_df = hint_hash_join(
            pin(key_counts_df.filter(col("count") > _HOT_KEY_THRESHOLD))
        )
        num_salts = when(col("count").isNull(), 1).otherwise(self._salts)
        hashed_salt = pmod(F.hash("sensor_id", "ts"), num_salts)
        all_salts = explode(sequence(lit(0), num_salts - 1))

        def prepare_join_side(
            df: DataFrame, side: str, bucket_col: Column, salt_col: Column
        ) -> DataFrame:
            df = (
                df.filter(col("side") == side)
                .withColumn("slice", bucket_col)
                .join(hot_keys_df, _LOCATION_SLICE_KEY, "left")
            )
            prefixed_cols = (
                col(column).alias(f"{side}_{column}") for column in ("sensor_id", "ts")
            )
            salted_df = df.select(
                *_LOCATION_SLICE_KEY,
                salt_col.alias("salt"),
                *prefixed_cols,
                *self._SIDES[side],
            )
            return salted_df.repartition(num_partitions, *_LOCATION_SLICE_KEY, "salt")

        def join_sides(particle_df: DataFrame, climate_df: DataFrame) -> DataFrame:
            climate_df = prepare_join_side(
                climate_df, "climate", candidate_buckets, all_salts
            ).hint("merge")
            return prepare_join_side(particle_df, "particle", bucket, hashed_salt).join(
                climate_df, [*_LOCATION_SLICE_KEY, "salt"]
            )

        is_within_tolerance = col("particle_ts").between(
            col("climate_ts") - tolerance, col("climate_ts") + tolerance
        )
        return (
            union_by_name(
                [join_sides(new_df, combined_df), join_sides(history_df, new_df)]
            )
            .filter(is_within_tolerance)
            .drop("slice", "salt")
        )
