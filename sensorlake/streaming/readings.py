"""Streaming views that accept arbitrarily late readings.

A watermark could never evict their state, so the output table itself serves as the state: each micro-batch is
aggregated first and then merged with only the hour or day partitions it affects.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, struct, try_divide

from sensorlake.analytics.common import partial_means
from sensorlake.functions.clock import hour_key
from sensorlake.model import FACT_KEY, MEASURE_NAMES
from sensorlake.operators.cleaning import clean_readings, deduplicate_readings
from sensorlake.runtime import hint_hash_join, materialize, pin
from sensorlake.sources.storage import temporary_folder
from sensorlake.sources.table import Partition, Table, make_day_partition
from sensorlake.streaming.base import ReadingJob, batch_write_name

_SOURCE_COLUMNS = {"file_name": "string", "line_no": "bigint"}


class HourlyMeans(ReadingJob):
    """Maintains the mean of each measure per location, hour and sensor, over the clean readings from all files."""

    _TOTALS = {
        "reading_count": "bigint",
        **{f"sum_{name}": "double" for name in MEASURE_NAMES},
        **{f"n_{name}": "bigint" for name in MEASURE_NAMES},
    }

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path)
        columns = {**dict.fromkeys(FACT_KEY, "bigint"), **self._TOTALS}
        self.output = Table(
            spark, f"{path}/hours", columns, Partition("time_id", "bigint")
        )

    def prepare(self, raw_df: DataFrame) -> DataFrame:
        return (
            clean_readings(raw_df)
            .withColumn("time_id", hour_key(col("ts")))
            .select(*FACT_KEY, *MEASURE_NAMES)
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        batch_totals_df = pin(
            batch_df.groupBy(*FACT_KEY).agg(
                count("*").alias("reading_count"), *partial_means(MEASURE_NAMES)
            )
        )
        affected_partitions = self.output.partitions_of(batch_totals_df)
        combined_df = batch_totals_df.unionByName(self.output.read(affected_partitions))
        merged_df = combined_df.groupBy(*FACT_KEY).agg(
            *(F.sum(name).alias(name) for name in self._TOTALS)
        )
        self.output.replace(merged_df, affected_partitions, batch_write_name(batch_id))

    def result(self) -> DataFrame:
        mean_cols = (
            try_divide(f"sum_{name}", f"n_{name}").alias(name) for name in MEASURE_NAMES
        )
        return self.output.read().select(*FACT_KEY, "reading_count", *mean_cols)


class DistinctReadings(ReadingJob):
    """Deduplicates clean readings by sensor and timestamp, keeping the first to arrive however late a duplicate is."""

    _CARRIED = {
        "location_id": "bigint",
        **_SOURCE_COLUMNS,
        **dict.fromkeys(MEASURE_NAMES, "double"),
    }

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path)
        columns = {"sensor_id": "bigint", "ts": "timestamp_ntz", **self._CARRIED}
        self.output = Table(
            spark, f"{path}/readings", columns, make_day_partition("ts")
        )

    def prepare(self, raw_df: DataFrame) -> DataFrame:
        return clean_readings(raw_df).select(
            "sensor_id", "ts", "staged_at", *self._CARRIED
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        deduplicated_df = pin(deduplicate_readings(batch_df, list(self._CARRIED)))
        existing_df = self.output.read(self.output.partitions_of(deduplicated_df))
        self.output.append(
            deduplicated_df.join(existing_df, ["sensor_id", "ts"], "left_anti"),
            batch_write_name(batch_id),
        )


class CurrentValues(ReadingJob):
    """Maintains the latest clean value for each sensor and measure. Future-dated readings are ignored."""

    _RECENCY = {"ts": "timestamp_ntz", "staged_at": "timestamp_ntz", **_SOURCE_COLUMNS}
    _PLACE = {"location_id": "bigint", "lat": "double", "lon": "double"}

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path)
        columns = {
            "sensor_id": "bigint",
            "measure": "string",
            "latest_value": "double",
            **self._RECENCY,
            **self._PLACE,
        }
        self.output = Table(spark, f"{path}/values", columns)

    def prepare(self, raw_df: DataFrame) -> DataFrame:
        clean_df = clean_readings(raw_df.filter(col("ts") <= col("staged_at")))
        id_cols = ["sensor_id", *self._RECENCY, *self._PLACE]
        unpivoted_df = clean_df.unpivot(
            id_cols, list(MEASURE_NAMES), "measure", "latest_value"
        )
        return unpivoted_df.filter(col("latest_value").isNotNull())

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        """Upsert the latest values. Prefilter to each key's latest timestamp, since max(struct) sorts all its input."""
        key_cols = ["sensor_id", "measure"]
        latest_struct = F.max(
            struct(*self._RECENCY, "latest_value", *self._PLACE)
        ).alias("latest")
        with temporary_folder(self.spark, "instants") as temp_dir:
            max_ts_df = materialize(
                batch_df.groupBy(*key_cols).agg(F.max("ts").alias("ts")), temp_dir
            )
            candidates_df = batch_df.join(
                hint_hash_join(max_ts_df), [*key_cols, "ts"], "left_semi"
            )
            latest_df = (
                candidates_df.unionByName(self.output.read())
                .groupBy(*key_cols)
                .agg(latest_struct)
            )
            self.output.replace(
                latest_df.select(*key_cols, "latest.*"), name=batch_write_name(batch_id)
            )

    def result(self) -> DataFrame:
        return super().result().drop("staged_at", *_SOURCE_COLUMNS)
