"""Live views of sessions and alerts, whose intervals can change when late readings arrive.

Each batch rewrites only the unsettled intervals. Once no timely reading can affect an interval, it is finalized
(`settled`) and never read again. Spark's session windows would delay emitting each session until then, and keyed Python
state would cause skew by routing all readings of a high-volume sensor through one task.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    coalesce,
    col,
    count,
    explode,
    lit,
    posexplode,
    sequence,
    to_date,
    when,
)

from sensorlake.functions.clock import time_bucket
from sensorlake.operators.alerts import AlertRule, find_alerts, merge_sessions
from sensorlake.operators.cleaning import clean_readings_for_measures
from sensorlake.operators.frames import join_skewed_aggregate, union_by_name
from sensorlake.runtime import pin
from sensorlake.sources.table import Table, make_day_partition
from sensorlake.streaming.base import (
    SETTLED_PARTITION,
    MAX_DELAY,
    UNSETTLED_PARTITION_VALUES,
    TimelyReadingJob,
    compute_watermark,
    batch_write_name,
)


class SensorSessions(TimelyReadingJob):
    """Sessionize each sensor's readings, valid or not, allowing inactivity of up to `gap` (at least one minute)."""

    def __init__(
        self, spark: SparkSession, path: str, gap: timedelta = timedelta(minutes=30)
    ):
        super().__init__(spark, path)
        self._gap = gap
        interval_columns = {"start_ts": "timestamp_ntz", "end_ts": "timestamp_ntz"}
        columns = {"sensor_id": "bigint", **interval_columns, "reading_count": "bigint"}
        self.output = Table(spark, f"{path}/sessions", columns, SETTLED_PARTITION)

    def prepare(self, raw_df: DataFrame) -> DataFrame:
        return raw_df.filter(col("sensor_id").isNotNull()).select(
            "sensor_id", "ts", "staged_at"
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        # Readings in a time bucket no wider than the gap share a session, so pre-aggregate them before the shuffle.
        intervals_df = pin(
            batch_df.groupBy(
                "sensor_id", time_bucket(col("ts"), self._gap).alias("slice")
            ).agg(
                F.min("ts").alias("start_ts"),
                F.max("ts").alias("end_ts"),
                count("*").alias("reading_count"),
                F.max("staged_at").alias("staged_at"),
            )
        )
        if (watermark := compute_watermark(intervals_df)) is None:
            return
        sessions_df = merge_sessions(
            union_by_name([intervals_df, self.output.read(UNSETTLED_PARTITION_VALUES)]),
            self._gap,
        )
        is_settled = col("end_ts") + lit(self._gap) <= watermark
        self.output.replace(
            sessions_df.withColumn("settled", is_settled),
            UNSETTLED_PARTITION_VALUES,
            batch_write_name(batch_id),
        )


class ParticleAlerts(TimelyReadingJob):
    """Alert on sensors with sustained high p_1. Readings with the same timestamp are deduplicated to the maximum.

    `recent` is an append-only table of readings. `carried` summarizes each sensor's readings up to `settled_ts` in one
    state row, equivalent to `streak` consecutive high readings of `p_1` ending at `ts`.
    Each batch recomputes only the sensors it contains, from their state rows and subsequent readings.
    """

    def __init__(self, spark: SparkSession, path: str, rule: AlertRule = AlertRule()):
        super().__init__(spark, path)
        self._rule = rule
        interval_columns = {
            "sensor_id": "bigint",
            "opened_ts": "timestamp_ntz",
            "closed_ts": "timestamp_ntz",
        }
        reading_columns = {
            "sensor_id": "bigint",
            "ts": "timestamp_ntz",
            "p_1": "double",
        }
        self.output = Table(
            spark,
            f"{path}/alerts",
            {**interval_columns, "peak_p_1": "double"},
            SETTLED_PARTITION,
        )
        self.recent = Table(
            spark,
            f"{path}/recent",
            reading_columns,
            make_day_partition("ts"),
            ["sensor_id"],
        )
        self.carried = Table(
            spark,
            f"{path}/carried",
            {**reading_columns, "streak": "int", "settled_ts": "timestamp_ntz"},
        )

    def prepare(self, raw_df: DataFrame) -> DataFrame:
        return clean_readings_for_measures(raw_df, "p_1").select(
            "sensor_id", "ts", "p_1", "staged_at"
        )

    def is_done(self, batch_id: int) -> bool:
        return self.carried.has_write(batch_write_name(batch_id))

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        """Update the alerts. `carried` is written last, so a retry after a partial failure starts from the same state."""
        max_p_1 = F.max("p_1").alias("p_1")
        write_name = batch_write_name(batch_id)
        incoming_df = pin(
            batch_df.groupBy("sensor_id", "ts").agg(
                max_p_1, F.max("staged_at").alias("staged_at")
            )
        )
        if (watermark := compute_watermark(incoming_df)) is None:
            return
        sensors_df = pin(
            incoming_df.select("sensor_id")
            .distinct()
            .join(self.carried.read(), "sensor_id", "left")
        )
        readings_df = pin(
            union_by_name([incoming_df, self._earlier_instants(sensors_df)])
            .groupBy("sensor_id", "ts")
            .agg(max_p_1)
        )
        alerts = pin(find_alerts(readings_df, self._rule))
        alerts = alerts.withColumn(
            "settled", col("closed_ts").isNotNull() & (col("closed_ts") <= watermark)
        )

        def union_unchanged_sensors(
            updated_df: DataFrame, existing_df: DataFrame
        ) -> DataFrame:
            return union_by_name(
                [updated_df, existing_df.join(sensors_df, "sensor_id", "left_anti")]
            )

        if not self.recent.has_write(write_name):
            self.recent.append(incoming_df, write_name)
        if not self.output.has_write(write_name):
            self.output.replace(
                union_unchanged_sensors(
                    alerts, self.output.read(UNSETTLED_PARTITION_VALUES)
                ),
                UNSETTLED_PARTITION_VALUES,
                write_name,
            )
        state_df = sensors_df.select("sensor_id", watermark.alias("settled_ts"))
        state_df = state_df.join(
            self._streaks(readings_df, alerts, watermark), "sensor_id", "left"
        )
        self.carried.replace(
            union_unchanged_sensors(state_df, self.carried.read()), name=write_name
        )

    def _earlier_instants(self, sensors_df: DataFrame) -> DataFrame:
        """Return readings synthesized from sensor state, plus unsettled readings (at most MAX_DELAY past settled_ts)."""
        settled_ts = col("settled_ts")
        date_range = sequence(to_date(settled_ts), to_date(settled_ts + lit(MAX_DELAY)))
        days = self.recent.partitions_of(
            sensors_df.select(explode(date_range).alias("ts"))
        )
        recent_df = self.recent.read(days).join(
            sensors_df.select("sensor_id", settled_ts), "sensor_id"
        )
        streaks_df = sensors_df.select(
            "sensor_id",
            "ts",
            posexplode(array_repeat("p_1", "streak")).alias("back", "p_1"),
        )
        streaks_df = streaks_df.withColumn(
            "ts", col("ts") - lit(timedelta.resolution) * col("back")
        )
        return union_by_name([recent_df.filter(col("ts") > settled_ts), streaks_df])

    def _streaks(
        self, readings_df: DataFrame, alerts: DataFrame, watermark: Column
    ) -> DataFrame:
        """Return each sensor's state at `watermark`: its open alert's start and peak, else its trailing high streak."""
        settled_df = readings_df.filter(col("ts") <= watermark)
        ts = col("ts")
        opened_ts = col("opened_ts")
        open_alerts_df = alerts.filter(~col("settled") & (opened_ts <= watermark))
        boundaries_df = union_by_name(
            [settled_df.filter(col("p_1") <= self._rule.high), open_alerts_df]
        )
        boundaries_df = boundaries_df.groupBy("sensor_id").agg(
            F.max(ts).alias("calm_ts"), F.max(opened_ts).alias("opened_ts")
        )
        joined_df = join_skewed_aggregate(
            settled_df, boundaries_df, ["sensor_id"], "left"
        )
        return (
            joined_df.filter(coalesce(ts >= opened_ts, ts > col("calm_ts"), lit(True)))
            .groupBy("sensor_id")
            .agg(
                coalesce(F.max(opened_ts), F.max(ts)).alias("ts"),
                F.max("p_1").alias("p_1"),
                when(F.max(opened_ts).isNull(), count("*"))
                .otherwise(self._rule.streak)
                .alias("streak"),
            )
        )
