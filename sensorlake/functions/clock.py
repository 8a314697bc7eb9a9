"""Date and time helpers. Timestamps are `timestamp_ntz` in UTC, and no result depends on the session time zone."""

from __future__ import annotations

from collections.abc import Iterable
from datetime import UTC, date, datetime, timedelta

import numpy as np
from pyspark.sql import Column
from pyspark.sql.functions import (
    convert_timezone,
    date_from_unix_date,
    floor,
    hour,
    lit,
    minute,
    timestamp_seconds,
    unix_date,
    unix_micros,
    when,
)

# Start of the hour with time_id 0.
EPOCH = datetime(2015, 1, 1)
# Saturday and Sunday (Monday = 0).
WEEKEND_DAYS = (5, 6)

HOUR = timedelta(hours=1)
_EPOCH_DAY = (EPOCH.date() - date(1970, 1, 1)).days


def utc_now() -> datetime:
    """Return the current UTC time as a naive datetime."""
    return datetime.now(UTC).replace(tzinfo=None)


def timestamp_literal(value: datetime) -> Column:
    """Convert a naive datetime to a `timestamp_ntz` literal."""
    return lit(value.isoformat()).cast("timestamp_ntz")


def ceil_time_id(value: datetime) -> int:
    """Return the time_id of the first hour that starts at or after `value`."""
    return -((EPOCH - value) // HOUR)


def hour_key(ts: Column) -> Column:
    """Convert a timestamp to its time_id: hours since `EPOCH`, rounded down. Earlier timestamps give negative IDs."""
    return (unix_date(ts.cast("date")) - _EPOCH_DAY).cast("bigint") * 24 + hour(ts)


def hour_start(time_id: Column) -> Column:
    """Return the start timestamp of the hour identified by `time_id`."""
    return timestamp_literal(EPOCH) + lit(HOUR) * time_id


def day_of_hour(time_id: Column) -> Column:
    """Return the UTC date of the hour identified by `time_id`."""
    return date_from_unix_date((floor(time_id / 24) + _EPOCH_DAY).try_cast("int"))


def day_number(date_str: str) -> int:
    """Return the number of days from `EPOCH` to a Spark-formatted date string. Supports any year."""
    return int((np.datetime64(date_str, "D") - np.datetime64(EPOCH, "D")).astype(int))


def is_hour_in_days(time_id: Column, day_numbers: Iterable[int]) -> Column:
    """Check whether `time_id` falls on any of the given days, using ranges to allow Parquet predicate pushdown."""
    days = set(day_numbers)
    start_days, end_days = (
        sorted(day for day in days if day + step not in days) for step in (-1, 1)
    )
    predicates = [
        (time_id >= 24 * start) & (time_id < 24 * (end + 1))
        for start, end in zip(start_days, end_days)
    ]
    # Combine the predicates pairwise to keep the expression tree shallow.
    while len(predicates) > 1:
        predicates.append(predicates.pop(0) | predicates.pop(0))
    return predicates[0] if predicates else lit(False)


def time_bucket(ts: Column, width: timedelta) -> Column:
    """Return the index of the time bucket containing `ts`. `width` is rounded down to whole minutes."""
    return floor((hour_key(ts) * 60 + minute(ts)) / (width // timedelta(minutes=1)))


def is_weekend(day_of_week: Column) -> Column:
    """Check whether a day of the week (Monday = 0) is Saturday or Sunday."""
    return day_of_week.isin(*WEEKEND_DAYS)


def local_time(ts: Column, timezone: Column) -> Column:
    """Convert UTC to local time in an IANA time zone, accounting for daylight saving. A null time zone means UTC."""
    return when(timezone.isNull(), ts).otherwise(
        convert_timezone(lit("Z"), timezone, ts)
    )


def as_instant(ts: Column) -> Column:
    """Convert a UTC `timestamp_ntz` to the time-zone-aware `timestamp` type that watermarks require."""
    return timestamp_seconds(
        (ts - timestamp_literal(datetime(1970, 1, 1))).cast("decimal(18,6)")
    )


def from_instant(instant: Column) -> Column:
    """Convert a `timestamp` to a UTC `timestamp_ntz`. This is the inverse of `as_instant`."""
    return timestamp_literal(datetime(1970, 1, 1)) + lit(
        timedelta(microseconds=1)
    ) * unix_micros(instant)
