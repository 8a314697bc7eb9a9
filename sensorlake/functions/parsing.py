"""Strict string parsers. Each returns null for invalid input and never raises, regardless of ANSI mode.

Spark's built-in casts are too permissive for sensor data: they accept `1d`, `nan` and `2023-4`. Input is therefore
validated against a regex before each cast.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import length, lit, nanvl, substring, when

INTEGER = r"\A *[+-]?\d{1,18} *\z"
NUMBER = r"\A *[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)? *\z"
DATE = r"(?!0000)\d{4}-\d\d-\d\d"
_CLOCK = r"(?:[01]\d|2[0-3]):[0-5]\d"
TIME = rf"{DATE}[T ]{_CLOCK}:[0-5]\d(?:\.\d{{1,6}})?"


def parse_integer(text: Column) -> Column:
    """Parse an optionally signed integer of up to 18 digits as a bigint."""
    return when(text.rlike(INTEGER), text.try_cast("bigint"))


def parse_decimal(text: Column) -> Column:
    """Parse a number with optional sign, decimal point and exponent as a double. Overflow yields infinity."""
    return when(text.rlike(NUMBER), text.try_cast("double"))


def is_finite(value: Column) -> Column:
    """Check whether a value is finite. NaN fails the check because Spark orders it above infinity."""
    return F.abs(value) < float("inf")


def finite_or_null(value: Column) -> Column:
    """Replace infinite and NaN values with null.

    Modulo infinity maps infinities to NaN and leaves finite values unchanged, so `value` is evaluated only once.
    """
    return nanvl(value % float("inf"), lit(None))


def parse_number(text: Column) -> Column:
    """Parse a finite decimal number as a double."""
    return finite_or_null(parse_decimal(text))


def parse_date(text: Column) -> Column:
    """Parse a valid calendar date in `YYYY-MM-DD` format."""
    return when(text.rlike(rf"\A{DATE}\z"), text.try_cast("date"))


def parse_time(text: Column) -> Column:
    """Parse an ISO timestamp as a UTC `timestamp_ntz`, applying its offset if present and assuming UTC otherwise."""
    local_ts = substring(text, 1, length(text) - 6).try_cast("timestamp_ntz")
    offset = substring(text, -6, 6).try_cast("interval hour to minute")
    utc_ts = when(text.rlike(rf"\A{TIME}Z?\z"), text.try_cast("timestamp_ntz"))
    return utc_ts.when(text.rlike(rf"\A{TIME}[+-]{_CLOCK}\z"), local_ts - offset)
