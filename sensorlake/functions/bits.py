"""64-bit bitmaps for sets of mostly consecutive integers. They reduce the shuffle size of a distinct by up to 64x."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    expr,
    length,
    lit,
    regexp_extract_all,
    rtrim,
    shiftleft,
    shiftright,
    transform,
)


def block(col_name: str) -> Column:
    """Return the index of the 64-integer `block` containing the column's value, for use as a grouping key."""
    return shiftright(col_name, 6).alias("block")


def collect(col_name: str) -> Column:
    """Aggregate a column's values within one block into a bitmap, with one bit set per distinct value."""
    return bit_or(expr(f"shiftleft(1L, CAST(`{col_name}` & 63 AS int))"))


def highest(bitmap_col: str) -> Column:
    """Return the maximum value in a bitmap. Requires the `block` column."""
    return shiftleft("block", 6) + length(F.bin(bitmap_col)) - 1


def lowest(bitmap_col: str) -> Column:
    """Return the minimum value in a bitmap. Requires the `block` column."""
    return highest(bitmap_col) - length(_to_trimmed_binary(bitmap_col)) + 1


def gap_lengths(bitmap_col: str) -> Column:
    """Return the length of each run of missing values between a bitmap's minimum and maximum."""
    return transform(
        regexp_extract_all(_to_trimmed_binary(bitmap_col), lit("0+"), 0),
        lambda gap: length(gap),
    )


def _to_trimmed_binary(bitmap_col: str) -> Column:
    return rtrim(F.bin(bitmap_col), lit("0"))
