"""Quartile bucket digests: fixed-size, locality-sensitive fingerprints that are similar for similar texts.

Based on Oliver, Cheng and Chen, "TLSH: A Locality Sensitive Hash" (2013). Each byte forms six triplets with the four
preceding bytes. The triplets are hashed into 256 buckets, and each bucket count is quantized to its quartile. A digest
is 132 hex digits: a checksum byte, the log-scaled length, and two bits per bucket.

Digests and comparisons are column expressions, so they do not depend on other rows or columns. Texts of any length
have a digest, and null is treated as the empty string.
"""

from __future__ import annotations

import math
import zlib
from functools import reduce
from itertools import combinations
from operator import add

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    bit_count,
    bitwise_not,
    coalesce,
    conv,
    least,
    lit,
    shiftright,
    substring,
    when,
)

from sensorlake.llm.batches import SLICE_BYTES, slice_by_bytes

_BUCKETS = 256
_LOOKBACK = 4
_HEADER_DIGITS = 4
_LENGTH_STEP = 1.25
# Quartiles are Gray-coded: adjacent quartiles differ in one bit, and quartiles two apart differ in both.
_QUARTILE_BITS = np.array([0b00, 0b01, 0b11, 0b10], dtype=np.uint8)
# One odd hash multiplier for each pair of bytes in the lookback window.
_MULTIPLIERS = (0x9E3779B1, 0x85EBCA77, 0xC2B2AE3D, 0x27D4EB2F, 0x165667B1, 0xCC9E2D51)

_OPPOSITE_COST = 6
_LENGTH_COST = 4
_MAX_LENGTH_STEPS = 12
# Expected distance between independent bucket counts (26/16 per bucket), plus the maximum header cost.
MAX_DIFFERENCE = _BUCKETS * 26 // 16 + _LENGTH_COST * _MAX_LENGTH_STEPS + 1


def digest(text: Column) -> Column:
    """Compute the digest of the full text's UTF-8 bytes. Identical texts have identical digests."""
    return arrow_udf(_digest_batch, "string")(coalesce(text, lit("")).cast("binary"))


def difference(left: Column, right: Column) -> Column:
    """Return the distance between two digests: 0 if equal, capped at `MAX_DIFFERENCE`, and null if either is null.

    Each bucket contributes the distance between its two quartiles, or 6 if they are the lowest and the highest.
    """

    def parse_hex(start: int, num_digits: int) -> list[Column]:
        return [
            conv(substring(column, start + 1, num_digits), 16, 10).cast("long")
            for column in (left, right)
        ]

    def compute_bucket_cost(start: int, num_digits: int = 15) -> Column:
        left_bits, right_bits = parse_hex(_HEADER_DIGITS + start, num_digits)
        diff_bits = left_bits.bitwiseXOR(right_bits)
        outer_quartile_mask = bitwise_not(left_bits.bitwiseOR(right_bits)).bitwiseAND(
            int("5" * num_digits, 16)
        )
        return bit_count(diff_bits) + (_OPPOSITE_COST - 1) * bit_count(
            shiftright(diff_bits, 1).bitwiseAND(outer_quartile_mask)
        )

    checksums = parse_hex(0, 2)
    lengths = parse_hex(2, 2)
    length_steps = least(F.abs(lengths[0] - lengths[1]), lit(_MAX_LENGTH_STEPS))
    header_cost = (checksums[0] != checksums[1]).cast(
        "int"
    ) + _LENGTH_COST * length_steps
    total_cost = reduce(
        add, map(compute_bucket_cost, range(0, _BUCKETS // 2, 15)), header_cost
    )
    return when(
        left.isNotNull() & right.isNotNull(), least(total_cost, lit(MAX_DIFFERENCE))
    )


def likeness(left: Column, right: Column) -> Column:
    """Return a normalized similarity score: 1 for equal digests, and near 0 for unrelated texts."""
    return 1.0 - difference(left, right) / MAX_DIFFERENCE


def _digest_batch(texts: pa.Array) -> pa.Array:
    return pa.array(
        [
            hex_digest
            for rows in slice_by_bytes(texts)
            for hex_digest in _digests(texts[rows].to_pylist())
        ],
        pa.string(),
    )


def _digests(texts: list[bytes]) -> list[str]:
    counts = _compute_bucket_counts(texts)
    quartiles = np.sort(counts, axis=1)[
        :, [_BUCKETS // 4 - 1, _BUCKETS // 2 - 1, 3 * _BUCKETS // 4 - 1]
    ]
    bits = _QUARTILE_BITS[sum(counts > quartiles[:, [k]] for k in range(3))]
    bodies = (
        bits[:, 0::4] << 6 | bits[:, 1::4] << 4 | bits[:, 2::4] << 2 | bits[:, 3::4]
    )
    headers = (
        bytes([zlib.crc32(text) & 0xFF, int(math.log(len(text) + 1, _LENGTH_STEP))])
        for text in texts
    )
    return [(header + body.tobytes()).hex() for header, body in zip(headers, bodies)]


def _compute_bucket_counts(texts: list[bytes]) -> np.ndarray:
    """Return one row of bucket counts per text. Texts are left-padded with zeros and processed in chunks."""
    data = np.frombuffer(bytes(_LOOKBACK).join([b"", *texts]), dtype=np.uint8)
    offsets = np.cumsum([0, *(len(text) + _LOOKBACK for text in texts)])
    counts = np.zeros((len(texts), _BUCKETS), dtype=np.int64)
    for chunk_start in range(0, len(data) - _LOOKBACK, SLICE_BYTES // 4):
        buckets = _hash_triplets(
            data[chunk_start : chunk_start + SLICE_BYTES // 4 + _LOOKBACK].astype(
                np.uint32
            )
        )
        next_row, end_row = np.searchsorted(
            offsets, [chunk_start + 1, chunk_start + buckets.shape[1]]
        )
        for row in range(next_row - 1, end_row):
            start = max(offsets[row] - chunk_start, 0)
            end = max(offsets[row] + len(texts[row]) - chunk_start, 0)
            counts[row] += np.bincount(
                buckets[:, start:end].ravel(), minlength=_BUCKETS
            )
    return counts


def _hash_triplets(data: np.ndarray) -> np.ndarray:
    """Hash the six triplets ending at each byte into buckets, skipping the first `_LOOKBACK` positions."""
    size = len(data) - _LOOKBACK
    high_bytes, middle_bytes = data << 16, data << 8
    buckets = np.empty((len(_MULTIPLIERS), size), dtype=np.uint8)
    for row, (first, second) in enumerate(combinations(range(_LOOKBACK), 2)):
        triplets = (
            high_bytes[first : first + size]
            | middle_bytes[second : second + size]
            | data[_LOOKBACK:]
        )
        triplets *= np.uint32(_MULTIPLIERS[row])
        buckets[row] = triplets >> 24
    return buckets
