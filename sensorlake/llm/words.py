"""Vectorized 64-bit hashing of words and word n-grams for batches of texts.

A word is a run of Unicode letters, marks and digits. Case, punctuation and whitespace are ignored, so
reformatting a text does not change its word hashes.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import regex

_HASH_BASE = 0x9E3779B97F4A7C15
_SPAN_BATCH_SIZE = 1 << 14


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a 64-bit permutation in which every input bit affects every output bit."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), dtype=np.uint32)


def ngram_hashes(hashes: np.ndarray, n: int) -> np.ndarray:
    """Return one hash for each sliding window of `n` consecutive hashes."""
    count = max(len(hashes) - n + 1, 0)
    combined = hashes[:count].copy()
    for offset in range(1, n):
        combined *= np.uint64(_HASH_BASE)
        combined += hashes[offset : offset + count]
    return mix64(combined)


def gapped_hashes(hashes: np.ndarray, n: int) -> Iterator[tuple[int, np.ndarray]]:
    """Yield (width, hashes) for the n-grams, then for skip-grams of width `n + 1` omitting each inner position."""
    yield n, ngram_hashes(hashes, n)
    count = max(len(hashes) - n, 0)
    for gap in range(1, n):
        combined = hashes[:count].copy()
        for offset in (*range(1, gap), *range(gap + 1, n + 1)):
            combined *= np.uint64(_HASH_BASE)
            combined += hashes[offset : offset + count]
        yield n + 1, mix64(combined)


def ngram_hashes_at(hashes: np.ndarray, starts: np.ndarray, n: int) -> np.ndarray:
    """Return the same hashes as `ngram_hashes`, but only for the n-grams beginning at `starts`."""
    powers = np.array([1] + [_HASH_BASE] * (n - 1), dtype=np.uint64).cumprod()[::-1]
    batches = np.array_split(starts, len(starts) // _SPAN_BATCH_SIZE + 1)
    return mix64(
        np.concatenate(
            [hashes[batch[:, None] + np.arange(n)] @ powers for batch in batches]
        )
    )


def distinct(values: np.ndarray) -> np.ndarray:
    """Return the sorted unique values. For integers, sorting is several times faster than `numpy.unique`."""
    ordered = np.sort(values)
    return np.concatenate([ordered[:1], ordered[1:][ordered[1:] != ordered[:-1]]])


class SpanHasher:
    """Hashes the contents of sorted, non-overlapping array spans using polynomial prefix sums."""

    def __init__(self) -> None:
        self._powers = self._inverses = np.empty(0, dtype=np.uint64)

    def __call__(
        self, values: np.ndarray, starts: np.ndarray, ends: np.ndarray
    ) -> np.ndarray:
        hashes = np.empty(len(starts), dtype=np.uint64)
        for batch_start in range(0, len(starts), _SPAN_BATCH_SIZE):
            spans = slice(batch_start, batch_start + _SPAN_BATCH_SIZE)
            offset = starts[batch_start]
            low = starts[spans] - offset
            high = ends[spans] - offset
            width = int(high[-1])
            if width >= len(self._powers):
                self._powers = np.full(
                    2 * width + 1, _HASH_BASE, dtype=np.uint64
                ).cumprod()
                self._inverses = np.full(
                    2 * width + 1, pow(_HASH_BASE, -1, 1 << 64), dtype=np.uint64
                ).cumprod()
            sums = np.zeros(width + 1, dtype=np.uint64)
            np.cumsum(
                values[offset : offset + width] * self._powers[1 : width + 1],
                out=sums[1:],
            )
            hashes[spans] = mix64(
                (sums[high] - sums[low]) * self._inverses[low]
                + (high - low).astype(np.uint64)
            )
        return hashes


@dataclass(frozen=True)
class Words:
    """Flattened word hashes for a batch of texts. The words of text `t` are `hashes[bounds[t] : bounds[t + 1]]`."""

    hashes: np.ndarray
    bounds: np.ndarray
    # Concatenated code points, with a newline after each text, and the text and word offsets into them.
    codes: np.ndarray
    origins: np.ndarray
    starts: np.ndarray
    ends: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.bounds)

    @property
    def owners(self) -> np.ndarray:
        """The index of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.bounds) - 1), self.counts)

    def of(self, text_idx: int) -> np.ndarray:
        return self.hashes[self.bounds[text_idx] : self.bounds[text_idx + 1]]

    def by_text(self) -> list[np.ndarray]:
        return [self.hashes[start:end] for start, end in pairwise(self.bounds.tolist())]

    def characters(
        self, text_idx: int, start_word: int, end_word: int
    ) -> tuple[int, int]:
        """Convert a half-open word range within a text to a half-open code point range."""
        base = self.bounds[text_idx]
        offset = self.origins[text_idx]
        return int(self.starts[base + start_word] - offset), int(
            self.ends[base + end_word - 1] - offset
        )


class WordSplitter:
    """Splits texts into `Words`. The constructor builds a table of all code points, so reuse one instance per task."""

    def __init__(self) -> None:
        codes = np.arange(sys.maxunicode + 1, dtype=np.uint32)
        all_chars = codes.tobytes().decode("utf-32-le", "surrogatepass")
        self._folded = np.zeros_like(codes)
        for match in regex.finditer(r"[\p{L}\p{M}\p{N}]+", all_chars):
            self._folded[match.start() : match.end()] = codes[
                match.start() : match.end()
            ]
        for upper_code in np.flatnonzero(np.char.istitle(codes.view("U1"))):
            if self._folded[upper_code]:
                self._folded[upper_code] = ord(chr(upper_code).lower()[0])
        self._hash_spans = SpanHasher()

    def __call__(self, texts: Sequence[str]) -> Words:
        codes = code_points("\n".join([*texts, ""]))
        text_offsets = np.cumsum([0, *(len(text) + 1 for text in texts)])
        folded = self._folded.take(codes)
        word_boundaries = np.flatnonzero(np.diff(folded != 0, prepend=False))
        starts = word_boundaries[0::2]
        ends = word_boundaries[1::2]
        hashes = self._hash_spans(folded, starts, ends)
        return Words(
            hashes,
            np.searchsorted(starts, text_offsets),
            codes,
            text_offsets,
            starts,
            ends,
        )
