"""Compute exact token counts for a byte-level BPE tokenizer without tokenizing most of the text.

Byte-level BPE splits text into pre-tokens and never merges across them, so their token counts can be summed.
Each task pre-tokenizes its texts and uses a two-tier lookup: a broadcast hash table of token counts for frequent
pre-tokens, then a cache in each Python worker that calls the tokenizer on a miss. Selecting the frequent pre-tokens
shuffles only a bounded summary per task. The table and cache contents affect performance only, not results.
"""

from __future__ import annotations

import json
import re
import sys
from collections.abc import Iterator, Sequence
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, desc
from tokenizers import Tokenizer

from sensorlake.llm.batches import (
    WorkerSingleton,
    slice_by_bytes,
    split_batches,
    text_or_empty,
)
from sensorlake.llm.words import SpanHasher, code_points

_UNKNOWN, _LETTER, _NUMBER, _SYMBOL, _SPACE = range(5)
_MAX_CACHED_PIECE_LENGTH = 64


def with_token_counts(
    docs: DataFrame,
    tokenizer_file: str,
    table_size: int = 1 << 17,
    cache_size: int = 1 << 18,
) -> DataFrame:
    """Add or replace `n_tokens`, the token count of the full `text` without added BOS/EOS tokens.

    `tokenizer_file` is a `tokenizers` JSON file and only needs to be readable on the driver. The lookup table holds
    the `table_size` most frequent pre-tokens, estimated over all documents, and each worker caches up to `cache_size`
    more. A special token in the text counts as one token. Null or empty text has 0 tokens. Rows are processed
    independently, so duplicate rows and all other columns are preserved, and empty input produces empty output.
    """
    tokenizer_json = Path(tokenizer_file).read_text(encoding="utf-8")
    _validate_byte_level_tokenizer(json.loads(tokenizer_json))
    table = _build_length_table(docs, tokenizer_json, table_size)
    counter = WorkerSingleton(
        docs.sparkSession, lambda: _TokenCounter(tokenizer_json, table, cache_size)
    )

    def count_tokens(texts: pa.Array) -> pa.Array:
        counts = np.zeros(len(texts), dtype=np.int64)
        for rows in slice_by_bytes(texts):
            counts[rows] = counter.get().count(texts[rows].to_pylist())
        return pa.array(counts)

    return docs.withColumn("n_tokens", arrow_udf(count_tokens, "long")(text_or_empty()))


def _validate_byte_level_tokenizer(config: dict) -> None:
    pretok = config.get("pre_tokenizer") or {}
    supported = (
        pretok.get("type") == "ByteLevel"
        and pretok.get("use_regex", True)
        and not pretok["add_prefix_space"]
    )
    token_flags = [
        token[name]
        for token in config["added_tokens"]
        for name in ("lstrip", "rstrip", "single_word")
    ]
    if not supported or config.get("normalizer") or any(token_flags):
        raise ValueError(
            "Counting by pre-token needs a byte-level tokenizer that does not alter the text first."
        )


def _build_length_table(
    docs: DataFrame, tokenizer_json: str, table_size: int
) -> _LengthTable:
    pre_tokenizer = WorkerSingleton(
        docs.sparkSession, lambda: _PreTokenizer(tokenizer_json)
    )

    def summarize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        summary = _MisraGriesSummary(table_size)
        for batch in split_batches(batches):
            summary.add(*pre_tokenizer.get().cut(batch["text"].to_pylist()))
        yield summary.entries()

    def compute_lengths(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths = map(pre_tokenizer.get().length, batch["piece"].to_pylist())
            yield pa.record_batch(
                {"key": batch["key"], "length": pa.array(lengths, pa.int16())}
            )

    summaries = docs.select(text_or_empty().alias("text")).mapInArrow(
        summarize, "key long, piece string, count long"
    )
    merged = summaries.groupBy("key", "piece").agg(F.sum("count").alias("count"))
    top_pieces = merged.orderBy(desc("count"), "key").limit(table_size)
    entries = top_pieces.mapInArrow(compute_lengths, "key long, length short").toArrow()
    return _LengthTable(
        entries["key"].to_numpy().view(np.uint64), entries["length"].to_numpy()
    )


class _MisraGriesSummary:
    """Misra-Gries heavy-hitters summary. For N pre-tokens, undercounts by at most N / (`size` + 1), even if merged."""

    def __init__(self, size: int) -> None:
        self._size = size
        self._keys = np.empty(0, dtype=np.int64)
        self._counts = np.empty(0, dtype=np.int64)
        self._pieces = pa.array([], pa.string())

    def add(
        self, text: str, starts: np.ndarray, ends: np.ndarray, keys: np.ndarray
    ) -> None:
        cacheable = np.flatnonzero(ends - starts <= _MAX_CACHED_PIECE_LENGTH)
        keys, first_idx, counts = np.unique(
            keys[cacheable].view(np.int64), return_index=True, return_counts=True
        )
        pos = np.searchsorted(self._keys, keys)
        is_new = pos == np.searchsorted(self._keys, keys, side="right")
        self._counts[pos[~is_new]] += counts[~is_new]
        pos = pos[is_new]
        new_idx = cacheable[first_idx[is_new]]
        num_existing = len(self._keys)
        pieces = pa.array(
            [
                text[a:b]
                for a, b in zip(starts[new_idx].tolist(), ends[new_idx].tolist())
            ],
            pa.string(),
        )
        order = np.insert(
            np.arange(num_existing), pos, num_existing + np.arange(len(new_idx))
        )
        self._pieces = pa.concat_arrays([self._pieces, pieces]).take(order)
        self._keys, self._counts = np.insert(self._keys, pos, keys[is_new]), np.insert(
            self._counts, pos, counts[is_new]
        )
        if len(self._keys) > 2 * self._size:
            self._shrink()

    def entries(self) -> pa.RecordBatch:
        self._shrink()
        return pa.record_batch(
            {"key": self._keys, "piece": self._pieces, "count": self._counts}
        )

    def _shrink(self) -> None:
        if len(self._keys) > self._size:
            counts = self._counts - np.sort(self._counts)[-self._size - 1]
            keep_idx = np.flatnonzero(counts > 0)
            self._keys, self._counts, self._pieces = (
                self._keys[keep_idx],
                counts[keep_idx],
                self._pieces.take(keep_idx),
            )


class _LengthTable:
    """Two-choice hash table of token counts by 64-bit hash, at ten bytes per slot. Earlier keys win collisions."""

    def __init__(self, keys: np.ndarray, lengths: np.ndarray) -> None:
        self._keys = np.zeros(2 << max(len(keys) - 1, 0).bit_length(), dtype=np.uint64)
        self._lengths = np.zeros(len(self._keys), dtype=np.int16)
        for probe in range(2):
            pending = np.flatnonzero(
                (self.get(keys) == 0) & (self._lengths[self._slots(keys, probe)] == 0)
            )
            slots, first_idx = np.unique(
                self._slots(keys[pending], probe), return_index=True
            )
            self._keys[slots], self._lengths[slots] = (
                keys[pending[first_idx]],
                lengths[pending[first_idx]],
            )

    def _slots(self, keys: np.ndarray, probe: int) -> np.ndarray:
        return (keys.view(np.int64) >> 32 * probe) & (len(self._keys) - 1)

    def get(self, keys: np.ndarray) -> np.ndarray:
        """Return the token count for each key, or 0 if the key is missing."""
        primary = self._slots(keys, 0)
        secondary = self._slots(keys, 1)
        slots = np.where(self._keys[primary] == keys, primary, secondary)
        return np.where(self._keys[slots] == keys, self._lengths[slots], 0).astype(
            np.int64
        )


class _PreTokenizer:
    """Splits a batch of texts at the tokenizer's boundaries between letters, numbers, symbols and whitespace."""

    def __init__(self, tokenizer_json: str) -> None:
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        specials = sorted(
            (
                token.content
                for token in self._tokenizer.get_added_tokens_decoder().values()
            ),
            key=len,
        )
        self.special = re.compile(
            "|".join(map(re.escape, reversed(specials))) or "(?!)"
        )
        self._classes = np.full(sys.maxunicode + 1, _UNKNOWN, dtype=np.uint8)
        self._hash_spans = SpanHasher()

    def length(self, piece: str) -> int:
        return len(self._tokenizer.encode(piece, add_special_tokens=False))

    def cut(
        self, texts: Sequence[str]
    ) -> tuple[str, np.ndarray, np.ndarray, np.ndarray]:
        """Return the concatenated text and the start offsets, end offsets and hashes of its pre-tokens."""
        text = "".join(texts)
        codes = code_points(text)
        classes = self._classify(codes)
        is_space = classes == _SPACE
        is_text_boundary = np.zeros(len(codes) + 1, dtype=bool)
        is_text_boundary[np.cumsum([0, *map(len, texts)])] = True
        is_split = is_text_boundary.copy()
        # Spaces attach to the next pre-token. So do apostrophes, which leaves contractions to the tokenizer.
        attaches_to_next = (
            (codes[:-1] == ord(" ")) | (codes[:-1] == ord("'"))
        ) & ~is_space[1:]
        is_split[1:-1] |= (classes[1:] != classes[:-1]) & ~attaches_to_next
        # Split before the last character of a whitespace run, unless the run ends the text.
        is_split[:-2] |= is_space[:-1] & ~is_space[1:] & ~is_text_boundary[1:-1]
        offsets = np.flatnonzero(is_split)
        return (
            text,
            offsets[:-1],
            offsets[1:],
            self._hash_spans(codes, offsets[:-1], offsets[1:]),
        )

    def _classify(self, codes: np.ndarray) -> np.ndarray:
        """Classify code points, probing the tokenizer for new ones as its Unicode version may differ from Python's."""
        classes = self._classes.take(codes)
        split = self._tokenizer.pre_tokenizer.pre_tokenize_str
        if classes.all():
            return classes
        examples = {_LETTER: "a", _NUMBER: "1", _SYMBOL: "!"}
        for code in np.unique(codes[classes == _UNKNOWN]):
            matches = (
                char_class
                for char_class, example in examples.items()
                if len(split(example + chr(code))) == 1
            )
            self._classes[code] = next(matches, _SPACE)
        return self._classes.take(codes)


class _TokenCounter:
    def __init__(
        self, tokenizer_json: str, table: _LengthTable, cache_size: int
    ) -> None:
        self._cutter = _PreTokenizer(tokenizer_json)
        self._table = table
        self._cache_size = cache_size
        self._cache: dict[str, int] = {}

    def count(self, texts: Sequence[str]) -> np.ndarray:
        fragments = [self._cutter.special.split(text) for text in texts]
        text, starts, ends, keys = self._cutter.cut(
            [fragment for parts in fragments for fragment in parts]
        )
        lengths = self._table.get(keys)
        misses = np.flatnonzero(lengths == 0)
        lengths[misses] = [
            self._length(text[a:b])
            for a, b in zip(starts[misses].tolist(), ends[misses].tolist())
        ]
        bounds = np.searchsorted(
            starts, np.cumsum([0, *(sum(map(len, parts)) for parts in fragments)])
        )
        return np.diff(np.append(0, np.cumsum(lengths))[bounds]) + [
            len(parts) - 1 for parts in fragments
        ]

    def _length(self, piece: str) -> int:
        length = self._cache.get(piece)
        if length is None:
            length = self._cutter.length(piece)
            if len(self._cache) >= self._cache_size:
                self._cache.clear()
            if len(piece) <= _MAX_CACHED_PIECE_LENGTH:
                self._cache[piece] = length
        return length
