"""Detect benchmark items in training documents using BM25 retrieval, then verify question and answer overlap.

Items are indexed in segments, and documents are split into passages of twice that length with 50% overlap. A copied
segment is therefore fully contained in some passage, regardless of item or document length. Terms are word bigrams.
Overlap is measured in short word n-grams (runs), so every passage that shares a run with an item becomes a query. It
retrieves each segment for which it reaches the BM25 score of that segment's lowest-scoring run, so verification alone
determines what counts as a leak.

Postings are built in Spark and broadcast in shards of bounded size, with one pass over the documents per shard.
Documents are never shuffled. BM25 statistics cover the whole benchmark, so sharding does not affect the result.

Edge cases: null texts, questions and answers are treated as empty. Items shorter than `overlap_words` words are
indistinguishable from ordinary text and never match. Items are deduplicated. Documents are evaluated row by row, so
null or duplicate `doc_id` values pass through. Extra columns are ignored, and if either input is empty there are no
leaks.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    concat_ws,
    explode,
    greatest,
    length,
    lit,
    log1p,
    octet_length,
    pmod,
    regexp_substr,
    struct,
    substr,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from sensorlake.llm.batches import (
    WorkerSingleton,
    row_key,
    split_batches,
    text_or_empty,
)
from sensorlake.llm.wand import BlockMaxIndex
from sensorlake.llm.words import Words, WordSplitter, distinct, ngram_hashes
from sensorlake.operators.frames import join_skewed_aggregate, anti_join_large_rows
from sensorlake.runtime import materialize

_K1, _B = 1.2, 0.75
# Impacts are quantized to integers summing to roughly this value per segment, so sums are exact in any order.
_FULL_SCORE = 1 << 24
_LEAKS_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "row_key": pa.int64(),
        "item_id": pa.int64(),
        "bm25_share": pa.float64(),
        "question_overlap": pa.float64(),
        "answer_overlap": pa.float64(),
        "start": pa.int64(),
        "end": pa.int64(),
    }
)


@dataclass(frozen=True)
class LeakSearchConfig:
    """Settings for retrieving and verifying benchmark items.

    A word overlaps if it is part of a run of `overlap_words` words that also occurs in the document near the passage.
    A leak must cover at least `min_overlap` of the words in the question or in the whole item, and at least `min_words`
    words unless the item is shorter. A match of `verbatim_words` consecutive words is a leak regardless of item length.
    Each shard holds about `shard_bytes` of item text.
    """

    min_overlap: float = 0.5
    min_words: int = 8
    verbatim_words: int = 13
    overlap_words: int = 4
    term_words: int = 2
    segment_terms: int = 32
    shard_bytes: int = 8 << 20

    def __post_init__(self) -> None:
        if not 0 <= self.overlap_words - self.term_words <= self.segment_terms:
            raise ValueError(
                "A run of overlap_words words must hold a term, and fit in a passage."
            )


def split_questions_and_answers(items: DataFrame) -> DataFrame:
    """Split each item's `text` and return (item_id, question, answer).

    The answer is the text after the last question mark, falling back to the last sentence. Single-sentence items get
    an empty answer.
    """
    text = text_or_empty()
    candidates = (
        regexp_substr(text, lit(rf"(?s)^.*{delimiter}(?=\s+\S)"))
        for delimiter in ("[?]", "[.!:]")
    )
    question = coalesce(*candidates, text)
    return items.select(
        "item_id",
        question.alias("question"),
        substr(text, length(question) + 1).alias("answer"),
    )


def find_leaks(
    docs_df: DataFrame, items: DataFrame, search: LeakSearchConfig = LeakSearchConfig()
) -> DataFrame:
    """Return one row per document and benchmark item (item_id, question, answer) found in it.

    Output columns are `doc_id`, `item_id`, `bm25_share`, `question_overlap` and `answer_overlap` (fractions of words
    matched; null if the field has no words), and `start` and `end` (the half-open code point range of the overlap).
    """
    return _scan_for_leaks(docs_df, items, search).drop("row_key")


def decontaminate(
    docs_df: DataFrame, items: DataFrame, search: LeakSearchConfig = LeakSearchConfig()
) -> DataFrame:
    """Drop documents that contain a benchmark item, preserving all columns."""
    keyed_df = docs_df.select(row_key(), struct("*").alias("doc"))
    return anti_join_large_rows(
        keyed_df, _scan_for_leaks(docs_df, items, search).select("row_key").distinct()
    ).select("doc.*")


def _scan_for_leaks(
    docs_df: DataFrame, items: DataFrame, search: LeakSearchConfig
) -> DataFrame:
    text_cols = (text_or_empty(name).alias(name) for name in ("question", "answer"))
    items = items.select(col("item_id").cast("long"), *text_cols).distinct()
    items = materialize(items.withColumn("item_key", xxhash64(*items.columns)))
    total_bytes = items.agg(
        F.sum(octet_length("question") + octet_length("answer"))
    ).first()[0]
    num_shards = math.ceil((total_bytes or 1) / search.shard_bytes)
    postings_df = _build_postings(items, search)
    keyed_df = docs_df.select(
        col("doc_id").cast("long"), row_key(), text_or_empty().alias("text")
    )

    def scan_shard(shard: int) -> DataFrame:
        tables = [
            df.where(pmod("item_key", num_shards) == shard).toArrow()
            for df in (items, postings_df)
        ]
        scanner = WorkerSingleton(
            docs_df.sparkSession, lambda: _LeakScanner(*tables, search)
        )
        return materialize(
            keyed_df.mapInArrow(
                lambda batches: scanner.get().scan(batches),
                from_arrow_schema(_LEAKS_SCHEMA),
            )
        )

    return reduce(DataFrame.union, map(scan_shard, range(num_shards)))


def _split_into_segments(
    words: np.ndarray, search: LeakSearchConfig
) -> list[np.ndarray]:
    """Split an item's terms into segments of roughly equal length."""
    terms = ngram_hashes(words, search.term_words)
    is_indexable = len(terms) and len(words) >= search.overlap_words
    return (
        np.array_split(terms, math.ceil(len(terms) / search.segment_terms))
        if is_indexable
        else []
    )


def _build_postings(items: DataFrame, search: LeakSearchConfig) -> DataFrame:
    """Build (item_key, segment, term, impact) postings. `impact` is the term's share of the segment's BM25 self-score."""

    def segment_items(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            records = []
            for key, words in zip(
                batch["item_key"].to_pylist(),
                splitter.get()(batch["text"].to_pylist()).by_text(),
            ):
                segments = (
                    segment.view(np.int64)
                    for segment in _split_into_segments(words, search)
                )
                records += [
                    {"item_key": key, "segment": i, "terms": segment}
                    for i, segment in enumerate(segments)
                ]
            if records:
                yield pa.RecordBatch.from_pylist(records)

    splitter = WorkerSingleton(items.sparkSession, WordSplitter)
    texts_df = items.select(
        "item_key", concat_ws(" ", "question", "answer").alias("text")
    )
    segments_df = materialize(
        texts_df.mapInArrow(
            segment_items, "item_key long, segment long, terms array<long>"
        )
    )
    num_segments, mean_length = segments_df.agg(
        F.count("*"), avg(F.size("terms"))
    ).first()
    terms_df = segments_df.select(
        "item_key",
        "segment",
        F.size("terms").alias("length"),
        explode("terms").alias("term"),
    )
    terms_df = terms_df.groupBy(terms_df.columns).agg(F.count("*").alias("tf"))
    terms_df = join_skewed_aggregate(
        terms_df, terms_df.groupBy("term").agg(F.count("*").alias("df")), ["term"]
    )
    term_freq = col("tf")
    doc_freq = col("df")
    length_ratio = col("length") / (mean_length or 1.0)
    weight = (
        log1p((num_segments - doc_freq + 0.5) / (doc_freq + 0.5))
        * term_freq
        * (_K1 + 1)
        / (term_freq + _K1 * (1 - _B + _B * length_ratio))
    )
    impact = F.round(
        _FULL_SCORE
        * weight
        / F.sum(weight).over(Window.partitionBy("item_key", "segment"))
    )
    # Terms that occur in every segment must not round to zero, or a run of them could never be retrieved.
    impact = greatest(impact, lit(1))
    return materialize(
        terms_df.select(
            "item_key", "segment", "term", impact.cast("long").alias("impact")
        )
    )


class _LeakScanner:
    """Queries one index shard with document passages and verifies the retrieved candidates."""

    def __init__(
        self, items: pa.Table, postings: pa.Table, search: LeakSearchConfig
    ) -> None:
        self._search = search
        self._split = WordSplitter()
        self._items = items.sort_by("item_key")
        item_keys, segments, terms, impacts = (
            column.to_numpy() for column in postings.columns
        )
        item_indices = np.searchsorted(self._items["item_key"].to_numpy(), item_keys)
        segment_keys, entries = np.unique(
            item_indices << 32 | segments, return_inverse=True
        )
        self._item_of_entry = segment_keys >> 32
        self._index = BlockMaxIndex(terms.view(np.uint64), entries, impacts)
        self._thresholds = np.full(len(segment_keys), _FULL_SCORE)
        run_hashes = [np.empty(0, dtype=np.uint64)]
        for item_idx, first_entry in zip(
            *np.unique(self._item_of_entry, return_index=True)
        ):
            words = self._parts(item_idx).hashes
            run_hashes.append(ngram_hashes(words, search.overlap_words))
            np.minimum.at(self._thresholds, *self._run_scores(words, first_entry))
        run_hashes = distinct(np.concatenate(run_hashes))
        self._runs = BlockMaxIndex(
            run_hashes, *np.zeros((2, len(run_hashes)), dtype=np.int64)
        )

    def _parts(self, item_idx: int) -> Words:
        return self._split(
            [self._items[name][item_idx].as_py() for name in ("question", "answer")]
        )

    def _run_scores(
        self, words: np.ndarray, first_entry: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """For each run in an item, return the index entry containing its midpoint and its score against that entry."""
        segments = _split_into_segments(words, self._search)
        terms_per_run = self._search.overlap_words - self._search.term_words + 1
        list_ids = np.sort(
            sliding_window_view(
                self._index.lookup(np.concatenate(segments))[1], terms_per_run
            )
        )
        entries = np.repeat(
            first_entry + np.arange(len(segments)), list(map(len, segments))
        )[terms_per_run // 2 :][: len(list_ids)]
        return entries, (
            self._index.impacts(list_ids, entries[:, None])
            * (np.diff(list_ids, prepend=-1) > 0)
        ).sum(axis=1)

    def scan(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            words, best_matches = self._split(batch["text"].to_pylist()), {}
            for row, midpoint, entry, score in self._retrieve(words):
                item_idx = int(self._item_of_entry[entry])
                if match := self._verify(words, row, midpoint, item_idx):
                    rank = (match[0], score, -midpoint)
                    if (row, item_idx) not in best_matches or rank > best_matches[
                        row, item_idx
                    ][0]:
                        best_matches[row, item_idx] = (
                            rank,
                            min(score / _FULL_SCORE, 1.0),
                            *match[1:],
                        )
            if best_matches:
                ids = batch["doc_id"], batch["row_key"], self._items["item_id"]
                leaks = [
                    (ids[0][row], ids[1][row], ids[2][item_idx], *stats[1:])
                    for (row, item_idx), stats in best_matches.items()
                ]
                yield pa.record_batch(
                    [list(column) for column in zip(*leaks)], _LEAKS_SCHEMA
                )

    def _retrieve(self, words: Words) -> Iterator[tuple[int, int, int, int]]:
        """Yield (row, word offset of the passage midpoint, entry, score). Each term is in two overlapping passages."""
        stride = self._search.segment_terms
        passage_offsets = np.append(0, np.cumsum(words.counts // stride + 2))

        def find_passage_hits(
            index: BlockMaxIndex, ngram_size: int
        ) -> tuple[np.ndarray, np.ndarray]:
            positions, list_ids = index.lookup(ngram_hashes(words.hashes, ngram_size))
            rows = np.searchsorted(words.bounds, positions, side="right") - 1
            is_within_doc = positions + ngram_size <= words.bounds[rows + 1]
            passages = (
                passage_offsets[rows] + (positions - words.bounds[rows]) // stride
            )[is_within_doc]
            return np.append(passages, passages + 1), np.tile(
                list_ids[is_within_doc], 2
            )

        passages, list_ids = find_passage_hits(self._index, self._search.term_words)
        has_run = np.isin(
            passages, find_passage_hits(self._runs, self._search.overlap_words)[0]
        )
        min_score = max(int(self._thresholds.min(initial=_FULL_SCORE)), 1)
        for passage, entry, score in self._index.search(
            passages[has_run], list_ids[has_run], min_score
        ):
            if score >= self._thresholds[entry]:
                row = int(np.searchsorted(passage_offsets, passage, side="right")) - 1
                yield row, int(passage - passage_offsets[row]) * stride, entry, score

    def _verify(
        self, words: Words, row: int, midpoint: int, item_idx: int
    ) -> tuple | None:
        """Return (overlapping word count, question overlap, answer overlap, start, end) for a leak, otherwise None."""
        search = self._search
        item_words = self._parts(item_idx)
        radius = len(item_words.hashes) + 2 * search.segment_terms
        context_start = max(midpoint - radius, 0)
        context = words.of(row)[context_start : midpoint + radius]
        overlap_counts = [
            _find_overlap_positions(part, context, search.overlap_words).size
            for part in item_words.by_text()
        ]
        question_overlap, answer_overlap = (
            count / size if size else None
            for count, size in zip(overlap_counts, item_words.counts.tolist())
        )
        num_matched = _find_overlap_positions(
            item_words.hashes, context, search.overlap_words
        ).size
        has_min_words = num_matched >= min(search.min_words, len(item_words.hashes))
        has_min_overlap = (
            has_min_words
            and max(question_overlap or 0, num_matched / len(item_words.hashes))
            >= search.min_overlap
        )
        verbatim_ngrams = (
            ngram_hashes(hashes, search.verbatim_words)
            for hashes in (item_words.hashes, context)
        )
        if not has_min_overlap and not (
            num_matched >= search.verbatim_words and np.isin(*verbatim_ngrams).any()
        ):
            return None
        positions = context_start + _find_overlap_positions(
            context, item_words.hashes, search.overlap_words
        )
        return (
            num_matched,
            question_overlap,
            answer_overlap,
            *words.characters(row, positions[0], positions[-1] + 1),
        )


def _find_overlap_positions(
    words: np.ndarray, other: np.ndarray, run_length: int
) -> np.ndarray:
    """Return the positions of words in runs shared with `other`. Inputs shorter than `run_length` must match in full."""
    run_length = max(min(run_length, len(words)), 1)
    starts = np.flatnonzero(
        np.isin(ngram_hashes(words, run_length), ngram_hashes(other, run_length))
    )
    return np.unique(starts[:, None] + np.arange(run_length))
