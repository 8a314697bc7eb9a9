"""Find and remove passages that are exact or near duplicates of a passage in an earlier document.

1. Every word n-gram is a seed. Seeds are short enough that each passage shares some with its source.
2. Each seed is joined to its first occurrence in the corpus (see `seeds`). A document's matches with each source are
   chained, and the words along long chains are aligned (see `chaining`). This resolves most duplicates in linear time.
3. Seeds not yet covered by a passage are unresolved (column `open`). The regions around all occurrences of such a seed
   form a candidate group (column `meeting`). A large group, such as that of a boilerplate line, is first pruned using
   longer, gapped seeds that tolerate an edit. Regions that share enough seeds with another are joined to their words
   (see `screening`), and the seed is extended against earlier regions until one yields a passage or none remain (see
   `extension`). Regions overlap, so their total size may be many times that of the corpus. Seeds and regions are
   processed in as many passes as needed to keep each shuffle smaller than the corpus.

Every passage contains a sub-passage of at most `reach` words and edits, and all seeds of each such sub-passage are
covered by detected passages. Where edits cluster at either end, words beyond the last seed may be missed. Earlier means
a lower `doc_id`, and the first occurrence of a passage is always kept. Step 3 is quadratic in the number of texts that
share enough seeds of both kinds for a passage but contain none. With the defaults, this applies to texts that have
tandem repeats (the same words repeated back to back) or share a 20-word line.

Edge cases: null texts, short texts and rows without `doc_id` have no passages. Rows that share a `doc_id` are treated
as one document, using the minimum text. Other columns are ignored, and empty input produces empty output.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from functools import partial
from itertools import islice, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    ceil,
    coalesce,
    col,
    collect_list,
    desc,
    element_at,
    expr,
    greatest,
    inline,
    lit,
    octet_length,
    pmod,
    sort_array,
    struct,
    substring,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema

from sensorlake.llm.batches import (
    WorkerSingleton,
    run_bounds,
    split_batches,
    iter_sorted_groups,
    text_or_empty,
)
from sensorlake.llm.chaining import Match, align, chains, equal_runs
from sensorlake.llm.extension import PassageSearch, open_passages
from sensorlake.llm.screening import (
    are_dense,
    dense_stretches,
    seed_marks,
    with_partners,
)
from sensorlake.llm.seeds import (
    IsDue,
    Seeds,
    gapped_seeds,
    map_shared_seeds,
    plain_seeds,
    spaced_places,
)
from sensorlake.llm.words import Words, WordSplitter, distinct, mix64
from sensorlake.operators.frames import (
    join_skewed_aggregate,
    union_by_name,
    anti_join_large_rows,
)
from sensorlake.runtime import broadcast_if_small, materialize, settings
from sensorlake.sources.storage import temporary_folder

# Seeds are grouped by the word block of their first occurrence. A large group is split into tiles of two parts each.
_BLOCK_WORDS = 64
_REGION_SEEDS = 256
_PART_WORDS = 1 << 19
# Each pass shuffles this fraction of the text bytes, subject to a minimum pass size. Region IDs add per-row overhead.
_PASS_SHARE = 0.5
_LEAST_PASS_BYTES = 32 << 20
_REGION_BYTES = 48
_SCREENED_BYTES, _SEED_BYTES = 1 << 20, 6
# Above this many parts, pruning a candidate group is cheaper than replicating it across tiles.
_MAX_PARTS = 6
# Each step's result is written to storage, so Spark need not retain its shuffle files during the next step.
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}

_MATCH_TYPE = pa.struct(dict.fromkeys(Match._fields, pa.int32()))
_CHAIN_TYPE = pa.struct({"source_doc_id": pa.int64(), "matches": pa.list_(_MATCH_TYPE)})
_RANGE_FIELDS = "low", "high", "first_seed", "last_seed", "first_mark", "n_marks"
# Bitmasks over the group's seeds: those for which a region may be a source (`offers`) or may have one (`seeks`).
_CANDIDATE_GROUP_FIELDS = dict.fromkeys(("meeting", "offers", "seeks"), pa.int64())
_REGION_TYPE = pa.struct(
    _CANDIDATE_GROUP_FIELDS | dict.fromkeys(_RANGE_FIELDS, pa.int32())
)
_CANDIDATES_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "chains": pa.list_(_CHAIN_TYPE),
        "regions": pa.list_(_REGION_TYPE),
        "marks": pa.binary(),
    }
)
_WORD_RANGE_TYPE = pa.struct(dict.fromkeys(("low", "high"), pa.int32()))
_WORD_RANGES_SCHEMA = pa.schema(
    {"doc_id": pa.int64()}
    | dict.fromkeys(("shared", "repeated"), pa.list_(_WORD_RANGE_TYPE))
)
_WORD_OFFSET_FIELDS = dict.fromkeys(
    ("source_doc_id", "word", "n_words", "source_word"), pa.int64()
)
_WORD_OFFSET_FIELDS |= {"similarity": pa.float64()}
_EXTENDED_SCHEMA = pa.schema({"doc_id": pa.int64()} | _WORD_OFFSET_FIELDS)
_PASSAGE_TYPE = pa.struct(
    _WORD_OFFSET_FIELDS | {"start": pa.int64(), "end": pa.int64()}
)
_ALIGNED_SCHEMA = pa.schema({"doc_id": pa.int64(), "passages": pa.list_(_PASSAGE_TYPE)})


def repeated_passages(
    docs: DataFrame, search: PassageSearch = PassageSearch()
) -> DataFrame:
    """Return one row per duplicate passage: (doc_id, source_doc_id, start, end, n_words, source_word, similarity).

    `start` and `end` are a half-open range of code points in the document, and `source_word` is the word offset at
    which the passage starts in the earlier document. Passages may overlap, but none is contained in another.
    """
    splitter = WorkerSingleton(docs.sparkSession, WordSplitter)
    texts = _deduplicate_by_doc_id(docs)
    spark = docs.sparkSession
    text_bytes = texts.agg(F.sum(octet_length("text"))).first()[0] or 0

    def extract_seeds(
        batches: Iterator[pa.RecordBatch], in_current_pass: IsDue
    ) -> Iterator[Seeds]:
        for batch in split_batches(batches):
            yield plain_seeds(
                batch,
                splitter.get()(batch["text"].to_pylist()),
                search.seed_words,
                in_current_pass,
            )

    num_passes = _pass_count(text_bytes, text_bytes)
    find_candidates = partial(_find_candidates, search=search)
    with settings(spark, _SHUFFLE_CLEANUP_CONF), temporary_folder(
        spark, "screened"
    ) as screened_folder:
        with temporary_folder(spark, "leads") as folder:
            candidates = map_shared_seeds(
                texts,
                text_bytes,
                num_passes,
                extract_seeds,
                find_candidates,
                _CANDIDATES_SCHEMA,
                f"{folder}/leads",
            )
            aligned = _align_chains(
                texts, candidates.select("doc_id", inline("chains")), search, splitter
            )
            regions = _select_candidate_regions(
                _with_unresolved_seeds(candidates, aligned, search), f"{folder}/regions"
            )
            regions = _replicate_to_tiles(
                _prune_regions(
                    texts, regions, text_bytes, search, splitter, f"{folder}/thinned"
                )
            )
            regions = _screened(
                regions,
                candidates.select("doc_id", "marks"),
                text_bytes,
                search,
                screened_folder,
            )
        extended = _extended(texts, regions, text_bytes, search, splitter)
    passages = aligned.union(extended).select("doc_id", inline("passages"))
    passages = passages.select(
        "doc_id",
        "source_doc_id",
        "start",
        "end",
        "n_words",
        "source_word",
        "similarity",
    )
    tiebreakers = "source_doc_id", "source_word", desc("similarity")
    window = Window.partitionBy("doc_id").orderBy("start", desc("end"), *tiebreakers)
    prev_max_end = F.max("end").over(window.rowsBetween(Window.unboundedPreceding, -1))
    return (
        passages.withColumn("reached", prev_max_end)
        .where("reached IS NULL OR reached < end")
        .drop("reached")
    )


def remove_passages(docs: DataFrame, passages: DataFrame) -> DataFrame:
    """Remove the ranges in `passages` (doc_id, start, end) from each text, keeping all rows and columns of `docs`."""
    removal_ranges = passages.groupBy("doc_id").agg(
        sort_array(collect_list(struct("start", "end"))).alias("cuts")
    )
    rows = docs.select("doc_id", struct("*").alias("doc"))
    remaining_text = expr("""aggregate(
            cuts,
            named_struct('text', '', 'at', 0L),
            (kept, cut) -> named_struct(
                'text', concat(kept.text, substr(doc.text, int(kept.at) + 1, int(cut.start - kept.at))),
                'at', greatest(kept.at, cut.end)
            ),
            kept -> concat(kept.text, substr(doc.text, int(kept.at) + 1))
        )""")
    doc = col("doc").withField("text", coalesce(remaining_text, "doc.text"))
    return (
        join_skewed_aggregate(rows, removal_ranges, ["doc_id"], "left")
        .select(doc.alias("doc"))
        .select("doc.*")
    )


def _deduplicate_by_doc_id(docs: DataFrame) -> DataFrame:
    """Return one text per `doc_id`. Only texts with duplicate IDs are shuffled."""
    texts = docs.where("doc_id IS NOT NULL").select(
        col("doc_id").cast("long"), text_or_empty().alias("text")
    )
    duplicate_ids = materialize(
        texts.groupBy("doc_id").count().where("count > 1").select("doc_id")
    )
    if not (count := duplicate_ids.count()):
        return texts
    duplicates = texts.join(
        broadcast_if_small(duplicate_ids, count), "doc_id", "left_semi"
    )
    return anti_join_large_rows(texts, duplicate_ids).union(
        materialize(duplicates.groupBy("doc_id").agg(F.min("text").alias("text")))
    )


def _find_candidates(seeds: np.ndarray, search: PassageSearch) -> pa.Table:
    """Return each document's chains, regions and fingerprints (`marks`) of the seeds dense enough for a passage."""
    doc_starts = run_bounds(seeds["doc_id"])[:-1]
    is_dense = are_dense(
        spaced_places(seeds),
        search.seed_words,
        search.min_words,
        search.seeds_by_length,
    )
    marks, end_offsets = (
        seed_marks(seeds.compress(is_dense)),
        2 * np.add.reduceat(is_dense, doc_starts).cumsum(),
    )
    marks = [marks[start:end] for start, end in pairwise([0, *end_offsets.tolist()])]
    doc_chains = _document_chains(seeds, search)
    regions = _document_regions(seeds, is_dense, search)
    return pa.table(
        [seeds["doc_id"][doc_starts], doc_chains, regions, marks],
        schema=_CANDIDATES_SCHEMA,
    )


def _document_chains(
    seeds: np.ndarray, search: PassageSearch
) -> list[list[tuple[int, list[Match]]]]:
    """Chain each document's matches with earlier documents."""
    positions = spaced_places(seeds)
    matched_indices = np.flatnonzero(seeds["source_doc_id"] != seeds["doc_id"])
    doc_offsets = np.arange((positions[-1] >> 32) + 2) << 32
    seeds, positions = seeds.take(matched_indices), positions[matched_indices]
    bounds = run_bounds(
        seeds["source_doc_id"],
        positions - seeds["source_at"],
        positions - np.arange(len(positions)),
    )
    runs = np.stack(
        [
            *(
                seeds[name][bounds[:-1]]
                for name in ("source_doc_id", "at", "source_at")
            ),
            np.diff(bounds),
        ],
        1,
    )
    starts = positions[bounds[:-1]]
    min_span = search.min_words // 2
    # Two matches at the same source position are enough to detect a tandem repeat.
    bounds = run_bounds(runs[:, 0], runs[:, 2], starts - runs[:, 1] % min_span)
    indices = np.flatnonzero(
        np.arange(len(runs)) - bounds[:-1].repeat(np.diff(bounds)) < 2
    )
    # Most sources have only short matches that are too far apart to be chained.
    indices = indices[np.argsort(runs[indices, 0], kind="stable")]
    runs, starts = runs[indices], starts[indices]
    ends = starts + runs[:, 3] + search.seed_words - 1
    is_candidate, bounds = ends - starts >= min_span, run_bounds(
        runs[:, 0], starts >> 32
    )
    is_candidate[1:] |= (runs[1:, 0] == runs[:-1, 0]) & (
        starts[1:] - ends[:-1] <= max(search.max_gap, min_span)
    )
    indices = np.flatnonzero(
        np.logical_or.reduceat(is_candidate, bounds[:-1]).repeat(np.diff(bounds))
    )
    indices = indices[np.argsort(starts[indices])]
    runs, doc_bounds = (
        runs[indices],
        np.searchsorted(starts[indices], doc_offsets).tolist(),
    )
    return [
        list(_select_candidate_chains(runs[start:end].tolist(), search))
        for start, end in pairwise(doc_bounds)
    ]


def _select_candidate_chains(
    runs: list[list[int]], search: PassageSearch
) -> Iterator[tuple[int, list[Match]]]:
    """Yield (source, chain) for chains likely to produce a passage. The seeds of other chains stay unresolved."""
    k = search.seed_words
    min_span = search.min_words // 2
    matches_by_source, match_counts = {}, Counter()
    for source, start, source_start, count in runs:
        # A tandem repeat matches the same source position many times, and each alignment extends past the next match.
        match_counts[source, source_start, start // min_span] += 1
        if match_counts[source, source_start, start // min_span] == 1:
            matches_by_source.setdefault(source, []).append(
                Match(start, source_start, count + k - 1)
            )
    for source, matches in matches_by_source.items():
        for chain in (
            chains(matches, k, search.max_gap) if len(matches) > 1 else [matches]
        ):
            first, last = chain[0], chain[-1]
            is_tandem_repeat = (
                match_counts[source, first.source_start, first.start // min_span] > 1
            )
            if is_tandem_repeat or last.start + last.length - first.start >= min_span:
                yield source, chain


def _document_regions(
    seeds: np.ndarray, is_dense: np.ndarray, search: PassageSearch
) -> pa.ListArray:
    """Return each document's regions: the word range that passages through a candidate group's seeds can span, the
    range of those seeds seen in earlier documents, and the range of the fingerprints within those words.
    """
    positions = spaced_places(seeds)
    k = search.seed_words
    max_length = search.reach
    is_matched = seeds["source_doc_id"] != seeds["doc_id"]
    dense_positions = positions[is_dense]
    # The number of nearby shared seeds bounds the passage length, and a shorter passage covers even fewer seeds.
    for _ in range(2):
        nearby_counts = np.searchsorted(
            positions, positions + max_length - k, side="right"
        ) - np.searchsorted(positions, positions + k - max_length)
        max_length = (
            search.min_words
            - 1
            + np.searchsorted(search.seeds_by_length, nearby_counts, side="right")
        )
    group_ids = (
        mix64(seeds["source_doc_id"].astype(np.uint64)).view(np.int64)
        + seeds["source_at"] // _BLOCK_WORDS
    )
    bits = np.int64(1) << seeds["source_at"] % _BLOCK_WORDS
    source_masks, query_masks = bits * is_dense, bits * is_matched
    query_masks[is_matched] *= are_dense(
        positions[is_matched], k, search.min_words, search.seeds_by_length
    )
    indices = np.flatnonzero(max_length >= search.min_words)
    indices = indices[np.lexsort((group_ids[indices], positions[indices] >> 32))]
    anchors = positions[indices]
    max_length = max_length[indices]
    group_ids = group_ids[indices]
    starts = run_bounds(group_ids, anchors // _REGION_SEEDS)[:-1]
    source_masks, query_masks = (
        np.bitwise_or.reduceat(masks[indices], starts)
        for masks in (source_masks, query_masks)
    )
    lows = np.minimum.reduceat(anchors + k - max_length, starts)
    highs = np.maximum.reduceat(anchors + max_length, starts)
    last_seeds = np.maximum.reduceat(
        np.where(is_matched, seeds["at"], -1)[indices], starts
    )
    first_marks = np.searchsorted(dense_positions, lows)
    doc_offsets = anchors[starts] >> 32 << 32
    n_marks = np.searchsorted(dense_positions, highs - k, side="right") - first_marks
    ranges = (
        np.maximum(lows - doc_offsets, 0),
        highs - doc_offsets,
        anchors[starts] - doc_offsets,
        last_seeds,
    )
    columns = (
        group_ids[starts],
        source_masks,
        query_masks,
        *ranges,
        first_marks - np.searchsorted(dense_positions, doc_offsets),
        n_marks,
    )
    indices = np.flatnonzero(source_masks)
    return _group_by_document(
        _REGION_TYPE,
        [column[indices] for column in columns],
        doc_offsets[indices] >> 32,
        (positions[-1] >> 32) + 1,
    )


def _group_by_document(
    kind: pa.StructType, columns: list[np.ndarray], doc_indices: np.ndarray, count: int
) -> pa.ListArray:
    """Group rows by their sorted `doc_indices` into one list for each of `count` documents."""
    rows = pa.StructArray.from_arrays(
        [pa.array(column, field.type) for column, field in zip(columns, kind)],
        fields=kind,
    )
    return pa.ListArray.from_arrays(
        np.searchsorted(doc_indices, np.arange(count + 1)), rows
    )


def _align_chains(
    texts: DataFrame,
    doc_chains: DataFrame,
    search: PassageSearch,
    splitter: WorkerSingleton[WordSplitter],
) -> DataFrame:
    """Align each document's chains into passages. Only the source words around a chain are shuffled to the document."""
    chain_count = doc_chains.count()

    def select_texts(ids: DataFrame) -> DataFrame:
        return texts.join(
            broadcast_if_small(ids.toDF("doc_id"), chain_count), "doc_id", "left_semi"
        )

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            codes = [
                hashes.astype(np.uint32).tobytes()
                for hashes in splitter.get()(batch["text"].to_pylist()).by_text()
            ]
            yield pa.record_batch({"source_doc_id": batch["doc_id"], "codes": codes})

    def align_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            words = splitter.get()(batch["text"].to_pylist())
            results = (
                _align_document(words, row, doc_candidates, search)
                for row, doc_candidates in enumerate(batch["work"].to_pylist())
            )
            yield pa.record_batch([batch["doc_id"], list(results)], _ALIGNED_SCHEMA)

    sources = select_texts(doc_chains.select("source_doc_id"))
    candidates = doc_chains.join(
        sources.mapInArrow(encode_batches, "source_doc_id long, codes binary"),
        "source_doc_id",
    )
    last_match = element_at("matches", -1)
    slice_start = greatest(col("matches")[0]["source_start"] - search.min_words, lit(0))
    slice_length = (
        last_match["source_start"]
        + last_match["length"]
        + search.min_words
        - slice_start
    )
    codes = substring("codes", 4 * slice_start + 1, 4 * slice_length)
    candidate = struct(
        "source_doc_id", "matches", slice_start.alias("origin"), codes.alias("codes")
    )
    candidates = (
        candidates.select("doc_id", candidate.alias("piece"))
        .groupBy("doc_id")
        .agg(collect_list("piece").alias("work"))
    )
    candidates = candidates.join(select_texts(doc_chains.select("doc_id")), "doc_id")
    return materialize(
        candidates.mapInArrow(align_batches, from_arrow_schema(_ALIGNED_SCHEMA))
    )


def _align_document(
    words: Words, row: int, candidates: list[dict], search: PassageSearch
) -> list[tuple]:
    doc_codes = words.of(row).astype(np.uint32).tolist()
    passages = []
    for candidate in candidates:
        chain = [
            Match(
                match["start"],
                match["source_start"] - candidate["origin"],
                match["length"],
            )
            for match in candidate["matches"]
        ]
        source_codes = np.frombuffer(candidate["codes"], dtype=np.uint32).tolist()
        for alignment in align(
            doc_codes,
            source_codes,
            equal_runs(doc_codes, source_codes, chain),
            search.min_similarity,
        ):
            if alignment.end - alignment.start >= search.min_words:
                word_span = (
                    alignment.start,
                    alignment.end - alignment.start,
                    candidate["origin"] + alignment.source_start,
                )
                char_span = words.characters(row, alignment.start, alignment.end)
                passages.append(
                    (
                        candidate["source_doc_id"],
                        *word_span,
                        alignment.similarity,
                        *char_span,
                    )
                )
    return passages


def _with_unresolved_seeds(
    candidates: DataFrame, aligned: DataFrame, search: PassageSearch
) -> DataFrame:
    """Return all regions, with the positions of their unresolved seeds in `open`."""

    def is_covered_sql(first: str, last: str) -> str:
        return f"exists(held, one -> one.word <= {first} AND {last} + {search.seed_words} <= one.word + one.n_words)"

    regions = candidates.join(aligned, "doc_id", "left")
    regions = regions.selectExpr(
        "doc_id", "coalesce(passages, array()) AS held", "inline(regions)"
    )
    # Swapping the bounds turns the containment check into a check for a passage covering any seed in the range.
    unresolved_sql = f"""CASE WHEN seeks = 0 OR {is_covered_sql("first_seed", "last_seed")} THEN array()
        WHEN NOT {is_covered_sql("last_seed", "first_seed")} THEN sequence(first_seed, last_seed)
        ELSE filter(sequence(first_seed, last_seed), seed -> NOT {is_covered_sql("seed", "seed")}) END AS open"""
    return regions.selectExpr(
        "doc_id",
        "meeting",
        "offers",
        "seeks",
        "low",
        "high",
        "first_mark",
        "n_marks",
        unresolved_sql,
    )


def _select_candidate_regions(regions: DataFrame, folder: str) -> DataFrame:
    """Keep regions that have unresolved seeds or may be the source of one, adding their group's number of `parts`."""
    is_unresolved = F.size("open") > 0
    with temporary_folder(regions.sparkSession, "regions") as staging_folder:
        regions = materialize(regions, staging_folder)
        group_stats = regions.groupBy("meeting").agg(
            F.min("doc_id").alias("first_doc_id"),
            F.max(when(is_unresolved, col("doc_id"))).alias("last_open"),
            bit_or(when(is_unresolved, col("seeks"))).alias("sought"),
            ceil(F.sum(col("high") - col("low")) / _PART_WORDS).alias("parts"),
        )
        regions = join_skewed_aggregate(
            regions, group_stats.where("first_doc_id < last_open"), ["meeting"]
        )
        regions = regions.where("doc_id <= last_open AND (offers & sought) != 0")
        return materialize(regions.drop("first_doc_id", "last_open", "sought"), folder)


def _prune_regions(
    texts: DataFrame,
    regions: DataFrame,
    text_bytes: int,
    search: PassageSearch,
    splitter: WorkerSingleton[WordSplitter],
    folder: str,
) -> DataFrame:
    """Drop regions of large candidate groups that share too few gapped seeds with all the others combined.

    A boilerplate line has enough plain seeds for a passage, but rarely enough gapped ones. Fewer remaining regions
    share fewer seeds by chance, so pruning repeats as long as it halves their number.
    """
    k = search.seed_words
    min_seeds_by_length = search.gapped_seeds_by_length

    def extract_seeds(
        batches: Iterator[pa.RecordBatch], in_current_pass: IsDue
    ) -> Iterator[Seeds]:
        return (
            gapped_seeds(batch, k + 1, in_current_pass)
            for batch in split_batches(batches, "codes")
        )

    def find_dense_ranges(seeds: np.ndarray) -> pa.Table:
        all_positions = spaced_places(seeds)
        doc_ids = distinct(seeds["doc_id"])
        range_columns = []
        for positions in (
            all_positions,
            all_positions[seeds["source_doc_id"] != seeds["doc_id"]],
        ):
            lows, highs = dense_stretches(
                distinct(positions), k + 1, search.min_words, min_seeds_by_length
            )
            doc_indices = highs >> 32
            range_columns.append(
                _group_by_document(
                    _WORD_RANGE_TYPE,
                    [lows - (doc_indices << 32), highs - (doc_indices << 32)],
                    doc_indices,
                    len(doc_ids),
                )
            )
        return pa.table([doc_ids, *range_columns], schema=_WORD_RANGES_SCHEMA)

    has_min_overlap = f"exists(shared, one -> least(one.high, high) - greatest(one.low, low) >= {search.min_words})"
    unresolved_seeds = expr(
        f"filter(open, seed -> exists(repeated, one -> one.low <= seed AND seed + {k} <= one.high))"
    )
    finalized = []
    max_count = math.inf
    is_large_group = col("parts") > _MAX_PARTS
    while min_seeds_by_length[0] > 0:
        large_groups = regions.where(is_large_group).drop("parts")
        iteration_folder = f"{folder}/{len(finalized)}"
        if not 0 < (count := large_groups.count()) <= max_count:
            break
        spans = materialize(
            _with_word_codes(texts, _merge_region_spans(large_groups), splitter),
            f"{iteration_folder}/spans",
        )
        seed_bytes = (
            _SEED_BYTES
            * (k + 1)
            * spans.selectExpr("sum(length(codes))").first()[0]
            // 4
        )
        num_passes = _pass_count(seed_bytes, text_bytes)
        dense_ranges = map_shared_seeds(
            spans,
            seed_bytes,
            num_passes,
            extract_seeds,
            find_dense_ranges,
            _WORD_RANGES_SCHEMA,
            f"{iteration_folder}/stretches",
        )
        remaining = (
            large_groups.join(dense_ranges, "doc_id")
            .where(has_min_overlap)
            .withColumn("open", unresolved_seeds)
            .select(*large_groups.columns)
        )
        finalized.append(regions.where(~is_large_group))
        regions = _select_candidate_regions(remaining, f"{iteration_folder}/regions")
        max_count = count // 2
    return union_by_name([*finalized, regions]).drop("offers", "seeks")


def _merge_region_spans(regions: DataFrame) -> DataFrame:
    """Merge each document's overlapping regions into disjoint word ranges: (doc_id, low, high, is_open)."""
    window = Window.partitionBy("doc_id").orderBy("low")
    prev_max_high = F.max("high").over(
        window.rangeBetween(Window.unboundedPreceding, -1)
    )
    spans = regions.select(
        "doc_id",
        "low",
        "high",
        (F.size("open") > 0).alias("is_open"),
        prev_max_high.alias("reached"),
    )
    spans = spans.withColumn(
        "low", F.max(expr("if(reached > low, NULL, low)")).over(window)
    )
    return spans.groupBy("doc_id", "low").agg(
        F.max("high").alias("high"), F.max("is_open").alias("is_open")
    )


def _replicate_to_tiles(regions: DataFrame) -> DataFrame:
    """Replicate each region once per `tile` it belongs to, so any two regions of a candidate group share a tile."""
    single_tile = regions.where("parts <= 2").withColumn("tile", lit(0).cast("long"))
    multi_tile = regions.where("parts > 2")
    multi_tile = multi_tile.selectExpr(
        "*",
        "pmod(xxhash64(doc_id), parts) AS part",
        "explode(sequence(0, parts - 1)) AS other",
    )
    tile = expr("least(part, other) * parts + greatest(part, other)")
    return union_by_name(
        [single_tile, multi_tile.where("part != other").withColumn("tile", tile)]
    ).drop("part", "other", "parts")


def _pass_count(size: int, text_bytes: int) -> int:
    return math.ceil(max(size, 1) / max(_PASS_SHARE * text_bytes, _LEAST_PASS_BYTES))


def _passes(
    regions: DataFrame, load: str, text_bytes: int
) -> Iterator[tuple[DataFrame, float]]:
    """Yield each pass's whole tiles and estimated bytes. `load` is a SQL expression for a region's payload bytes."""
    total_bytes = (
        regions.selectExpr(f"sum({load} + 4 * size(open) + {_REGION_BYTES})").first()[0]
        or 1
    )
    num_passes = _pass_count(total_bytes, text_bytes)
    for pass_index in range(num_passes):
        yield regions.where(
            f"pmod(xxhash64(meeting, tile), {num_passes}) = {pass_index}"
        ), total_bytes / num_passes


def _screened(
    regions: DataFrame,
    marks: DataFrame,
    text_bytes: int,
    search: PassageSearch,
    folder: str,
) -> DataFrame:
    """Keep regions sharing enough seeds for a passage with another in their tile. Shuffles fingerprints, not text."""
    output_schema = regions.drop("first_mark", "n_marks").schema
    region_marks = expr("substring(marks, 2 * first_mark + 1, 2 * n_marks)").alias(
        "marks"
    )

    def screen_bucket(bucket: pa.Table) -> pa.Table:
        return with_partners(bucket, search.shared_runs(search.seed_words)).select(
            output_schema.names
        )

    def screen_pass(pass_regions: DataFrame, size: float) -> DataFrame:
        bucket = pmod(
            F.hash("meeting", "tile"), lit(math.ceil(size / _SCREENED_BYTES))
        ).alias("bucket")
        # Force a sort-merge join: regions compress so well that Spark would broadcast millions of them.
        with_marks = pass_regions.join(marks.hint("merge"), "doc_id").select(
            *output_schema.names, region_marks, bucket
        )
        return with_marks.groupBy("bucket").applyInArrow(screen_bucket, output_schema)

    passes = enumerate(_passes(regions, "2 * n_marks", text_bytes))
    return union_by_name(
        materialize(screen_pass(pass_regions, size), f"{folder}/{pass_index}")
        for pass_index, (pass_regions, size) in passes
    )


def _join_texts(texts: DataFrame, rows: DataFrame) -> DataFrame:
    """Collect `rows` into a `work` array per document and inner join it to `texts`."""
    rows_by_doc = rows.groupBy("doc_id").agg(
        collect_list(struct(*rows.columns)).alias("work")
    )
    return texts.join(broadcast_if_small(rows_by_doc, rows.count()), "doc_id")


def _with_word_codes(
    texts: DataFrame, regions: DataFrame, splitter: WorkerSingleton[WordSplitter]
) -> DataFrame:
    """Add `codes` to each region: the 32-bit hashes of its document's words in the range [`low`, `high`)."""

    def slice_word_codes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            words = splitter.get()(batch["text"].to_pylist())
            row_indices = pc.list_parent_indices(batch["work"]).to_numpy()
            region_batch, codes = pa.RecordBatch.from_struct_array(
                batch["work"].flatten()
            ), words.hashes.astype(np.uint32)
            doc_offsets, word_counts = (
                words.bounds[row_indices],
                words.counts[row_indices],
            )
            bounds = (
                (
                    doc_offsets + np.minimum(region_batch[name].to_numpy(), word_counts)
                ).tolist()
                for name in ("low", "high")
            )
            yield region_batch.append_column(
                "codes",
                pa.array([codes[low:high].tobytes() for low, high in zip(*bounds)]),
            )

    return _join_texts(texts, regions).mapInArrow(
        slice_word_codes, regions.withColumn("codes", lit(b"")).schema
    )


def _extended(
    texts: DataFrame,
    regions: DataFrame,
    text_bytes: int,
    search: PassageSearch,
    splitter: WorkerSingleton[WordSplitter],
) -> DataFrame:
    """Extend each document's unresolved seeds into passages."""

    def extend_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        passages = open_passages(
            iter_sorted_groups(batches, ["meeting", "tile"]), search
        )
        while chunk := list(islice(passages, 1024)):
            yield pa.record_batch(
                [list(column) for column in zip(*chunk)], _EXTENDED_SCHEMA
            )

    def resolve_offsets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            words = splitter.get()(batch["text"].to_pylist())
            results = [
                _resolve_passage_offsets(words, row, fragments)
                for row, fragments in enumerate(batch["work"].to_pylist())
            ]
            yield pa.record_batch([batch["doc_id"], results], _ALIGNED_SCHEMA)

    def extend_pass(pass_regions: DataFrame) -> DataFrame:
        tiles = _with_word_codes(texts, pass_regions, splitter).drop("high")
        tiles = tiles.repartition("meeting", "tile").sortWithinPartitions(
            "meeting", "tile", "doc_id", "low"
        )
        return materialize(
            tiles.mapInArrow(extend_batches, from_arrow_schema(_EXTENDED_SCHEMA))
        )

    passages = union_by_name(
        extend_pass(pass_regions)
        for pass_regions, _ in _passes(regions, "4 * (high - low)", text_bytes)
    )
    return _join_texts(texts, passages).mapInArrow(
        resolve_offsets, from_arrow_schema(_ALIGNED_SCHEMA)
    )


def _resolve_passage_offsets(
    words: Words, row: int, fragments: list[dict]
) -> list[dict]:
    """Return a document's passages with code point offsets, merging exact-match fragments of the same duplicate."""

    def diagonal_key(fragment: dict) -> tuple:
        return (
            fragment["source_doc_id"],
            fragment["source_word"] - fragment["word"],
            fragment["similarity"],
        )

    passages: list[dict] = []
    for fragment in sorted(
        fragments, key=lambda fragment: (diagonal_key(fragment), fragment["word"])
    ):
        prev = passages[-1] if passages and fragment["similarity"] == 1 else None
        if (
            prev
            and diagonal_key(prev) == diagonal_key(fragment)
            and fragment["word"] <= prev["word"] + prev["n_words"]
        ):
            prev["n_words"] = max(
                prev["n_words"], fragment["word"] + fragment["n_words"] - prev["word"]
            )
        else:
            passages.append(fragment)
    for passage in passages:
        passage["start"], passage["end"] = words.characters(
            row, passage["word"], passage["word"] + passage["n_words"]
        )
    return passages
