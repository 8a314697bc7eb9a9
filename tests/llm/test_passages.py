import random

import pytest
import regex

from sensorlake.llm import passages as search
from sensorlake.llm import queries
from sensorlake.llm.passages import remove_passages, repeated_passages
from tests.llm.support import (
    documents,
    apply_random_edits,
    read_document_texts,
    plain_words,
    generate_words,
    text,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, create_df


def assert_complete_and_sound(texts: dict[int, str], passages) -> None:
    """Assert that passages cover every 50-gram repeated from an earlier text and are similar to their sources."""
    words = {doc_id: plain_words(value) for doc_id, value in texts.items()}
    seen = set()
    for doc_id in sorted(texts):
        spans = [
            match.span()
            for match in regex.finditer(r"[\p{L}\p{M}\p{N}]+", texts[doc_id])
        ]
        doc_passages = [row for row in passages if row.doc_id == doc_id]
        is_covered = [
            any(row.start <= start and end <= row.end for row in doc_passages)
            for start, end in spans
        ]
        hashes = [
            hash(tuple(words[doc_id][i : i + 50])) for i in range(len(spans) - 49)
        ]
        assert all(
            all(is_covered[i : i + 50])
            for i, ngram_hash in enumerate(hashes)
            if ngram_hash in seen
        ), doc_id
        seen.update(hashes)
    for row in passages:
        copy = plain_words(texts[row.doc_id][row.start : row.end])
        source = words[row.source_doc_id][
            row.source_word : row.source_word + 5 * row.n_words // 4
        ]
        assert (
            row.source_doc_id < row.doc_id
            and len(copy) == row.n_words >= 50
            and row.similarity >= 0.8
        )
        assert copy[0] == source[0] and sum(
            word in set(source) for word in copy[:200]
        ) >= 0.8 * len(copy[:200])
        assert (row.similarity == 1) == (copy == source[: row.n_words])


def test_finds_fuzzy_moved_and_widely_shared_passages(spark):
    first = generate_words("first", 200)
    second = generate_words("second", 50)
    short = generate_words("short", 49)
    corpus = [
        first + generate_words(0, 30) + second + generate_words("x", 9) + short,
        second + generate_words(1, 70) + apply_random_edits(first, 1, 10),
    ]
    corpus += [generate_words(2, 60) + short, generate_words(3, 300)] + [
        generate_words(i, i) + second + generate_words(-i, 9) for i in range(4, 80)
    ]
    texts = dict(enumerate(" ".join(words) for words in corpus))
    passages = repeated_passages(documents(spark, texts.values())).collect()
    assert_complete_and_sound(texts, passages)
    assert sorted((row.doc_id, row.source_doc_id) for row in passages) == [
        (doc_id, 0) for doc_id in (1, 1, *range(4, 80))
    ]
    [fuzzy_match] = [row for row in passages if row.similarity < 1]
    assert fuzzy_match.n_words > 185 and fuzzy_match.similarity > 0.94


def test_finds_passages_with_shortest_possible_exact_matches(spark):
    # Synthetic edits: each copy has words replaced at these positions. The last case exceeds the edit limit by one.
    cases = [
        (50, range(3, 50, 5)),
        (60, range(5, 57, 6)),
        (100, range(3, 100, 5)),
        (50, range(1, 21, 2)),
    ]
    cases += [(100, range(40, 60)), (50, [1, *range(3, 50, 5)])]
    corpus = []
    for case, (length, positions) in enumerate(cases):
        passage = generate_words(f"passage {case}", length)
        corpus += [
            passage,
            generate_words(case, 30)
            + ["new" if i in positions else word for i, word in enumerate(passage)],
        ]
    passages = repeated_passages(
        documents(spark, [" ".join(words) for words in corpus])
    )
    expected = [
        (2 * i + 1, 2 * i, size, 1 - len(positions) / size)
        for i, (size, positions) in enumerate(cases[:-1])
    ]
    assert_same_rows(
        passages.select("doc_id", "source_doc_id", "n_words", "similarity"), expected
    )


def test_finds_duplicate_when_all_seeds_first_occur_in_fragments(spark):
    passage = generate_words("passage", 70)
    corpus = [
        generate_words(offset, 20)
        + passage[offset : offset + 40]
        + generate_words(-offset, 20)
        for offset in (0, 10, 20, 30)
    ]
    corpus += [
        generate_words(name, 25) + passage + generate_words(name * 2, 25)
        for name in "ab"
    ]
    passages = repeated_passages(
        documents(spark, [" ".join(words) for words in corpus])
    )
    assert_same_rows(
        passages.select("doc_id", "source_doc_id", "n_words", "source_word"),
        [(5, 4, 70, 25)],
    )


@pytest.mark.parametrize("part_words", [200, 1 << 19])
def test_finds_source_of_near_duplicate_despite_many_earlier_fragments(
    spark, monkeypatch, part_words
):
    monkeypatch.setattr(
        "sensorlake.llm.passages._PART_WORDS", part_words, raising=False
    )
    passage = generate_words("passage", 70)
    fragments = [passage[offset : offset + 40] for offset in (0, 10, 20, 30)] * 5
    # The synthetic edit falls inside every 50-word window of the passage.
    copies = [*fragments, passage, [*passage[:35], "changed", *passage[36:]]]
    texts = [
        " ".join(generate_words(f"a{i}", 25) + words + generate_words(f"b{i}", 25))
        for i, words in enumerate(copies)
    ]
    passages = repeated_passages(documents(spark, texts))
    assert_same_rows(passages.drop("start", "end"), [(21, 20, 70, 25, 69 / 70)])


def test_prunes_regions_with_too_few_shared_seeds_per_source_before_extension(
    spark, monkeypatch
):
    phrases = [generate_words(f"phrase {i}", 5) for i in range(12)]
    passage = generate_words("passage", 50)
    extended_doc_ids = []
    corpus = [
        generate_words(f"head {i}", 30) + phrase + generate_words(f"tail {i}", 30)
        for i, phrase in enumerate(phrases)
    ]
    # The two composite documents and the edits are synthetic. The composites share one phrase.
    for name, subset in {"a": phrases[:6], "b": phrases[5:]}.items():
        corpus.append(
            [
                word
                for i, phrase in enumerate(subset)
                for word in phrase + generate_words(f"{name}{i}", 4)
            ]
        )
    corpus += [
        passage,
        ["new" if i % 5 == 3 else word for i, word in enumerate(passage)],
    ]
    original_extended = search._extended

    def record_regions(texts, regions, *args):
        extended_doc_ids.extend(row.doc_id for row in regions.collect())
        return original_extended(texts, regions, *args)

    monkeypatch.setattr(search, "_extended", record_regions)
    passages = repeated_passages(
        documents(spark, [" ".join(words) for words in corpus])
    )
    assert_same_rows(
        passages.select("doc_id", "source_doc_id", "n_words"), [(15, 14, 50)]
    )
    assert set(extended_doc_ids) == {14, 15}


def test_compares_regions_in_multiple_passes_when_they_exceed_corpus_size(
    spark, monkeypatch
):
    corpus, pass_counts, original_passes = [], [], search._passes
    for passage in (generate_words(case, 50) for case in range(8)):
        # Synthetic edits. The seeds first occur in fragments, so only pairwise region comparison finds the source.
        corpus += [
            passage[:30],
            passage[20:],
            passage,
            [*passage[:25], "changed", *passage[26:]],
        ]

    def count_passes(*args):
        passes = list(original_passes(*args))
        pass_counts.append(len(passes))
        return passes

    monkeypatch.setattr(search, "_LEAST_PASS_BYTES", 8000)
    monkeypatch.setattr(search, "_passes", count_passes)
    passages = repeated_passages(
        documents(spark, [" ".join(words) for words in corpus])
    )
    assert_same_rows(
        passages.drop("start", "end"),
        [(4 * case + 3, 4 * case + 2, 50, 0, 0.98) for case in range(8)],
    )
    assert len(pass_counts) == 2 and min(pass_counts) > 1


def test_prunes_texts_sharing_only_one_line_but_finds_passages_containing_it(
    spark, monkeypatch
):
    line = generate_words("line", 13)
    screened_doc_ids = []
    original_screened = search._screened
    corpus = [
        generate_words(f"head {i}", 60) + line + generate_words(f"tail {i}", 60)
        for i in range(120)
    ]
    # Synthetic edits: words are substituted, inserted or deleted so that only the shared line has matching seeds.
    for source_id, (step, inserted, count) in enumerate(
        [(4, ["new"], 10), (3, ["new"], 10), (4, [], 13)], 50
    ):
        ends = range(73 + step, 74 + step * count, step)
        corpus.append(
            line
            + [
                word
                for end in ends
                for word in inserted + corpus[source_id][end - 3 : end]
            ]
        )

    def record_regions(regions, *args):
        screened_doc_ids.extend(row.doc_id for row in regions.collect())
        return original_screened(regions, *args)

    monkeypatch.setattr(search, "_PART_WORDS", 1000)
    monkeypatch.setattr(search, "_screened", record_regions)
    passages = repeated_passages(
        documents(spark, [" ".join(words) for words in corpus])
    )
    expected = [
        (120, 50, 53, 60, 43 / 53),
        (121, 51, 53, 60, 43 / 53),
        (122, 52, 52, 60, 0.8),
    ]
    assert_same_rows(passages.drop("start", "end"), expected)
    # The line spans two blocks, so it forms two candidate groups. Two copies form a third
    # because the same new word follows the line in both.
    assert sorted(screened_doc_ids) == sorted(
        2 * [50, 51, 52, 120, 121, 122] + [120, 121]
    )


def test_matches_seeds_in_multiple_passes_when_they_exceed_pass_size(
    spark, monkeypatch, executed_plans
):
    monkeypatch.setattr(search, "_LEAST_PASS_BYTES", 1000)
    passages = repeated_passages(
        documents(
            spark, [text("passage", 60), text("other", 2000), text("passage", 60)]
        )
    )
    assert_same_rows(passages.drop("start", "end"), [(2, 0, 60, 0, 1.0)])
    assert sum("deal(" in plan for plan in executed_plans()) == 2


def test_finds_all_repeated_passages_in_sample_documents(spark, data_dir):
    assert_complete_and_sound(
        read_document_texts(spark, data_dir),
        queries.repeated_passages(spark, data_dir).collect(),
    )


def test_passage_removal_handles_edge_case_rows(spark):
    long_text = text("long", 100_000)
    repetitive_text = "ha " * 400
    rows = [
        (1, None),
        (2, ""),
        (3, long_text),
        (4, f"😀 {long_text}."),
        (4, f"😀 {long_text}."),
        (None, long_text),
    ]
    rows += [(5, repetitive_text), (6, repetitive_text)]
    docs = with_conflicting_columns(
        documents(spark, rows), "start", "cuts", "doc", "seed"
    )
    deduplicated = remove_passages(docs, repeated_passages(docs))
    assert deduplicated.columns == docs.columns
    assert_same_rows(
        deduplicated.select("doc_id", "text"),
        [*rows[:3], (4, "😀 ."), (4, "😀 ."), *rows[5:7], (6, " ")],
    )
    assert repeated_passages(docs.limit(0)).collect() == []


def test_overlapping_ranges_are_removed_once(spark):
    ranges = create_df(
        spark,
        "doc_id long, start long, end long",
        [(0, 1, 4), (0, 2, 3), (0, 3, 5), (0, 7, 8)],
    )
    assert (
        remove_passages(documents(spark, ["0123456789"]), ranges).first().text
        == "05689"
    )
