import math
from collections import Counter

import numpy as np
import pytest

from sensorlake.llm import queries
from sensorlake.llm.decontamination import (
    LeakSearchConfig,
    decontaminate,
    find_leaks,
    split_questions_and_answers,
)
from sensorlake.llm.wand import BlockMaxIndex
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

# All benchmark items in this file are synthetic test data.
ITEMS_SCHEMA = "item_id long, question string, answer string"


@pytest.mark.parametrize("block_size", [1, 4, 64])
@pytest.mark.parametrize("threshold", [1, 120, 240])
def test_block_max_wand_matches_exhaustive_scoring(block_size, threshold):
    rng = np.random.default_rng(block_size)
    impacts = rng.geometric(0.03, (60, 300)) * (
        rng.random((60, 300)) < 1 / np.arange(1, 61)[:, None]
    )
    query_term_mask = rng.random((200, 64)) < 0.25
    terms, entry_ids = np.nonzero(impacts)
    index = BlockMaxIndex(
        terms.astype(np.uint64), entry_ids, impacts[terms, entry_ids], block_size
    )
    query_ids, query_terms = np.nonzero(query_term_mask)
    positions, posting_lists = index.lookup(query_terms.astype(np.uint64))
    scores = query_term_mask[:, :60] @ impacts
    expected = [
        (query_id, entry_id, scores[query_id, entry_id])
        for query_id, entry_id in np.argwhere(scores >= threshold)
    ]
    assert (
        expected
        and sorted(index.search(query_ids[positions], posting_lists, threshold))
        == expected
    )


def test_finds_leaks_at_any_offset_and_in_any_shard(spark):
    rows = [(i, text(f"q{i}", 5 + 9 * i), text(f"a{i}", 1 + i)) for i in range(10)]
    items_df = create_df(spark, ITEMS_SCHEMA, rows)
    texts = [" ".join([text(i, i), *rows[i % 10][1:]]) for i in range(99)]
    docs_df = documents(
        spark, [doc_text + " " + text(-i, i % 3) for i, doc_text in enumerate(texts)]
    )
    expected = [
        (i, i % 10, 1.0, 1.0, len(text(i, i)) + 1, len(texts[i])) for i in range(99)
    ]
    unsharded_df = find_leaks(docs_df, items_df)
    sharded_df = find_leaks(docs_df, items_df, LeakSearchConfig(shard_bytes=1200))
    assert_same_rows(unsharded_df.drop("bm25_share"), expected)
    assert_same_rows(sharded_df, unsharded_df)


def test_verification_distinguishes_question_answer_and_spurious_matches(spark):
    question = generate_words("question", 24)
    answer = generate_words("answer", 8)
    reordered_bigrams = [
        word for i in reversed(range(23)) for word in question[i : i + 2]
    ]
    variants = [
        question,
        apply_random_edits(question + answer, 1, 2),
        answer,
        reordered_bigrams,
        question[:7],
    ]
    docs_df = documents(
        spark,
        [
            f"{text(i, 50)} {', '.join(words).upper()}!"
            for i, words in enumerate(variants)
        ],
    )
    overlapping_answer = question[:9] + generate_words("other", 6)
    items_df = create_df(
        spark,
        ITEMS_SCHEMA,
        [
            (1, " ".join(question), " ".join(answer)),
            (2, text("x", 15), " ".join(overlapping_answer)),
        ],
    )
    leaks = {
        row.doc_id: row
        for row in find_leaks(docs_df, items_df).filter("item_id = 1").collect()
    }
    assert set(leaks) == {0, 1} and (
        leaks[0].question_overlap,
        leaks[0].answer_overlap,
    ) == (1.0, 0.0)
    # The first item has 31 bigrams. Its question contains 23 of them, including the 8 shared with the second item.
    rare_idf = math.log(1 + 1.5 / 1.5)
    common_idf = math.log(1 + 0.5 / 2.5)
    assert leaks[0].bm25_share == pytest.approx(
        (8 * common_idf + 15 * rare_idf) / (8 * common_idf + 23 * rare_idf), abs=1e-5
    )


def test_finds_short_question_without_its_long_answer(spark):
    questions = [generate_words(f"question{i}", 8 + i % 5) for i in range(40)]
    rows = [
        (i, " ".join(words), text(f"answer{i}", 21 + 5 * i))
        for i, words in enumerate(questions)
    ]
    tokenized_docs = [
        generate_words(i, i) + words + generate_words("after", 9)
        for i, words in enumerate(questions)
    ]
    tokenized_docs += [
        generate_words(i, i) + words[:4] + generate_words("between", 60) + words[4:]
        for i, words in enumerate(questions)
    ]
    leaks_df = find_leaks(
        documents(spark, [" ".join(words) for words in tokenized_docs]),
        create_df(spark, ITEMS_SCHEMA, rows),
    )
    assert_same_rows(
        leaks_df.select("doc_id", "item_id", "question_overlap"),
        [(i, i % 40, 1.0) for i in range(80)],
    )


def test_flags_long_exact_ngram_match_regardless_of_item_length(spark):
    answer = generate_words("answer", 200)
    ngrams = [
        answer[start : start + size] for size in (13, 12) for start in range(0, 180, 3)
    ]
    docs_df = documents(
        spark, [f"{text(i, i)} 0 {' '.join(words)} 0" for i, words in enumerate(ngrams)]
    )
    leaks_df = find_leaks(
        docs_df,
        create_df(spark, ITEMS_SCHEMA, [(1, text("question", 100), " ".join(answer))]),
    )
    assert_same_rows(leaks_df.select("doc_id"), [(i,) for i in range(60)])


def test_handles_edge_case_documents_and_items(spark):
    question = text("item", 20)
    items = [
        (1, question, None),
        (1, question, None),
        (None, None, text("answer", 12)),
        (3, "", ""),
        (4, "too", "short"),
    ]
    items = with_conflicting_columns(
        create_df(spark, ITEMS_SCHEMA, items), "item_key", "text"
    )
    rows = [
        (1, None),
        (2, ""),
        (3, "too short"),
        (4, question),
        (4, question),
        (None, text("answer", 12)),
        (None, "clean"),
    ]
    docs_df = with_conflicting_columns(
        documents(spark, [*rows, (5, f"{text(5, 100_000)} {question}")]),
        "item_id",
        "row_key",
        "doc",
    )
    leaks_df = find_leaks(docs_df, items).select(
        "doc_id", "item_id", "question_overlap", "answer_overlap"
    )
    assert_same_rows(
        leaks_df,
        [
            (4, 1, 1.0, None),
            (4, 1, 1.0, None),
            (5, 1, 1.0, None),
            (None, None, None, 1.0),
        ],
    )
    decontaminated_df = decontaminate(docs_df, items)
    assert decontaminated_df.columns == docs_df.columns
    assert_same_rows(decontaminated_df.select("doc_id", "text"), [*rows[:3], rows[-1]])
    assert (
        find_leaks(docs_df, items.limit(0)).collect()
        == decontaminate(docs_df.limit(0), items).collect()
        == []
    )


def test_splits_text_into_question_and_answer(spark):
    texts = ["A fact. Why? Because. So.", "One. Two.", "Only one.", None]
    split_df = split_questions_and_answers(
        create_df(spark, "item_id long, text string", enumerate(texts))
    ).drop("item_id")
    assert_same_rows(
        split_df,
        [
            ("A fact. Why?", " Because. So."),
            ("One.", " Two."),
            ("Only one.", ""),
            ("", ""),
        ],
    )


def test_benchmark_leaks_match_brute_force_search(spark, data_dir):
    def normalize_and_pad(value: str) -> str:
        return f" {' '.join(plain_words(value))} "

    item_texts = {
        row.item_id: normalize_and_pad(row.text)
        for row in queries.read_table(spark, data_dir, "benchmark").collect()
    }
    doc_texts = {
        doc_id: normalize_and_pad(doc_text)
        for doc_id, doc_text in read_document_texts(spark, data_dir).items()
    }
    expected = Counter(
        (doc_id, item_id)
        for doc_id in doc_texts
        for item_id in item_texts
        if item_texts[item_id] in doc_texts[doc_id]
    )
    assert (
        expected
        and Counter(
            row[:2] for row in queries.benchmark_leaks(spark, data_dir).collect()
        )
        == expected
    )
