import os
from pathlib import Path

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from sensorlake.llm import queries, token_counts
from sensorlake.llm.token_counts import with_token_counts
from tests.llm.support import (
    documents,
    read_document_texts,
    get_executed_plan,
    text,
    with_conflicting_columns,
)

EDGE_CASE_CHARS = [*"aZ9'.!_ \t\n\r\x0b\x1c\x85\xa0\u2028\u3000é字😀²\u0301\0"]
EDGE_CASE_CHARS += ["  ", "'s", "'ll", " the", "<|endoftext|>", "<|"]


@pytest.fixture(scope="module")
def tokenizer_file() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@pytest.fixture(scope="module")
def plain_count(tokenizer_file):
    tokenizer = Tokenizer.from_file(tokenizer_file)
    return lambda value: len(tokenizer.encode(value or "", add_special_tokens=False))


@pytest.fixture(scope="module")
def counter(tokenizer_file):
    empty_table = token_counts._LengthTable(
        np.empty(0, dtype=np.uint64), np.empty(0, dtype=np.int16)
    )
    return token_counts._TokenCounter(
        Path(tokenizer_file).read_text(encoding="utf-8"), empty_table, cache_size=50
    )


@settings(deadline=None, database=None, max_examples=600)
@given(
    st.lists(
        st.lists(
            st.sampled_from(EDGE_CASE_CHARS) | st.text(max_size=2), max_size=12
        ).map("".join),
        max_size=5,
    )
)
def test_token_counter_matches_reference_tokenizer(counter, plain_count, texts):
    assert counter.count(texts).tolist() == [plain_count(value) for value in texts]


@pytest.mark.parametrize("table_size", [0, 40, 1 << 17])
def test_edge_case_counts_are_independent_of_lookup_table_size(
    spark, tokenizer_file, plain_count, table_size
):
    rows = [
        (1, None),
        (2, ""),
        (None, "it's  <|endoftext|> x\n\n"),
        (4, text(4, 50)),
        (4, text(4, 50)),
    ]
    docs = with_conflicting_columns(
        documents(spark, [*rows, (5, "é" * 5000), (6, text(6, 50_000))]),
        "n_tokens",
        "key",
    )
    result = with_token_counts(docs, tokenizer_file, table_size, cache_size=100)
    assert [row.n_tokens for row in result.collect()] == [
        plain_count(row.text) for row in docs.collect()
    ]
    assert result.columns == docs.columns and "Exchange" not in get_executed_plan(
        result
    )


def test_counts_match_reference_on_sample_documents(spark, data_dir, plain_count):
    counts = {
        doc_id: (len(value.encode()), plain_count(value))
        for doc_id, value in read_document_texts(spark, data_dir).items()
    }
    expected = [
        (doc_id, n_bytes, n_tokens, n_tokens > 512)
        for doc_id, (n_bytes, n_tokens) in sorted(counts.items())
    ]
    assert sorted(queries.document_token_counts(spark, data_dir).collect()) == expected


def test_lookup_table_has_high_hit_rate_and_no_false_positives():
    keys = np.random.default_rng(0).integers(1, 2**63, 20_000).astype(np.uint64)
    lengths = (keys[:8192] % 9 + 1).astype(np.int16)
    actual = token_counts._LengthTable(keys[:8192], lengths).get(keys)
    assert (actual[:8192] == lengths).mean() > 0.88 and (
        (actual[:8192] == lengths) | (actual[:8192] == 0)
    ).all()
    assert not actual[8192:].any()


def test_lookup_table_contains_globally_frequent_pretokens(
    spark, tokenizer_file, plain_count
):
    tokenizer_json = Path(tokenizer_file).read_text(encoding="utf-8")
    frequent_pretokens = [f" {text(i, 1)}x" for i in range(8)]
    texts = [
        frequent_pretokens[i // 2500] * 500 if i % 2500 == 0 else text(i, 1)
        for i in range(20_000)
    ]
    table = token_counts._build_length_table(
        documents(spark, texts), tokenizer_json, 256
    )
    keys = token_counts._PreTokenizer(tokenizer_json).cut(frequent_pretokens)[-1]
    assert table.get(keys).tolist() == [
        plain_count(pretoken) for pretoken in frequent_pretokens
    ]


def test_token_counting_handles_empty_input(spark, tokenizer_file):
    assert with_token_counts(documents(spark, []), tokenizer_file).collect() == []


def test_rejects_tokenizer_that_modifies_text(spark, tokenizer_file):
    with pytest.raises(ValueError, match="byte-level"):
        with_token_counts(
            documents(spark, []),
            str(Path(tokenizer_file).with_name("word_bpe_49k.json")),
        )
