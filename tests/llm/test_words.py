import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from sensorlake.llm.batches import SLICE_BYTES, slice_by_bytes, iter_sorted_groups
from sensorlake.llm.words import WordSplitter, ngram_hashes, ngram_hashes_at
from tests.llm.support import plain_words, text

SPLITTER = WordSplitter()


@settings(deadline=None, database=None)
@given(st.lists(st.text("abAB éÉ1.,\n字😀\u0301", max_size=30), max_size=6))
def test_hashes_match_if_and_only_if_words_match(texts):
    words = SPLITTER(texts)
    expected = [plain_words(value) for value in texts]
    assert words.counts.tolist() == [len(doc_words) for doc_words in expected]
    pairs = set(
        zip(
            (word for doc_words in expected for word in doc_words),
            words.hashes.tolist(),
        )
    )
    assert len(pairs) == len(dict(pairs)) == len(set(words.hashes.tolist()))
    for doc_index, doc_words in enumerate(expected):
        assert [
            texts[doc_index][slice(*words.characters(doc_index, i, i + 1))].lower()
            for i in range(len(doc_words))
        ] == doc_words


def test_word_hash_is_independent_of_position_in_long_text():
    hashes = SPLITTER(
        ["Needle " + text(1, 100_000) + " " + "x" * 300_000 + " needle"]
    ).hashes
    assert hashes[0] == hashes[-1] and len(hashes) == 100_003


def test_ngram_hashes_are_order_sensitive_and_require_n_words():
    hashes = ngram_hashes(SPLITTER(["a b a b"]).hashes, 2)
    assert hashes[0] == hashes[2] != hashes[1]
    assert len(ngram_hashes(hashes, 5)) == 0


def test_ngram_hashes_at_offsets_match_full_computation():
    hashes = SPLITTER([text(1, 60_000)]).hashes
    starts = np.arange(0, 59_000, 2)
    assert (
        ngram_hashes_at(hashes, starts, 50) == ngram_hashes(hashes, 50)[starts]
    ).all()
    assert len(ngram_hashes_at(hashes, starts[:0], 50)) == 0


def test_slices_cover_all_rows_without_splitting_texts():
    texts = pa.array(["", "x" * (3 * SLICE_BYTES), "a", "b"])
    assert [(rows.start, rows.stop) for rows in slice_by_bytes(texts)] == [
        (0, 2),
        (2, 4),
    ]
    assert list(slice_by_bytes(texts[:0])) == []


def test_groups_can_span_batches():
    batches = [
        pa.record_batch({"key": np.array(keys, dtype=int)})
        for keys in ([1, 2], [], [2], [2, 3])
    ]
    assert [
        group["key"].tolist() for group in iter_sorted_groups(batches, ["key"])
    ] == [[1], [2, 2, 2], [3]]
