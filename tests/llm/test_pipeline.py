import pytest

import corpus_pipeline
from sensorlake.llm.queries import PSEUDONYM_KEY_SETTING
from sensorlake.runtime import materialize, settings
from tests.llm.support import (
    documents,
    apply_random_edits,
    text,
    with_conflicting_columns,
)
from tests.llm.test_classifiers import RUDE, make_sentence
from tests.support import create_df

# The key, IP address and benchmark item are synthetic test data.
KEY = "made-up key"
ADDRESS = "198.51.100.7"
ITEM = text("item", 30)


@pytest.fixture(autouse=True)
def keyed(spark):
    with settings(spark, {PSEUDONYM_KEY_SETTING: KEY}):
        yield


@pytest.fixture
def folder(spark, tmp_path) -> str:
    labels = [(i, 1, int(i % 4 == 0)) for i in range(120)]
    create_df(spark, "doc_id long, quality int, toxic int", labels).write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    create_df(spark, "item_id long, text string", [(0, ITEM)]).write.parquet(
        f"{tmp_path}/benchmark.parquet"
    )
    return str(tmp_path)


def test_each_stage_removes_only_the_expected_data(spark, folder):
    rows = [
        (i, make_sentence(i, 200, RUDE, 0.03 * (i % 4 == 0)), "ab"[i % 2])
        for i in range(140)
    ]
    rows += [
        rows[1],
        (200, rows[2][1], None),
        (201, " ".join(apply_random_edits(rows[3][1].split(), 1, 2)), "a"),
    ]
    rows += [
        (202, f"{make_sentence(202, 90)} {ITEM}", "a"),
        (203, f"{make_sentence(203, 90)} {ADDRESS}", "c"),
    ]
    rows += [
        (204, None, "a"),
        (205, "", None),
        (None, make_sentence("long", 50_000), None),
    ]
    docs = with_conflicting_columns(
        documents(spark, rows), "score", "class_id", "pseudonyms", "size", "doc"
    )
    docs.write.parquet(f"{folder}/documents.parquet")
    columns, dropped_ids = docs.columns, {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        input_ids, docs = {row.doc_id for row in docs.collect()}, materialize(
            stage(spark, docs, folder)
        )
        dropped_ids[name] = input_ids - {row.doc_id for row in docs.collect()}
        assert docs.columns == columns
    assert list(dropped_ids.values()) == [
        set(range(0, 140, 4)),
        {200, 201, 205},
        {202},
        set(),
    ]
    cleaned = docs.collect()
    assert len(cleaned) == len({row.doc_id for row in cleaned})
    assert all(
        row.pseudonyms == "clash" and row.n_chars == len(row.text or "")
        for row in cleaned
    )
    mixed = corpus_pipeline.mix_sources(spark, docs, folder).collect()
    assert 203 in {row.doc_id for row in mixed} and not any(
        ADDRESS in row.text for row in mixed
    )
    cleaned_word_count, mixed_word_count = (
        sum(len((row.text or "").split()) for row in corpus)
        for corpus in (cleaned, mixed)
    )
    assert mixed_word_count == pytest.approx(1.5 * cleaned_word_count, abs=2)


def test_empty_corpus_passes_through_all_stages(spark, folder):
    documents(spark, []).write.parquet(f"{folder}/documents.parquet")
    assert corpus_pipeline.run(spark, folder).collect() == []
