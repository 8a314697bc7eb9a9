import random

import numpy as np
import pytest

from sensorlake.llm import quality, queries
from sensorlake.llm.quality import BUCKETS, Featurizer, fit_quality, with_quality
from sensorlake.llm.toxicity import fit_toxicity, toxicity_score
from sensorlake.llm.training import sample_labelled_documents
from tests.llm.support import (
    documents,
    get_executed_plan,
    generate_words,
    text,
    with_conflicting_columns,
)
from tests.support import create_df

VOCABULARY = generate_words("vocabulary", 400)
# Synthetic marker words for toxic and high-quality text, respectively.
RUDE = ["grox", "snerd", "blatherwick"]
LEARNED = ["whence", "thereby", "insofar"]


def make_sentence(
    seed, num_words: int, marker_words=(), marker_fraction: float = 0.0
) -> str:
    rng = random.Random(seed)
    words = rng.choices(VOCABULARY, k=num_words)
    for i in rng.sample(range(num_words), round(marker_fraction * num_words)):
        words[i] = rng.choice(marker_words)
    return " ".join(words)


def held_out(spark, data_dir, predictions_df):
    return predictions_df.join(
        queries.read_table(spark, data_dir, "labels").where(queries.is_held_out()),
        "doc_id",
    ).toPandas()


@pytest.fixture(scope="module")
def larger_dir(data_dir) -> str:
    return data_dir.replace("sf0.01", "sf0.1")


def test_sampling_respects_row_and_size_limits_and_ignores_null_labels(spark):
    docs_df = documents(
        spark, [*(f"{i:03d}" * 10 for i in range(100)), "x" * 5000, (None, "unnamed")]
    )
    labels_df = create_df(
        spark,
        "doc_id long, y int",
        [(i, i % 2 or None) for i in range(300)] + [(None, 1), (100, 1)],
    )
    assert len(sample_labelled_documents(docs_df, labels_df, "y", 10, 1 << 20)) == 10
    size_limited_sample = sample_labelled_documents(docs_df, labels_df, "y", 1000, 615)
    assert len(
        size_limited_sample
    ) == 20 and size_limited_sample == sample_labelled_documents(
        docs_df.repartition(3), labels_df, "y", 1000, 615
    )


def test_detects_toxic_documents_in_held_out_set(spark, larger_dir):
    eval_pdf = held_out(spark, larger_dir, queries.toxicity_scores(spark, larger_dir))
    assert (
        eval_pdf.held_out.all()
        and eval_pdf.score.between(0, 1).all()
        and (eval_pdf.predicted == (eval_pdf.score >= 0.7)).all()
    )
    assert (
        eval_pdf.predicted[eval_pdf.toxic == 1].mean() > 0.85
        and eval_pdf.predicted[eval_pdf.toxic == 0].mean() < 0.01
    )


def test_toxicity_handles_edge_cases_and_toxic_suffix_in_long_text(spark):
    training_texts = [
        make_sentence(i, 60 + 3 * i, RUDE, 0.03 * (i % 4 == 0)) for i in range(200)
    ]
    labels_df = create_df(
        spark,
        "doc_id long, toxic int",
        [(i, int(i % 4 == 0)) for i in range(202)] + [(1, None)],
    )
    model = fit_toxicity(
        with_conflicting_columns(
            documents(spark, [*training_texts, None, ""]), "toxic", "label", "key"
        ),
        labels_df,
    )
    long_text = make_sentence("long", 100_000)
    toxic_text = make_sentence("rude", 300, RUDE, 0.05)
    docs_df = documents(
        spark,
        [
            None,
            "",
            long_text,
            f"{long_text} {toxic_text}",
            toxic_text.upper(),
            toxic_text,
        ],
    )
    scored_df = docs_df.select(toxicity_score(spark, model))
    scores = [row[0] for row in scored_df.collect()]
    assert (
        scores[0] == scores[1]
        and max(scores[:3]) < 0.3
        and min(scores[3:]) > 0.7
        and scores[4] == scores[5]
    )
    assert "Exchange" not in get_executed_plan(scored_df)


def test_empty_or_single_class_training_data_rejects_no_documents(spark):
    docs_df = documents(spark, ["some text"])
    labels_df = create_df(spark, "doc_id long, toxic int, grade int", [(0, 0, 3)])
    for model in (
        fit_toxicity(docs_df, labels_df),
        fit_toxicity(docs_df.limit(0), labels_df),
    ):
        assert docs_df.select(toxicity_score(spark, model)).first()[0] <= 0.5
    assert with_quality(docs_df, fit_quality(docs_df, labels_df), 3).first()[-3:] == (
        3.0,
        1.0,
        True,
    )
    assert (
        with_quality(
            docs_df.limit(0), fit_quality(docs_df, labels_df.limit(0)), 1
        ).collect()
        == []
    )


def test_ordinal_loss_gradient_matches_finite_differences():
    features = Featurizer()([text(i, 5 * i) for i in range(12)])
    levels = np.arange(12) % 4
    params = np.random.default_rng(0).normal(0, 0.3, BUCKETS + 3)
    gradient = quality._loss(params, features, levels, 0.01)[1]
    for i in [*features.buckets[::40], BUCKETS, BUCKETS + 1, BUCKETS + 2]:
        step = 1e-5 * (np.arange(len(params)) == i)
        loss_plus, loss_minus = (
            quality._loss(params + sign * step, features, levels, 0.01)[0]
            for sign in (1, -1)
        )
        assert gradient[i] == pytest.approx((loss_plus - loss_minus) / 2e-5, abs=1e-5)


def test_quality_model_learns_five_ordinal_grades_and_scores_edge_cases(spark):
    docs_df = documents(
        spark, [make_sentence(i, 120, LEARNED, 0.02 * (i % 5) ** 2) for i in range(600)]
    )
    ratings_df = create_df(
        spark,
        "doc_id long, grade int",
        [(i, i % 5 + 1) for i in range(400)] + [(500, None)],
    )
    model = fit_quality(docs_df, ratings_df)
    assert (
        model.grades.tolist() == [1, 2, 3, 4, 5]
        and (np.diff(model.thresholds) > 0).all()
    )
    eval_pdf = with_quality(
        docs_df.where("doc_id >= 400"), model, min_grade=4
    ).toPandas()
    assert (eval_pdf.expected_grade - (eval_pdf.doc_id % 5 + 1)).abs().mean() < 0.4
    assert (eval_pdf.keep == (eval_pdf.doc_id % 5 >= 3)).mean() > 0.9
    edge_cases_df = with_conflicting_columns(
        documents(
            spark, [(None, None), (1, ""), (2, "?"), (3, make_sentence(3, 100_000))]
        ),
        "keep",
        "tail",
    )
    scored_rows = with_quality(edge_cases_df, model, min_grade=1).collect()
    assert scored_rows[0].expected_grade == scored_rows[1].expected_grade
    assert all(
        1 <= row.expected_grade <= 5 and row.keep is True and row["tail"] == "clash"
        for row in scored_rows
    )


def test_keeps_high_quality_and_drops_low_quality_documents_in_held_out_set(
    spark, larger_dir
):
    eval_pdf = held_out(spark, larger_dir, queries.quality_grades(spark, larger_dir))
    assert eval_pdf.keep[(eval_pdf.quality == 1) & (eval_pdf.toxic == 0)].mean() > 0.98
    assert eval_pdf.keep[eval_pdf.quality == 0].mean() < 0.05
