"""Test that the compression-based quality classifier is accurate and calibrated on held-out labels."""

import numpy as np
import pytest

from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    collect_rows,
    documents,
    random_text,
    stored_rows,
)
from tests.support import create_df
from tickloom.llm import quality, reports
from tickloom.llm.inputs import read_table
from tickloom.llm.quality import (
    QualityModel,
    fit_quality_model,
    filter_by_quality,
    score_quality,
)

LABEL_SCHEMA = "doc_id bigint, quality int"


def make_junk_text(n_words: int, seed: int) -> str:
    """Generate synthetic low-quality text."""
    return random_text(n_words, seed, 300).upper().replace(" ", "!!! ")


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (n, random_text(150, n, 300) if n % 3 else make_junk_text(150, n))
        for n in range(120)
    ]
    return fit_quality_model(
        documents(spark, rows),
        create_df(spark, [(n, min(n % 3, 1)) for n in range(120)], LABEL_SCHEMA),
    )


def score_holdout(spark, data_dir):
    labels = dict(stored_rows(data_dir, "labels", "doc_id", "quality"))
    scored = collect_rows(reports.compression_quality(spark, data_dir))
    assert len(scored) == len(stored_rows(data_dir, "documents", "doc_id"))
    return np.array(
        [
            (labels[doc_id], *outputs)
            for doc_id, held_out, *outputs in scored
            if held_out and doc_id in labels
        ]
    ).T


def test_holdout_accuracy_and_calibration_with_large_training_set(spark, data_root):
    y_true, scores, y_pred = score_holdout(spark, f"{data_root}/sf0.1")
    assert (y_pred == (scores >= 0.7)).all()
    assert y_pred[y_true == 1].mean() >= 0.99 and y_pred[y_true == 0].mean() <= 0.05
    assert np.mean((scores - y_true) ** 2) < 0.01


def test_holdout_recall_and_accuracy_with_small_training_set(spark, sample_dir):
    y_true, _, y_pred = score_holdout(spark, sample_dir)
    assert y_pred[y_true == 1].mean() >= 0.97 and (y_pred == y_true).mean() >= 0.95


def test_training_labels_exclude_holdout_bucket(spark, sample_dir):
    buckets_df = (
        reports.read_training_labels(spark, sample_dir)
        .selectExpr("crc32(string(doc_id)) % 4")
        .distinct()
    )
    assert sorted(collect_rows(buckets_df)) == [(0,), (1,), (3,)]


def test_training_sample_is_bounded_and_independent_of_partitioning(
    spark, tiny_dir, monkeypatch
):
    samples = []
    monkeypatch.setattr(quality, "_fit", lambda texts, *_: samples.append(texts))
    docs, labels = (
        read_table(spark, tiny_dir, name) for name in ("documents", "labels")
    )
    for input_df in (docs, docs.union(docs).repartition(5)):
        fit_quality_model(input_df, labels, sample_rows=6, sample_text_bytes=3000)
    assert (
        samples[0] == samples[1]
        and 0 < len(samples[0]) <= 12
        and max(map(len, samples[0])) <= 3000
    )


def test_long_texts_are_scored_without_truncation(spark, model):
    rows = [
        (1, random_text(30_000, 500, 300)),
        (2, f"{random_text(3000, 500, 300)} {make_junk_text(27_000, 501)}"),
    ]
    assert collect_rows(filter_by_quality(documents(spark, rows), model), "doc_id") == [
        (1,)
    ]


def test_edge_case_scores_depend_only_on_text(odd_docs, model):
    scored = collect_rows(
        score_quality(odd_docs, model), "text", "score", passes_through=True
    )
    assert len(scored) == len(EDGE_CASE_ROWS) and all(
        0 <= score <= 1 for _, score in scored
    )
    assert len({(text or "", score) for text, score in scored}) == len(
        {text or "" for _, text in EDGE_CASE_ROWS}
    )


@pytest.mark.parametrize(
    ("labels", "share"),
    [
        ([], 1 / 2),
        (
            [
                (7, 1),
                (7, 1),
                (8, 1),
                (9, 0),
                (9, 1),
                (None, 0),
                (4, None),
                (5, 7),
                (404, 0),
            ],
            3 / 4,
        ),
    ],
    ids=["none", "no usable bad one"],
)
def test_score_falls_back_to_class_prior_when_a_class_is_missing(
    spark, odd_docs, labels, share
):
    model = fit_quality_model(odd_docs, create_df(spark, labels, LABEL_SCHEMA))
    assert not model.tells_apart
    scored = collect_rows(score_quality(odd_docs, model), "text", "score")
    assert [score for _, score in scored] == pytest.approx(
        [share if text else 0 for text, _ in scored]
    )


def test_fits_with_one_example_per_class(spark, odd_docs):
    model = fit_quality_model(
        odd_docs, create_df(spark, [(4, 1), (-5, 0)], LABEL_SCHEMA)
    )
    assert (
        model.tells_apart
        and np.isfinite(model.probabilities([b"", b"One", b"again again"])).all()
    )


def test_model_save_load_round_trip(spark, model, tmp_path):
    model.save(spark, f"{tmp_path}/model")
    assert QualityModel.load(spark, f"{tmp_path}/model") == model
