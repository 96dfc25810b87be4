import numpy as np
import pytest

from quotekeep.llm import queries
from quotekeep.llm.quality import (
    _make_nnpu_gradient_fn,
    fit_quality_model,
    filter_by_quality_score,
    score_quality,
)
from tests.comparing import assert_same_rows
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    generate_text,
    read_table_rows,
    words,
)

# Generate deliberately low-quality text: all uppercase, repetitive, or markup-like.
LOW_QUALITY_GENERATORS = (
    lambda seed: generate_text(seed, 100).upper(),
    lambda seed: " ".join(words(seed, 3) * 40),
    lambda seed: " ".join(f"<{word}={len(word) * 731}>" for word in words(seed, 80)),
)
HIGH_QUALITY_DOCS = [
    (doc_id, generate_text(doc_id, 40 + doc_id % 200)) for doc_id in range(700)
]
LOW_QUALITY_DOCS = [
    (doc_id, LOW_QUALITY_GENERATORS[doc_id % 3](doc_id)) for doc_id in range(700, 1000)
]


@pytest.fixture(scope="module")
def trusted(spark):
    return documents(
        spark,
        [(doc_id,) for doc_id in [*range(0, 700, 3), 0, None, 5000]],
        "doc_id long",
    )


@pytest.fixture(scope="module")
def model(spark, trusted):
    return fit_quality_model(
        documents(spark, HIGH_QUALITY_DOCS + LOW_QUALITY_DOCS), trusted
    )


def test_estimates_positive_class_prior(model):
    assert model.prior == pytest.approx(0.7, abs=0.04)


def test_classifies_unseen_documents_without_negative_labels(spark, model):
    high_quality = [
        (doc_id, generate_text(doc_id, 120)) for doc_id in range(2000, 2100)
    ]
    low_quality = [
        (doc_id, LOW_QUALITY_GENERATORS[doc_id % 3](doc_id))
        for doc_id in range(3000, 3100)
    ]
    assert_same_rows(
        filter_by_quality_score(
            documents(spark, high_quality + low_quality), model, 0.7
        ).collect(),
        high_quality,
    )


def test_model_fit_on_sample_is_independent_of_partitioning(spark, trusted):
    docs = documents(spark, HIGH_QUALITY_DOCS + LOW_QUALITY_DOCS)
    model_a, model_b = (
        fit_quality_model(docs.repartition(n), trusted, sample_rows=150) for n in (1, 5)
    )
    assert model_a.prior == model_b.prior == pytest.approx(0.7, abs=0.05)
    assert np.allclose(model_a.weights, model_b.weights)


def test_nnpu_gradient_reverses_when_risk_is_negative():
    positive_grad, unlabelled_grad = _make_nnpu_gradient_fn(0.8)(
        np.array([0.9]), np.array([0.1])
    )
    assert positive_grad > 0 > unlabelled_grad
    positive_grad, unlabelled_grad = _make_nnpu_gradient_fn(0.8)(
        np.array([0.9]), np.array([0.8])
    )
    assert positive_grad < 0 < unlabelled_grad


def test_edge_case_scores_depend_only_on_full_text(spark, model):
    text_with_bad_suffix = (
        generate_text(1, 2000) + " " + generate_text(2, 400_000).upper()
    )
    scored = score_quality(
        documents(spark, [*EDGE_CASE_ROWS, (1, text_with_bad_suffix)]), model
    ).collect()
    scores = {row.text: row.score for row in scored}
    assert len(scored) == len(EDGE_CASE_ROWS) + 1 and all(
        0 <= row.score == scores[row.text] <= 1 for row in scored
    )
    assert scores[None] == scores[""] == 0 and scores[text_with_bad_suffix] < 0.3


def test_handles_conflicting_column_names(spark, model):
    docs = documents(
        spark,
        [(*HIGH_QUALITY_DOCS[100], "old", 1, 2)],
        "doc_id long, text string, score string, row int, `a.b` int",
    )
    assert score_quality(docs, model).first().score > 0.7
    assert filter_by_quality_score(docs, model, 0.7).collect() == docs.collect()


@pytest.mark.parametrize("rows", [[], LOW_QUALITY_DOCS[:5]])
def test_rejects_nothing_without_trusted_documents(spark, trusted, rows):
    docs = documents(spark, rows)
    assert [
        row.score
        for row in score_quality(docs, fit_quality_model(docs, trusted)).collect()
    ] == [1.0] * len(rows)


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "sf0.1"])
def test_quality_scores_query_is_accurate_on_held_out_labels(spark, data_root, scale):
    labels = dict(
        read_table_rows(f"{data_root}/{scale}", "labels", "doc_id", "quality")
    )
    scored = (
        queries.quality_scores(spark, f"{data_root}/{scale}")
        .filter("held_out")
        .collect()
    )
    trusted = queries.read_trusted_ids(spark, f"{data_root}/{scale}").collect()
    assert not {row.doc_id for row in scored} & {row.doc_id for row in trusted}
    for label, min_recall in ((1, 0.97), (0, 0.9)):
        assert (
            np.mean(
                [
                    row.predicted == label
                    for row in scored
                    if labels.get(row.doc_id) == label
                ]
            )
            >= min_recall
        )
