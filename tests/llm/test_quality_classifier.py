"""Tests for the ordinal quality model: parameter recovery and held-out accuracy."""

from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F

from macropanel.llm import corpus, cumulative_link, jobs
from macropanel.llm.labelled import sample_labelled_docs
from macropanel.llm.quality_classifier import (
    QualityModel,
    fit_quality_model,
    grade_documents,
)
from macropanel.runtime import small_frame
from tests.llm.texts import EDGE_CASE_ROWS, documents, words
from tests.support.tables import assert_same_rows

GRADES = (1, 2, 4, 5)


def _make_rated_text(doc_id):
    """Generate a text in which a synthetic toxic word appears more often for lower grades."""
    grade = GRADES[doc_id % 4]
    tokens = words(60, doc_id) + ["grumpkin"] * (5 - grade) ** 2
    return " ".join(Random(doc_id).sample(tokens, len(tokens)))


@pytest.fixture(scope="module")
def rated(spark):
    ratings_df = small_frame(
        spark,
        [(doc_id, GRADES[doc_id % 4]) for doc_id in range(400)],
        "doc_id long, grade int",
    )
    return (
        documents(spark, [(doc_id, _make_rated_text(doc_id)) for doc_id in range(480)]),
        ratings_df,
    )


@pytest.fixture(scope="module")
def model(rated):
    return fit_quality_model(*rated, max_features=50)


def test_fit_recovers_known_weights_and_thresholds():
    rng = np.random.default_rng(0)
    weights = np.array([3.0, -2.0, 0.0])
    thresholds = np.array([-1.0, 0.5, 2.0])
    features = rng.random((20_000, 3))
    levels = np.searchsorted(
        thresholds, features @ weights + rng.logistic(size=len(features))
    )
    fitted_weights, fitted_thresholds = cumulative_link.fit(
        features, levels, l1=0.01, l2=0.01
    )
    assert fitted_weights == pytest.approx(weights, abs=0.12)
    assert fitted_thresholds == pytest.approx(thresholds, abs=0.12)


def test_predicts_held_out_grades_with_monotonic_tail_probabilities(rated, model):
    unrated_df = rated[0].filter("doc_id >= 400")
    rows_by_cutoff = {
        cutoff: grade_documents(unrated_df, model, cutoff).orderBy("doc_id").collect()
        for cutoff in range(1, 7)
    }
    assert model.thresholds == sorted(model.thresholds)
    assert (
        np.mean(
            [
                abs(row.expected_grade - GRADES[row.doc_id % 4])
                for row in rows_by_cutoff[4]
            ]
        )
        < 0.1
    )
    assert all(row.kept == (GRADES[row.doc_id % 4] >= 4) for row in rows_by_cutoff[4])
    tail_probabilities = np.array(
        [[row.tail_probability for row in rows] for rows in rows_by_cutoff.values()]
    )
    assert (np.diff(tail_probabilities, axis=0) <= 1e-12).all()
    assert tail_probabilities.sum(axis=0) == pytest.approx(
        [row.expected_grade for row in rows_by_cutoff[1]]
    )


def test_model_round_trips_through_json_and_is_independent_of_partitioning(
    rated, model
):
    docs_df, ratings_df = rated
    assert QualityModel.from_json(model.to_json()) == fit_quality_model(
        docs_df.repartition(3), ratings_df, max_features=50
    )


def test_sample_is_bounded_with_one_row_per_labelled_document(spark):
    docs_df = documents(
        spark, [(1, "b"), (1, "a"), (2, None), (3, "c"), (None, "d"), (5, "e")]
    )
    labels_df = small_frame(
        spark,
        [(1, 2), (1, 1), (2, 0), (3, None), (None, 1), (4, 1), (5, 1)],
        "doc_id long, mark int",
    )
    assert_same_rows(
        sample_labelled_docs(docs_df, labels_df, "mark", 10),
        [(1, 1, "a"), (2, 0, ""), (5, 1, "e")],
    )
    assert sample_labelled_docs(docs_df, labels_df, "mark", 2).count() == 2


def test_grades_all_edge_case_rows(odd_docs, no_docs, model):
    rows = grade_documents(odd_docs, model, 4).collect()
    assert [(row.doc_id, row.text, row["a.b"]) for row in rows] == [
        (*row, "mine") for row in EDGE_CASE_ROWS
    ]
    assert all(
        1 <= round(row.expected_grade, 9) <= 5 and row.kept in (True, False)
        for row in rows
    )
    assert rows[0].expected_grade == rows[1].expected_grade
    assert grade_documents(no_docs, model, 4).collect() == []


@pytest.mark.parametrize(
    ("ratings", "expected"),
    [
        ([], (None, 1.0, True)),
        ([(3, 0)], (0.0, 0.0, False)),
        ([(3, 0), (5, 2)], (1.0, 0.5, True)),
    ],
    ids=["no ratings", "one grade", "no features"],
)
def test_insufficient_ratings_produce_fallback_predictions(
    spark, odd_docs, ratings, expected
):
    model = fit_quality_model(
        odd_docs, small_frame(spark, ratings, "doc_id long, grade int")
    )
    assert_same_rows(
        grade_documents(documents(spark, [(1, "text")]), model, 2).drop(
            "doc_id", "text"
        ),
        [expected],
    )


def test_filters_junk_and_toxic_but_keeps_clean_held_out_documents(spark, sample_root):
    docs_df = corpus.read_documents(spark, sample_root / "sf0.1")
    ratings_df = corpus.ratings(
        spark.read.parquet(f"{sample_root}/sf0.1/labels.parquet")
    )
    model = fit_quality_model(docs_df, ratings_df.filter("doc_id % 4 != 0"))
    graded_df = grade_documents(
        docs_df.join(ratings_df.filter("doc_id % 4 = 0"), "doc_id"), model, corpus.CLEAN
    )
    keep_rates = dict(
        graded_df.groupBy("grade").agg(F.avg(F.col("kept").cast("int"))).collect()
    )
    assert (
        keep_rates[corpus.CLEAN] > 0.99
        and keep_rates[corpus.JUNK] < 0.03
        and keep_rates[corpus.TOXIC] < 0.2
    )


def test_job_grades_every_sample_document(spark, sample_dir, sample_texts):
    kept_by_doc = dict(
        jobs.quality_grades(spark, sample_dir).select("doc_id", "kept").collect()
    )
    assert (
        kept_by_doc.keys() == sample_texts.keys()
        and 0.7 < np.mean(list(kept_by_doc.values())) < 0.85
    )
