"""Tests for decision lists: recovery of known rules and held-out accuracy."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from macropanel.llm import corpus
from macropanel.llm.decision_list import (
    Condition,
    DecisionList,
    Rule,
    learn_decision_list,
)
from macropanel.llm.quality_rules import apply_quality_rules, learn_quality_rules
from macropanel.llm.text_statistics import with_statistics
from macropanel.runtime import small_frame
from tests.llm.texts import EDGE_CASE_ROWS, documents, words


def _make_labelled_examples(seed, num_rows=3_000):
    features = pd.DataFrame(
        np.random.default_rng(seed).random((num_rows, 4)),
        columns=["a", "b", "c", "noise"],
    )
    return (
        features,
        ((features.a > 0.8) | ((features.b <= 0.3) & (features.c > 0.6))).to_numpy(),
    )


def test_recovers_rules_from_noisy_labels_and_applies_them_in_spark(spark):
    features, is_bad = _make_labelled_examples(0)
    rules = learn_decision_list(
        features, is_bad ^ (np.random.default_rng(1).random(len(is_bad)) < 0.02)
    )
    assert (
        2 <= len(rules.rules) <= 4
        and max(len(rule.conditions) for rule in rules.rules) <= 3
    )

    test_features, test_labels = _make_labelled_examples(2)
    predictions_df = spark.createDataFrame(test_features).select(
        rules.to_column({name: name for name in test_features}).isNotNull()
    )
    assert (
        np.mean(np.array([row[0] for row in predictions_df.collect()]) == test_labels)
        > 0.99
    )


@pytest.mark.parametrize("share", [0, 0.3, 1])
def test_uninformative_labels_produce_no_rules(share):
    features, _ = _make_labelled_examples(3)
    assert (
        learn_decision_list(
            features, np.random.default_rng(4).random(len(features)) < share
        ).rules
        == ()
    )


def test_tied_values_cannot_be_split():
    assert (
        learn_decision_list(pd.DataFrame({"a": [1.0] * 30}), np.arange(30) < 15).rules
        == ()
    )


def test_computes_text_statistics(spark):
    repeated_line = "a b c d e f g h"
    row = with_statistics(
        documents(spark, [(1, f"{repeated_line}\n \n \n{repeated_line}\nÉté #1 <OK>")])
    ).first()
    assert row.asDict() == {
        "doc_id": 1,
        "text": row.text,
        "n_words": 18,
        "word_chars": 26,
        "n_symbols": 3,
        "n_capitals": 2,
        "n_digits": 1,
        "n_punctuation": 3,
        "n_lines": 3,
        "n_dup_lines": 1,
        "n_distinct_words": 10,
        "n_repeat_words": 16,
    }


def test_base_rules_use_strict_thresholds_and_first_matching_learned_rule_is_reported(
    spark,
):
    mostly_uppercase = Condition("capital_share", True, 0.5)
    long_words = Condition("mean_word_length", True, 3.0)
    rules = DecisionList((Rule((mostly_uppercase,), 9, 0), Rule((long_words,), 5, 0)))
    numbers = [str(number) for number in range(100)]
    texts = [
        numbers[:19],
        numbers[:20],
        numbers[:9] + numbers[:51],
        numbers[:9] + numbers[:50],
        words(30, 0),
    ]
    docs_df = documents(
        spark, enumerate([*map(" ".join, texts), " ".join(words(30, 0)).upper()])
    )
    assert apply_quality_rules(docs_df, rules).select(
        "base_failed", "failed_rule", "kept"
    ).collect() == [
        (True, None, False),
        (False, None, True),
        (False, None, True),
        (True, None, False),
        (False, "mean_word_length > 3.0", False),
        (False, "capital_share > 0.5", False),
    ]


def test_only_base_rules_apply_to_edge_case_rows_without_labels(
    spark, odd_docs, no_docs
):
    rules = learn_quality_rules(
        odd_docs,
        small_frame(spark, [(None, 0), (11, None)], "doc_id long, quality int"),
    )
    rows = apply_quality_rules(odd_docs, rules).collect()
    assert [(row.doc_id, row.text, row.row) for row in rows] == [
        (*row, "mine") for row in EDGE_CASE_ROWS
    ]
    assert [row.doc_id for row in rows if row.kept] == [
        None,
        None,
        11,
        11,
        12,
        12,
        13,
        20,
    ]
    assert apply_quality_rules(no_docs, rules).collect() == []


def test_filters_junk_but_keeps_prose_in_held_out_documents(spark, sample_root):
    docs_df = corpus.read_documents(spark, sample_root / "sf0.1")
    labels_df = spark.read.parquet(f"{sample_root}/sf0.1/labels.parquet")
    rules = learn_quality_rules(docs_df, labels_df.where("doc_id % 4 != 0"))
    predictions_df = apply_quality_rules(
        docs_df.join(labels_df.where("doc_id % 4 = 0"), "doc_id"), rules
    ).where("NOT base_failed")
    keep_rates = dict(
        predictions_df.groupBy("quality")
        .agg(F.avg(F.col("kept").cast("int")))
        .collect()
    )
    assert keep_rates[1] > 0.995 and keep_rates[0] < 0.05
