"""Tests for multiset fingerprints: algebraic properties and agreement with a Python sum of digests."""

import hashlib

import numpy as np
import pytest

from macropanel.llm import fingerprints
from macropanel.llm.fingerprints import (
    delete_paragraphs,
    fingerprint,
    insert_paragraphs,
    estimate_similarity,
)
from macropanel.runtime import small_frame
from tests.llm.texts import EDGE_CASE_ROWS, documents
from tests.support.tables import assert_same_rows, get_query_plan


def _reference_fingerprint(text):
    lanes = np.zeros(64, np.int64)
    for paragraph in filter(None, (text or "").split("\n")):
        lanes += (
            2
            * np.frombuffer(
                hashlib.sha512(paragraph.encode()).digest(), np.uint8
            ).astype(np.int64)
            - 255
        )
    return lanes.astype(">u4").tobytes().hex()


def test_edge_case_fingerprints_match_reference_without_python_udfs(odd_docs, no_docs):
    result_df = fingerprints.with_fingerprint(odd_docs.repartition(2))
    assert_same_rows(
        result_df.select("doc_id", "fingerprint"),
        [(doc_id, _reference_fingerprint(text)) for doc_id, text in EDGE_CASE_ROWS],
    )
    assert result_df.columns == [*odd_docs.columns, "fingerprint"]
    assert not any(
        keyword in get_query_plan(result_df)
        for keyword in ("Python", "Arrow", "Pandas")
    )
    assert fingerprints.with_fingerprint(no_docs).collect() == []


def test_fingerprint_depends_on_paragraph_counts_but_not_order(spark):
    docs_df = documents(spark, enumerate(["a\nb\nb", "b\n\na\nb\n", "a\nb", "a\na\nb"]))
    original, shuffled, *others = [
        row.fingerprint for row in fingerprints.with_fingerprint(docs_df).collect()
    ]
    assert original == shuffled and len({original, *others}) == 3


def test_stored_fingerprint_supports_incremental_inserts_and_deletes(spark):
    edits_df = small_frame(
        spark,
        [(_reference_fingerprint("a\nb\nc\nb"), "x\ny", "b\nc")],
        "stored string, new string, gone string",
    )
    lanes = delete_paragraphs(
        insert_paragraphs(fingerprints.from_hex("stored"), "new"), "gone"
    )
    assert edits_df.select(fingerprints.to_hex(lanes)).first()[
        0
    ] == _reference_fingerprint("a\nx\ny\nb")


def test_lane_overflow_wraps_and_is_reversible(spark):
    edits_df = small_frame(
        spark, [("7fffffff" * 64, "a")], "stored string, change string"
    )
    inserted = insert_paragraphs(fingerprints.from_hex("stored"), "change")
    lanes, restored = edits_df.select(
        inserted, fingerprints.to_hex(delete_paragraphs(inserted, "change"))
    ).first()
    assert min(lanes) < -(2**30) and max(lanes) < 2**31 and restored == "7fffffff" * 64


@pytest.mark.parametrize("shared", [0, 10, 18, 20])
def test_similarity_approximates_paragraph_jaccard_index(spark, shared):
    def make_text(pair_id, side):
        return "\n".join(
            f"{pair_id} {line} {side if line >= shared else ''}" for line in range(20)
        )

    pairs_df = small_frame(
        spark,
        [(make_text(pair_id, "a"), make_text(pair_id, "b")) for pair_id in range(40)],
        "a string, b string",
    )
    lanes_df = pairs_df.select(fingerprint("a").alias("a"), fingerprint("b").alias("b"))
    estimates = [
        row[0] for row in lanes_df.select(estimate_similarity("a", "b")).collect()
    ]
    assert np.mean(estimates) == pytest.approx(shared / (40 - shared), abs=0.04)
    assert min(estimates) >= 0 and (max(estimates) == 1) == (shared == 20)


def test_empty_texts_are_similar_only_to_each_other(spark):
    pairs_df = small_frame(spark, [(None, "\n"), ("", "word")], "a string, b string")
    assert [
        row[0]
        for row in pairs_df.select(
            estimate_similarity(fingerprint("a"), fingerprint("b"))
        ).collect()
    ] == [1, 0]
