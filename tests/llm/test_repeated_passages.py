"""Tests comparing Lempel-Ziv factors and passage deduplication to a brute-force sliding-window search."""

from random import Random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from macropanel.llm.lempel_ziv import Factor, find_long_factors
from macropanel.llm.repeated_passages import remove_repeated_passages
from tests.llm.texts import (
    EDGE_CASE_ROWS,
    documents,
    split_words,
    with_clashing_columns,
    words,
)
from tests.support.tables import assert_same_rows


def _find_long_factors(document: str, reference: str, min_length: int) -> list[Factor]:
    return list(
        find_long_factors(
            *(
                np.array(list(text.encode()), int)
                for text in (document, f"{reference}|")
            ),
            min_length,
        )
    )


def _brute_force_deduplicate(rows, width):
    tokenized = [(doc_id, split_words(text)) for doc_id, text in rows]
    windows = [
        [" ".join(tokens[i : i + width]) for i in range(len(tokens) - width + 1)]
        for _, tokens in tokenized
    ]
    first_doc_by_window = {}
    for (doc_id, _), doc_windows in zip(tokenized, windows):
        for window in doc_windows if doc_id is not None else ():
            first_doc_by_window[window] = min(
                first_doc_by_window.get(window, doc_id), doc_id
            )
    results = []
    for (doc_id, tokens), doc_windows in zip(tokenized, windows):
        keep_mask = np.ones(len(tokens), bool)
        for i, window in enumerate(doc_windows):
            if doc_id is not None and first_doc_by_window[window] < doc_id:
                keep_mask[i : i + width] = False
        retained_tokens = [token for token, keep in zip(tokens, keep_mask) if keep]
        results.append(
            (
                doc_id,
                len(tokens),
                len(tokens) - len(retained_tokens),
                " ".join(retained_tokens),
            )
        )
    return results


def _summarize_rows(rows):
    return [
        (row.doc_id, row.n_words, row.n_removed, " ".join(split_words(row.text)))
        for row in rows
    ]


def test_finds_match_spanning_greedy_factor_boundary():
    assert _find_long_factors("abcdefx", "abcd|cdef", 4) == [
        Factor(0, 4, 0),
        Factor(2, 4, 5),
    ]


@settings(max_examples=500, deadline=None, database=None, derandomize=True)
@given(st.text("ab", max_size=40), st.text("ab|", max_size=60), st.integers(1, 6))
def test_factors_are_longest_matches_and_cover_all_matches_of_min_length(
    document, reference, min_length
):
    factors = _find_long_factors(document, reference, min_length)
    for start, length, source_start in factors:
        assert (
            length >= min_length
            and document[start : start + length]
            == reference[source_start : source_start + length]
        )
        assert (
            start + length == len(document)
            or document[start : start + length + 1] not in reference
        )
    match_starts = [
        i
        for i in range(len(document) - min_length + 1)
        if document[i : i + min_length] in reference
    ]
    covered = {
        position
        for factor in factors
        for position in range(factor.start, factor.start + factor.length)
    }
    assert covered == {
        position for i in match_starts for position in range(i, i + min_length)
    }


def _make_overlapping_documents(seed):
    """Generate documents by concatenating spans of other documents, a shared passage and repeated words."""
    rng = Random(seed)
    shared_passage = words(70, 1_000)
    texts = [words(700, i) for i in range(4)]
    for i in range(120):
        tokens = []
        for _ in range(rng.randint(1, 5)):
            source = rng.choice(
                [
                    *rng.choices(texts, k=3),
                    shared_passage,
                    ["ho", "hum"] * 60,
                    words(30, i),
                ]
            )
            start = rng.randrange(len(source) // 2 + 1)
            tokens += source[start : start + rng.choice([3, 48, 49, 50, 51, 75, 450])]
        texts.append(tokens)
    return list(zip(rng.sample(range(1_000), len(texts)), map(" ".join, texts)))


@pytest.mark.usefixtures("large_data")
@pytest.mark.parametrize("width", [2, 50])
def test_removal_matches_brute_force_and_factors_reference_their_source(spark, width):
    rows = _make_overlapping_documents(width)
    deduplicated_rows = remove_repeated_passages(
        documents(spark, rows), min_words=width
    ).collect()
    assert_same_rows(
        _summarize_rows(deduplicated_rows), _brute_force_deduplicate(rows, width)
    )
    tokens_by_doc = {doc_id: text.split() for doc_id, text in rows}
    for doc_id, (start, length, source_id, source_start) in (
        (row.doc_id, factor) for row in deduplicated_rows for factor in row.factors
    ):
        assert (
            source_id < doc_id
            and tokens_by_doc[doc_id][start : start + length]
            == tokens_by_doc[source_id][source_start : source_start + length]
        )


def test_preserves_whitespace_between_retained_words(spark):
    texts = [" x y z \n", "a\tb\n\nx  y\nz c\r\nd x y z\n", "x y z", "X y z"]
    deduplicated_df = remove_repeated_passages(
        documents(spark, enumerate(texts)), min_words=3
    ).orderBy("doc_id")
    assert [row.text for row in deduplicated_df.collect()] == [
        " x y z \n",
        "a\tb\n\nc\r\nd",
        "",
        "X y z",
    ]


def test_processes_edge_case_rows_individually_and_preserves_extra_columns(spark):
    rows = [
        *EDGE_CASE_ROWS,
        (30, f"new {EDGE_CASE_ROWS[12][1]}"),
        (31, "again " * 60),
        (14, EDGE_CASE_ROWS[9][1]),
        (14, "short"),
    ]
    docs_df = with_clashing_columns(documents(spark, rows))
    deduplicated_df = remove_repeated_passages(docs_df)
    assert deduplicated_df.columns == [*docs_df.columns, "n_removed", "factors"]
    assert_same_rows(
        _summarize_rows(
            deduplicated_df.filter("row = 'mine' AND blocks = 'mine'").collect()
        ),
        _brute_force_deduplicate(rows, 50),
    )


def test_empty_input_returns_no_rows(no_docs):
    assert remove_repeated_passages(no_docs).collect() == []
