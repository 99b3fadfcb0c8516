"""Test pre-tokenization, token IDs and token counts against the tokenizers library."""

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from macropanel.llm import byte_bpe, jobs
from macropanel.llm.byte_bpe import ByteBpe
from macropanel.llm.token_counts import count_tokens
from macropanel.llm.vocabularies import vocabulary_path
from tests.llm.texts import EDGE_CASE_ROWS, make_prose
from tests.support.tables import assert_same_rows

_FRAGMENTS = [
    *" \n\t\r\x1c\x85  　'sStrevmld1²!é́\U0001f600",
    "'ll",
    "<|endoftext|>",
    "<|",
]
_TEXTS = st.lists(st.sampled_from(_FRAGMENTS), max_size=12).map("".join) | st.text()


@pytest.fixture(scope="module")
def tokenizer(bpe_path):
    with open(bpe_path, "rb") as file:
        return ByteBpe(file.read())


@settings(max_examples=600, deadline=None, database=None, derandomize=True)
@given(texts=st.lists(_TEXTS, min_size=1, max_size=5))
def test_batch_encoding_matches_library_for_each_text(tokenizer, library_ids, texts):
    ids, offsets = tokenizer.encode(pa.array(texts), end_id=7)
    assert [ids[a:b].tolist() for a, b in zip(offsets, offsets[1:])] == [
        [*library_ids(text), 7] for text in texts
    ]


def test_pre_token_cache_eviction_does_not_change_ids(
    tokenizer, library_ids, monkeypatch
):
    monkeypatch.setattr(byte_bpe, "REMEMBERED_PRE_TOKENS", 10)
    for text in (f"{make_prose(200, seed)}<|endoftext|>" for seed in range(3)):
        assert tokenizer.encode(pa.array([text]), 0)[0].tolist() == [
            *library_ids(text),
            0,
        ]


def test_rejects_non_byte_level_tokenizer():
    with open(vocabulary_path("word_bpe_49k.json"), "rb") as file, pytest.raises(
        ValueError, match="byte-level"
    ):
        ByteBpe(file.read())


@pytest.mark.usefixtures("large_data")
@pytest.mark.parametrize("common", [0, 300])
def test_edge_case_rows_are_counted_individually_on_both_join_paths(
    odd_docs, bpe_path, library_ids, common
):
    expected = [
        (doc_id, len((text or "").encode()), len(library_ids(text)))
        for doc_id, text in EDGE_CASE_ROWS
    ]
    assert_same_rows(
        count_tokens(odd_docs, bpe_path, common_pre_tokens=common), expected
    )


def test_empty_input_returns_no_counts(no_docs, bpe_path):
    assert count_tokens(no_docs, bpe_path).collect() == []


def test_job_counts_match_library_on_sample_data(
    spark, sample_dir, sample_texts, library_ids
):
    counts = {doc_id: len(library_ids(text)) for doc_id, text in sample_texts.items()}
    expected = [
        (doc_id, len(sample_texts[doc_id].encode()), count, count > 1024)
        for doc_id, count in counts.items()
    ]
    assert_same_rows(jobs.document_token_counts(spark, sample_dir), expected)
