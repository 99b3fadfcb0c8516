"""Tests for sequence packing: split optimality against brute force and token stream reconstruction."""

import zlib
from itertools import accumulate, combinations, groupby, pairwise

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from macropanel.llm import jobs, packing
from macropanel.llm.byte_bpe import ByteBpe
from macropanel.llm.packing import SplitRules, find_optimal_splits, pack_sequences
from tests.llm.texts import EDGE_CASE_ROWS, documents, make_prose, unpack_ids
from tests.support.tables import assert_same_rows


def _group_and_validate_sequences(pieces_df, max_length):
    """Group pieces by sequence, asserting that they are contiguous and fit within `max_length`."""
    sorted_pieces = pieces_df.orderBy("sequence_id", "offset").collect()
    sequences = [
        list(group)
        for _, group in groupby(sorted_pieces, lambda piece: piece.sequence_id)
    ]
    for sequence in sequences:
        *offsets, end = accumulate((piece.length for piece in sequence), initial=0)
        assert [piece.offset for piece in sequence] == offsets and end <= max_length
    return sequences


@settings(max_examples=200, deadline=None, database=None, derandomize=True)
@given(
    st.lists(st.tuples(st.integers(1, 10), st.integers(0, 15)), min_size=1, max_size=9)
)
def test_splits_have_minimum_cost(steps):
    positions = list(accumulate((gap for gap, _ in steps), initial=0))
    penalties = [0, *(penalty for _, penalty in steps)]
    last = len(steps)

    def compute_cost(splits):
        paddings = [10 - (positions[b] - positions[a]) for a, b in pairwise(splits)]
        return (
            sum(paddings) + sum(penalties[split] for split in splits)
            if min(paddings) >= 0
            else float("inf")
        )

    optimal_splits = find_optimal_splits(positions, penalties, 10)
    assert (optimal_splits[0], optimal_splits[-1]) == (0, last)
    candidates = (
        inner for count in range(last) for inner in combinations(range(1, last), count)
    )
    assert compute_cost(optimal_splits) == min(
        compute_cost([0, *inner, last]) for inner in candidates
    )


def test_splits_prefer_document_then_sentence_then_word_boundaries(spark, bpe_path):
    texts = [
        "One two three four five six.",
        "Go. Stay here.",
        "We go. They stay at home. You come along with me.",
    ]
    pieces_df = pack_sequences(
        documents(spark, enumerate(texts)), bpe_path, SplitRules(10, sentence_penalty=6)
    )
    tokenizer = Tokenizer.from_file(bpe_path)
    assert [
        tokenizer.decode(unpack_ids(b"".join(p.ids for p in sequence)))
        for sequence in _group_and_validate_sequences(pieces_df, 10)
    ] == [
        "One two three four five six.!",
        "Go. Stay here.!",
        "We go. They stay at home.",
        " You come along with me.!",
    ]


@pytest.mark.parametrize("length", [7, 1024])
def test_sequences_reconstruct_edge_case_documents_in_order(
    odd_docs, bpe_path, library_ids, length
):
    sequences = _group_and_validate_sequences(
        pack_sequences(odd_docs, bpe_path, SplitRules(length), docs_per_range=4), length
    )
    rebuilt = []
    for piece in (piece for sequence in sequences for piece in sequence):
        if piece.start == 0:
            rebuilt.append((piece.doc_id, piece.doc_tokens, []))
        assert (piece.doc_id, piece.start) == (rebuilt[-1][0], len(rebuilt[-1][2]))
        rebuilt[-1][2].extend(unpack_ids(piece.ids))
    sorted_rows = sorted(
        EDGE_CASE_ROWS, key=lambda row: (row[0] is not None, row[0] or 0, row[1] or "")
    )
    encoded = [(doc_id, [*library_ids(text), 0]) for doc_id, text in sorted_rows]
    assert rebuilt == [
        (doc_id, len(token_ids), token_ids) for doc_id, token_ids in encoded
    ]


def test_packing_is_independent_of_partitioning(spark, bpe_path):
    docs_df = documents(spark, [(i**3, make_prose(50, i)) for i in range(150)])
    single_partition_df, multi_partition_df = (
        pack_sequences(docs_df.repartition(n), bpe_path, docs_per_range=40)
        for n in (1, 5)
    )
    assert_same_rows(single_partition_df, multi_partition_df)


def test_token_chunks_are_independent_of_batch_size(bpe_path, monkeypatch):
    monkeypatch.setattr(packing, "STRETCH_TOKENS", 400)
    table = pa.table(
        {"doc_id": range(30), "text": [make_prose(40, seed) for seed in range(30)]}
    )
    with open(bpe_path, "rb") as file:
        tokenizer = ByteBpe(file.read())
    single_batch_chunks, multi_batch_chunks = (
        [
            (rows.to_pydict(), token_ids.tolist())
            for rows, token_ids, _ in packing._iter_token_chunks(
                table.to_batches(batch_size), tokenizer, 0
            )
        ]
        for batch_size in (30, 4)
    )
    assert single_batch_chunks == multi_batch_chunks and len(single_batch_chunks) > 5


def test_empty_input_returns_no_sequences(no_docs, bpe_path):
    assert pack_sequences(no_docs, bpe_path).collect() == []


def test_job_packs_every_sample_token_once_with_low_padding(
    spark, sample_dir, sample_texts, library_ids
):
    tokens_by_doc = {
        doc_id: np.array([*library_ids(text), 0], "<u4")
        for doc_id, text in sample_texts.items()
    }
    sequences = _group_and_validate_sequences(
        jobs.packed_pieces(spark, sample_dir), 1024
    )
    packed_counts = dict.fromkeys(tokens_by_doc, 0)
    for piece in (piece for sequence in sequences for piece in sequence):
        assert piece.start == packed_counts[piece.doc_id]
        assert piece.ids_crc32 == zlib.crc32(
            tokens_by_doc[piece.doc_id][piece.start : piece.start + piece.length]
        )
        packed_counts[piece.doc_id] += piece.length
    assert packed_counts == {
        doc_id: len(token_ids) for doc_id, token_ids in tokens_by_doc.items()
    }
    assert sum(packed_counts.values()) / (1024 * len(sequences)) > 0.97
