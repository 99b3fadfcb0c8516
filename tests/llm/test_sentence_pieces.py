"""Test BPE dropout against SentencePiece and a naive reference implementation, and with round trips."""

from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from macropanel.llm import jobs
from macropanel.llm.hashing import combine, mix64
from macropanel.llm.sentence_pieces import (
    SPACE_MARK,
    SentencePieceBpe,
    decode_pieces,
    encode_pieces,
)
from macropanel.llm.vocabularies import SENTENCEPIECE_FILE, vocabulary_path
from macropanel.runtime import small_frame
from tests.llm.texts import EDGE_CASE_ROWS, documents, make_prose
from tests.support.tables import assert_same_rows

_LONG_RUNS = ["intheintheinter" * 12, " " * 150 + "x", "=" * 65, "e" * 63]


@pytest.fixture(scope="module")
def model_path():
    return vocabulary_path(SENTENCEPIECE_FILE)


@pytest.fixture(scope="module")
def library(model_path):
    return SentencePieceProcessor(model_file=model_path)


@pytest.fixture(scope="module")
def model(model_path):
    return SentencePieceBpe(Path(model_path).read_bytes())


def _encode(model, texts, dropout, key=0):
    return model.encode(pa.array(texts), np.full(len(texts), key, np.uint64), dropout)


def _reference_encode(library, text, dropout, key):
    """Encode `text` by repeatedly scanning all adjacent pairs for the highest-scoring merge."""
    symbols = list(enumerate(f" {text}".replace(" ", SPACE_MARK)))
    skipped = set()
    while True:
        pairs = [
            (offset, library.piece_to_id(left + right))
            for (offset, left), (_, right) in zip(symbols, symbols[1:])
        ]
        candidates = [
            pair
            for pair in pairs
            if pair[1] != library.unk_id() and pair not in skipped
        ]
        if not candidates:
            return [library.piece_to_id(symbol) for _, symbol in symbols]
        offset, piece_id = best = max(
            candidates, key=lambda pair: library.get_score(pair[1])
        )
        draw = combine(np.array([key], np.uint64), offset) * (
            mix64(np.array([piece_id])) | np.uint64(1)
        )
        if draw[0] / 2**64 < dropout:
            skipped.add(best)
        else:
            index = pairs.index(best)
            symbols[index : index + 2] = [(offset, library.id_to_piece(piece_id))]


def test_ids_match_sentencepiece_without_dropout(model, library, sample_texts):
    texts = [
        *list(sample_texts.values())[:150],
        *_LONG_RUNS,
        "",
        " ",
        "<s>\x00\U0001f9ff中文\n",
    ]
    assert _encode(model, texts, 0).to_pylist() == library.encode(texts)


@pytest.mark.parametrize("dropout", [0.1, 0.5, 1])
def test_short_and_long_runs_match_reference_encoder(model, library, dropout):
    texts = [
        make_prose(40, 1).replace("\n", " "),
        "unbelievable  internationalization",
        *_LONG_RUNS,
    ]
    expected = [_reference_encode(library, text, dropout, key=99) for text in texts]
    assert _encode(model, texts, dropout, key=99).to_pylist() == expected


@settings(max_examples=150, deadline=None, database=None, derandomize=True)
@given(
    texts=st.lists(st.text() | st.text(f" {SPACE_MARK}the\n"), min_size=1, max_size=3),
    dropout=st.floats(0, 1),
)
def test_any_segmentation_round_trips_with_both_decoders(
    model, library, texts, dropout
):
    ids = _encode(model, texts, dropout)
    assert (
        model.decode(ids).to_pylist()
        == [library.decode(row) if row else "" for row in ids.to_pylist()]
        == texts
    )


def test_merge_skip_rate_matches_dropout(model, library):
    ids = _encode(model, [" ".join(["a"] * 20_000)], 0.25)[0].as_py()
    assert ids.count(library.piece_to_id("a")) == pytest.approx(5_000, rel=0.05)


def test_segmentation_depends_on_seed_and_doc_id_but_not_partitioning(
    spark, model_path
):
    docs = documents(spark, [(doc_id, make_prose(200, 0)) for doc_id in range(4)])
    baseline, repartitioned, reseeded = (
        dict(encode_pieces(df, model_path, seed=seed).collect())
        for df, seed in [(docs, 1), (docs.repartition(3), 1), (docs, 2)]
    )
    assert baseline == repartitioned
    assert len({tuple(ids) for ids in [*baseline.values(), *reseeded.values()]}) == 8


def test_edge_case_rows_round_trip(odd_docs, no_docs, model_path):
    decoded = decode_pieces(
        encode_pieces(odd_docs, model_path, dropout=0.3), model_path
    )
    assert_same_rows(
        decoded.select("doc_id", "text"),
        [(doc_id, text or "") for doc_id, text in EDGE_CASE_ROWS],
    )
    assert decode_pieces(encode_pieces(no_docs, model_path), model_path).collect() == []


def test_decode_ignores_nulls_and_control_ids(spark, model_path, library):
    rows = [
        (None,),
        ([1, *library.encode("so"), None, 2],),
        ([library.piece_to_id("<0xC3>")],),
    ]
    decoded = decode_pieces(small_frame(spark, rows, "ids array<int>"), model_path)
    assert [row.text for row in decoded.collect()] == ["", "so", "�"]


def test_job_applies_dropout_losslessly_to_sample_data(
    spark, sample_dir, sample_texts, library
):
    rows = jobs.sampled_segmentations(spark, sample_dir).toArrow().to_pylist()
    assert {
        row["doc_id"]: library.decode(row["ids"]) for row in rows if row["lossless"]
    } == sample_texts
    baseline_count = sum(map(len, library.encode(list(sample_texts.values()))))
    assert 1.02 < sum(row["n_pieces"] for row in rows) / baseline_count < 1.2
