"""SentencePiece BPE encoding and decoding with deterministic BPE-dropout.

The library's built-in sampling uses a random generator, so a retried task would produce different pieces.
Here, a hash of the seed, doc ID, position and piece determines whether a merge is dropped. Each
occurrence of a word may be segmented differently, but the same seed always produces the same corpus.
"""

from __future__ import annotations

from functools import lru_cache
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from macropanel.llm.batches import (
    BatchColumns,
    select_id_and_text,
    map_batches,
    with_batch_columns,
)
from macropanel.llm.hashing import combine
from macropanel.llm.merge_agenda import MERGED_SYMBOL, MergeQueue, MergeTable
from macropanel.llm.ragged import (
    as_binaries,
    as_lists,
    flat_bytes,
    lengths_to_offsets,
    places,
)
from macropanel.llm.vocabularies import broadcast_vocabulary

SPACE_MARK = "\N{LOWER ONE EIGHTH BLOCK}"

# Detects incompatible models using leading and trailing spaces, a ligature, a control character and rare words.
_PROBE_TEXT = (
    " The  \N{LATIN SMALL LIGATURE FI}rst\x01 unbelievably heterogeneous abracadabra\n "
)


class SentencePieceBpe:
    """A lossless BPE tokenizer that uses byte fallback, adds a leading space and applies no normalization."""

    def __init__(self, model: bytes):
        processor = SentencePieceProcessor(model_proto=model)
        piece_ids = range(processor.get_piece_size())
        self._byte_ids = np.array(
            [processor.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)]
        )
        reserved_checks = (
            processor.is_byte,
            processor.is_control,
            processor.is_unknown,
            processor.is_unused,
        )
        piece_to_id = {
            processor.id_to_piece(piece_id).replace(SPACE_MARK, " "): piece_id
            for piece_id in piece_ids
            if not any(is_reserved(piece_id) for is_reserved in reserved_checks)
        }
        self._table = MergeTable(
            piece_to_id,
            np.array([processor.get_score(piece_id) for piece_id in piece_ids]),
        )
        self._unknown = processor.unk_id()
        self._symbols = np.full(0x110000, self._unknown, np.int32)
        for piece in (piece for piece in piece_to_id if len(piece) == 1):
            self._symbols[ord(piece)] = piece_to_id[piece]
        self._neighbours = pd.Index(
            {
                ord(a) << 32 | ord(b)
                for piece in piece_to_id
                for a, b in pairwise(piece)
            },
            np.int64,
        )

        id_to_bytes = {
            piece_id: piece.encode() for piece, piece_id in piece_to_id.items()
        }
        id_to_bytes |= {
            piece_id: bytes([byte])
            for byte, piece_id in enumerate(self._byte_ids.tolist())
        }
        self._spellings = pa.array(
            [id_to_bytes.get(piece_id, b"") for piece_id in piece_ids],
            pa.large_binary(),
        )
        probe_ids = self.encode(pa.array([_PROBE_TEXT]), np.zeros(1, np.uint64), 0)[
            0
        ].as_py()
        if self._unknown in self._byte_ids or probe_ids != processor.encode(
            _PROBE_TEXT
        ):
            raise ValueError(
                "The model must be BPE with byte fallback, and must not normalise its input."
            )

    def encode(self, texts: pa.Array, keys: np.ndarray, dropout: float) -> pa.Array:
        """Encode each text as a list of token IDs, using its key to determine which merges are dropped."""
        prefixed_texts = [text and f" {text}" for text in texts.to_pylist()]
        code_points = np.frombuffer("".join(prefixed_texts).encode("utf-32-le"), "<u4")
        lengths = np.array([len(text) for text in prefixed_texts])
        offsets = lengths_to_offsets(lengths)

        # Split into independent runs: two characters cannot merge unless they are adjacent in some piece.
        is_run_start = np.ones(len(code_points) + 1, bool)
        is_run_start[1:-1] = (
            self._neighbours.get_indexer(
                code_points[:-1].astype(np.int64) << 32 | code_points[1:]
            )
            < 0
        )
        is_run_start[offsets] = True
        symbols = self._symbols[code_points].astype(np.int64)
        position_keys = combine(np.repeat(keys, lengths), places(lengths))
        MergeQueue(self._table, symbols, position_keys, dropout).work_off(
            np.flatnonzero(is_run_start)
        )

        unknown_indices = np.flatnonzero(symbols == self._unknown)
        token_counts = (symbols != MERGED_SYMBOL).astype(np.int64)
        token_counts[unknown_indices] = 1 + np.searchsorted(
            [0x80, 0x800, 0x10000], code_points[unknown_indices], side="right"
        )
        ids = np.repeat(symbols, token_counts).astype(np.int32)
        unknown_bytes = (
            code_points[unknown_indices].tobytes().decode("utf-32-le").encode()
        )
        ids[ids == self._unknown] = self._byte_ids[
            np.frombuffer(unknown_bytes, np.uint8)
        ]
        return as_lists(ids, lengths_to_offsets(token_counts)[offsets])

    def decode(self, ids: pa.Array) -> pa.Array:
        """Decode each list of token IDs to text."""
        data, byte_offsets = flat_bytes(
            self._spellings.take(ids.flatten()).fill_null(b"")
        )
        token_offsets = lengths_to_offsets(
            pc.list_value_length(ids).fill_null(0).to_numpy()
        )
        prefixed_texts = as_binaries(data, byte_offsets[token_offsets]).to_pylist()
        return pa.array(
            [
                text.decode(errors="replace").removeprefix(" ")
                for text in prefixed_texts
            ],
            pa.string(),
        )


@lru_cache(maxsize=1)
def _load(model: bytes) -> SentencePieceBpe:
    return SentencePieceBpe(model)


def encode_pieces(
    docs: DataFrame,
    model_path: str,
    *,
    dropout: float = 0.1,
    seed: int = 0,
    verify: bool = False,
) -> DataFrame:
    """Encode `text` and return `doc_id` and `ids` per row. `verify` adds `lossless`, a round-trip check.

    Use a different seed for each epoch. Without dropout the IDs match SentencePiece's, except that a
    literal U+2581 is encoded as bytes, since it would otherwise decode to a space. Null or empty text yields
    no tokens. Rows with the same `doc_id` and text get the same tokens; a null `doc_id` is an ordinary key.
    """
    if not 0 <= dropout <= 1:
        raise ValueError(f"The dropout is a probability, which {dropout} is not.")
    model = broadcast_vocabulary(docs.sparkSession, model_path)

    def encode_batch(batch: pa.RecordBatch) -> BatchColumns:
        tokenizer = _load(model.value)
        ids = tokenizer.encode(
            batch["text"], batch["key"].to_numpy().view(np.uint64), dropout
        )
        check_columns = (
            [pc.equal(tokenizer.decode(ids), batch["text"])] if verify else []
        )
        return [batch["doc_id"], ids, *check_columns]

    keyed_df = select_id_and_text(docs).withColumn(
        "key", F.xxhash64(F.lit(seed), "doc_id")
    )
    return map_batches(
        keyed_df,
        encode_batch,
        "doc_id long, ids array<int>" + (", lossless boolean" if verify else ""),
    )


def decode_pieces(encoded_df: DataFrame, model_path: str) -> DataFrame:
    """Decode the `ids` column into `text`.

    Null lists, null IDs and control IDs decode to empty strings, and invalid UTF-8 is replaced with
    U+FFFD. An ID outside the vocabulary raises an error.
    """
    model = broadcast_vocabulary(encoded_df.sparkSession, model_path)
    return with_batch_columns(
        encoded_df,
        lambda ids: [_load(model.value).decode(ids)],
        "text string",
        [F.col("ids")],
    )
