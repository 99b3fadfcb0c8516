"""Order-preserving packing of documents into training sequences, split at natural text boundaries.

The token ids of consecutive documents form one stream. Splitting between documents is free, and splitting
between sentences incurs a penalty. Only very long sentences can be split internally, at a higher
penalty. Dynamic programming finds the splits that minimize total padding plus penalties.

The stream is packed in chunks of about `STRETCH_TOKENS` tokens within doc id ranges, so that tasks
are independent and use bounded memory. This adds at most one sequence per chunk.
"""

from __future__ import annotations

import re
from collections import deque
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import lru_cache
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from macropanel.llm.batches import BatchColumns, select_id_and_text, map_groups
from macropanel.llm.byte_bpe import ByteBpe, load_byte_bpe
from macropanel.llm.id_ranges import compute_range_bounds, with_id_range
from macropanel.llm.ragged import as_binaries, lengths_to_offsets, places, run_offsets
from macropanel.llm.vocabularies import broadcast_vocabulary

DOCS_PER_RANGE = 1_000
STRETCH_TOKENS = 1 << 21

_PIECES = "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, ids binary"

# A sentence ends at a newline or full-width terminator, or at a terminator and optional closing marks before a space.
_ALWAYS_ENDS = re.compile(r"[\n。！？]\Z")
_MAY_END = re.compile(r"""[.!?…]["')\]”’»]*\Z""")


@dataclass(frozen=True)
class SplitRules:
    """Allowed split points in the token stream and their penalties, measured in padding tokens.

    A sentence longer than `long_sentence` or `sequence_length` tokens may be split every
    `truncation_step` tokens.
    """

    sequence_length: int = 1024
    sentence_penalty: int = 8
    truncation_penalty: int = 48
    long_sentence: int = 96
    truncation_step: int = 16

    def __post_init__(self):
        if min(self.sequence_length, self.truncation_step) < 1:
            raise ValueError("Sequences and steps must be at least one token long.")
        if min(self.sentence_penalty, self.truncation_penalty) < 0:
            raise ValueError("A penalty cannot be negative.")


def pack_sequences(
    docs: DataFrame,
    tokenizer_path: str,
    rules: SplitRules = SplitRules(),
    *,
    end_id: int = 0,
    docs_per_range: int = DOCS_PER_RANGE,
) -> DataFrame:
    """Tokenize `text`, append `end_id` to each document, and pack the token ids in `doc_id` order.

    Each output row is a document segment: its `start` and `length` within the document's `doc_tokens`
    tokens, its `sequence_id` and `offset` in that sequence, and its `ids` as little-endian unsigned
    32-bit integers. Sequence ids increase in stream order, with gaps between ranges.

    A null or empty text produces only `end_id`. Rows with a null id come first, and rows that share an id
    are all packed, ordered by text.
    """
    vocabulary = broadcast_vocabulary(docs.sparkSession, tokenizer_path)

    def pack_range(batches: Iterator[pa.RecordBatch]) -> Iterator[BatchColumns]:
        tokenizer = load_byte_bpe(vocabulary.value)
        n_sequences = 0
        for rows, ids, offsets in _iter_token_chunks(batches, tokenizer, end_id):
            positions, penalties = _find_candidate_splits(
                _find_sentence_ends(tokenizer, ids), offsets, rules
            )
            splits = positions[
                find_optimal_splits(
                    positions.tolist(), penalties.tolist(), rules.sequence_length
                )
            ]
            yield _build_segments(
                rows["doc_id"],
                ids,
                offsets,
                splits,
                (rows["id_range"][0].as_py() << 32) + n_sequences,
            )
            n_sequences += len(splits) - 1

    texts = select_id_and_text(docs)
    texts_with_range = with_id_range(texts, compute_range_bounds(texts, docs_per_range))
    return map_groups(
        texts_with_range, "id_range", pack_range, _PIECES, order_by=["doc_id", "text"]
    )


def find_optimal_splits(
    positions: Sequence[int], penalties: Sequence[int], sequence_length: int
) -> list[int]:
    """Return the indices of the minimum-cost splits among the ascending `positions`.

    The first and last positions are always included, and consecutive splits are at most `sequence_length` apart.

    Total padding up to a split is `sequence_length` per sequence minus the split's position, and that
    position is independent of earlier splits. Each sequence therefore costs `sequence_length` plus the
    penalty at its end, and a split's best predecessor is the cheapest one in range. A monotonic queue
    tracks this sliding window minimum, so the search takes linear time. Ties go to the later split.
    """
    predecessors = [0] * len(positions)
    window = deque([(0, positions[0] + sequence_length, 0)])
    for i in range(1, len(positions)):
        position = positions[i]
        while window[0][1] < position:
            window.popleft()
        cost, _, predecessors[i] = window[0]
        cost += sequence_length + penalties[i]
        while window[-1][0] >= cost:
            window.pop()
        window.append((cost, position + sequence_length, i))

    split_indices = [len(positions) - 1]
    while split_indices[-1]:
        split_indices.append(predecessors[split_indices[-1]])
    return split_indices[::-1]


def _iter_token_chunks(
    batches: Iterator[pa.RecordBatch], tokenizer: ByteBpe, end_id: int
) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Yield each chunk's rows, token ids and offsets. Chunk boundaries depend on the documents, not on batching."""

    def iter_chunk_parts() -> (
        Iterator[tuple[int, pa.RecordBatch, np.ndarray, np.ndarray]]
    ):
        n_tokens = 0
        for batch in batches:
            ids, offsets = tokenizer.encode(batch["text"], end_id)
            chunk_ids = (n_tokens + offsets[:-1]) // STRETCH_TOKENS
            n_tokens += len(ids)
            for start, stop in pairwise(run_offsets(chunk_ids).tolist()):
                rows = batch.drop_columns("text").slice(start, stop - start)
                yield chunk_ids[start], rows, ids[
                    offsets[start] : offsets[stop]
                ], np.diff(offsets[start : stop + 1])

    for _, group in groupby(iter_chunk_parts(), lambda part: part[0]):
        _, rows, ids, lengths = zip(*group)
        yield pa.concat_batches(rows), np.concatenate(ids), lengths_to_offsets(
            np.concatenate(lengths)
        )


@lru_cache(maxsize=1)
def _classify_tokens(tokenizer: ByteBpe) -> tuple[np.ndarray, ...]:
    predicates = (
        _ALWAYS_ENDS.search,
        _MAY_END.search,
        lambda token: token.startswith(" "),
    )
    return tuple(
        np.array([bool(predicate(token)) for token in tokenizer.spellings])
        for predicate in predicates
    )


def _find_sentence_ends(tokenizer: ByteBpe, ids: np.ndarray) -> np.ndarray:
    always_ends, may_end, has_leading_space = (
        mask.take(ids, mode="clip") for mask in _classify_tokens(tokenizer)
    )
    return np.flatnonzero(always_ends[:-1] | (may_end[:-1] & has_leading_space[1:])) + 1


def _find_candidate_splits(
    sentence_ends: np.ndarray, offsets: np.ndarray, rules: SplitRules
) -> tuple[np.ndarray, np.ndarray]:
    """Return all allowed split positions and their penalties."""
    penalties = np.full(offsets[-1] + 1, -1, np.int32)
    penalties[sentence_ends] = rules.sentence_penalty
    penalties[offsets] = 0

    boundaries = np.flatnonzero(penalties >= 0)
    lengths = np.diff(boundaries)
    step = min(rules.truncation_step, rules.sequence_length)
    n_inner_splits = np.where(
        lengths > min(rules.long_sentence, rules.sequence_length),
        (lengths - 1) // step,
        0,
    )
    penalties[
        np.repeat(boundaries[:-1], n_inner_splits) + step * (places(n_inner_splits) + 1)
    ] = rules.truncation_penalty
    positions = np.flatnonzero(penalties >= 0)
    return positions, penalties[positions]


def _build_segments(
    doc_ids: pa.Array,
    ids: np.ndarray,
    offsets: np.ndarray,
    splits: np.ndarray,
    first_seq_id: int,
) -> BatchColumns:
    boundaries = np.union1d(offsets, splits)
    starts = boundaries[:-1]
    doc_indices, seq_indices = (
        np.searchsorted(bounds, starts, side="right") - 1
        for bounds in (offsets, splits)
    )
    return [
        doc_ids.take(doc_indices),
        starts - offsets[doc_indices],
        np.diff(boundaries),
        np.diff(offsets)[doc_indices],
        first_seq_id + seq_indices,
        starts - splits[seq_indices],
        as_binaries(ids, boundaries),
    ]
