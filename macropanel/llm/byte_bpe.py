"""Batched byte-level BPE that produces the same token IDs as the `tokenizers` library.

The library spends most of its time on pre-tokenization and offset tracking. This module pre-tokenizes
a whole batch with vectorized operations and passes only the distinct pre-tokens to the library's model.
"""

from __future__ import annotations

import re
from functools import cached_property, lru_cache
from itertools import batched, chain, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer, pre_tokenizers

from macropanel.llm.ragged import as_binaries, flat_bytes
from macropanel.llm.words import apply_byte_table

REMEMBERED_PRE_TOKENS = 600_000
PRE_TOKENS_PER_CALL = 32
ID_TYPE = np.dtype("<u4")

_UNSEEN, _LETTER, _NUMBER, _OTHER, _SPACE = range(5)
# English contraction suffixes that the byte-level split pattern keeps attached to their apostrophe.
_CONTRACTION = re.compile(rb"'(?:s|t|re|ve|m|ll|d)")

# A byte-level vocabulary maps visible Latin-1 bytes to themselves and the rest to code points from U+0100.
_INVISIBLE_BYTES = [
    byte for byte in range(256) if byte == 0x20 or not chr(byte).isprintable()
]
_SPELLING = [
    256 + _INVISIBLE_BYTES.index(byte) if byte in _INVISIBLE_BYTES else byte
    for byte in range(256)
]
# Separates pre-tokens within one call. This byte never occurs in UTF-8, so no merge involves it.
_GAP = b"\xff"


class ByteBpe:
    """A byte-level BPE tokenizer. Special-token strings in the input are encoded as those tokens."""

    def __init__(self, definition: bytes):
        self._library = Tokenizer.from_buffer(definition)
        pre_tokenizer = self._library.pre_tokenizer
        added_tokens = self._library.get_added_tokens_decoder()
        if (
            self._library.normalizer is not None
            or not isinstance(pre_tokenizer, pre_tokenizers.ByteLevel)
            or pre_tokenizer.add_prefix_space
            or not pre_tokenizer.use_regex
            or any(
                token.lstrip or token.rstrip or token.single_word
                for token in added_tokens.values()
            )
        ):
            raise ValueError(
                "The tokenizer must split by the plain byte-level pattern, without normalising."
            )
        self.size = self._library.get_vocab_size()
        self._model = Tokenizer(self._library.model)
        self._gap_id = self._library.token_to_id(_bytes_to_unicode(_GAP))
        self._special_ids = {
            token.content.encode(): token_id for token_id, token in added_tokens.items()
        }
        longest_first = sorted(self._special_ids, key=len, reverse=True)
        self._special = re.compile(b"|".join(map(re.escape, longest_first)) or b"(?!)")
        self._kinds = np.full(0x110000, _UNSEEN, np.uint8)
        self._remembered: dict[bytes, bytes] = {}

    @cached_property
    def spellings(self) -> list[str]:
        """The decoded text of each token ID. Incomplete UTF-8 sequences appear as U+FFFD."""
        return [
            self._library.decode([token_id], skip_special_tokens=False)
            for token_id in range(self.size)
        ]

    def pre_tokens(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Return all pre-tokens as bytes, with per-text offsets. BPE merges never cross pre-token boundaries."""
        data, text_offsets = flat_bytes(texts)
        raw_bytes = data.tobytes()
        boundaries = text_offsets.tolist()
        special_spans = [
            match.span()
            for span in pairwise(boundaries)
            for match in self._special.finditer(raw_bytes, *span)
        ]
        is_hard_boundary = np.zeros(len(data) + 1, bool)
        is_hard_boundary[
            boundaries + [offset for span in special_spans for offset in span]
        ] = True

        char_classes = self._byte_kinds(data)
        is_start = is_hard_boundary.copy()
        is_start[1:-1] |= char_classes[1:] != char_classes[:-1]
        # Split off the last character of a whitespace run. If it is a plain space, attach it to the next pre-token.
        last_whitespace = np.flatnonzero(
            (char_classes == _SPACE) & is_start[1:] & ~is_hard_boundary[1:]
        )
        is_start[last_whitespace + 1] = data[last_whitespace] != 0x20
        while (is_continuation := data[last_whitespace] & 0xC0 == 0x80).any():
            last_whitespace -= is_continuation
        is_start[last_whitespace] = True

        for start, end in (match.span() for match in _CONTRACTION.finditer(raw_bytes)):
            if is_start[start] and not (
                is_hard_boundary[start + 1] or is_hard_boundary[end - 1]
            ):
                is_start[start + 1], is_start[end] = False, True
        for start, end in special_spans:
            is_start[start + 1 : end] = False
        starts = np.flatnonzero(is_start)
        return as_binaries(data, starts), np.searchsorted(starts, text_offsets)

    def count_pieces(self, pre_tokens: pa.Array) -> list[int]:
        """Return the number of BPE tokens in each pre-token."""
        tokenize = self._library.model.tokenize
        return [
            (
                1
                if pre_token in self._special_ids
                else len(tokenize(_bytes_to_unicode(pre_token)))
            )
            for pre_token in pre_tokens.to_numpy(zero_copy_only=False)
        ]

    def encode(self, texts: pa.Array, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token IDs, with `end_id` appended to each text, and per-text offsets."""
        pre_tokens, text_offsets = self.pre_tokens(texts)
        dict_encoded = pre_tokens.dictionary_encode()
        packed, byte_offsets = flat_bytes(
            self._packed_ids(dict_encoded.dictionary).take(dict_encoded.indices)
        )
        id_offsets = byte_offsets[text_offsets] // ID_TYPE.itemsize
        return np.insert(
            packed.view(ID_TYPE), id_offsets[1:], end_id
        ), id_offsets + np.arange(len(id_offsets))

    def _packed_ids(self, distinct_pre_tokens: pa.Array) -> pa.Array:
        """Return each pre-token's token IDs packed as bytes, using the cache where possible."""
        if not 0 < len(self._remembered) < REMEMBERED_PRE_TOKENS:
            self._remembered = {
                token: token_id.to_bytes(4, "little")
                for token, token_id in self._special_ids.items()
            }
        pre_tokens = distinct_pre_tokens.to_numpy(zero_copy_only=False)
        cached_ids = pa.array(
            list(map(self._remembered.get, pre_tokens)), pa.large_binary()
        )
        cache_misses = pre_tokens[
            cached_ids.is_null().to_numpy(zero_copy_only=False)
        ].tolist()
        new_ids = self._merge(cache_misses)
        self._remembered.update(
            zip(cache_misses, new_ids.to_numpy(zero_copy_only=False), strict=True)
        )
        return pc.replace_with_mask(cached_ids, cached_ids.is_null(), new_ids)

    def _merge(self, pre_tokens: list[bytes]) -> pa.Array:
        inputs = [
            _bytes_to_unicode(_GAP.join(chunk) + _GAP)
            for chunk in batched(pre_tokens, PRE_TOKENS_PER_CALL)
        ]
        encodings = (self._model.encode_batch_fast([text])[0].ids for text in inputs)
        ids = np.fromiter(chain.from_iterable(encodings), ID_TYPE)
        sep_indices = np.flatnonzero(ids == self._gap_id)
        return as_binaries(
            np.delete(ids, sep_indices),
            np.append(0, sep_indices - np.arange(len(sep_indices))),
        )

    def _byte_kinds(self, data: np.ndarray) -> np.ndarray:
        """Map each byte to the class of the character it belongs to."""
        char_classes = apply_byte_table(self._character_kinds(np.arange(256)), data)
        non_ascii = np.flatnonzero(data >= 0x80)
        code_points = np.frombuffer(
            data[non_ascii].tobytes().decode().encode("utf-32-le"), "<u4"
        )
        char_classes[non_ascii] = np.repeat(
            self._character_kinds(code_points),
            2 + (code_points >= 0x800) + (code_points >= 0x10000),
        )
        return char_classes

    def _character_kinds(self, code_points: np.ndarray) -> np.ndarray:
        """Classify code points, probing the library for unseen ones as its Unicode version may differ from Python's."""
        split = self._library.pre_tokenizer.pre_tokenize_str
        probes = {_LETTER: "a", _NUMBER: "1", _OTHER: "!"}
        for code_point in np.unique(
            code_points[self._kinds[code_points] == _UNSEEN]
        ).tolist():
            matches = (
                char_class
                for char_class, probe in probes.items()
                if len(split(probe + chr(code_point))) == 1
            )
            self._kinds[code_point] = next(matches, _SPACE)
        return self._kinds[code_points]


@lru_cache(maxsize=1)
def load_byte_bpe(definition: bytes) -> ByteBpe:
    """Load a tokenizer from file contents. Each worker reuses the instance and its caches across tasks."""
    return ByteBpe(definition)


def _bytes_to_unicode(data: bytes) -> str:
    return data.decode("latin-1").translate(_SPELLING)
