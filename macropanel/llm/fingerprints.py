"""Homomorphic fingerprints of a document's paragraph multiset, using built-in Spark functions.

SHA-512 maps each paragraph to a vector of 64 small integers. A fingerprint is the sum of all paragraph
vectors, modulo 2^32 in each lane (based on Bellare and Micciancio's lattice hash, 1997). As a result:

- Documents with the same paragraphs and multiplicities have equal fingerprints, regardless of order.
- A stored fingerprint can be updated incrementally when paragraphs are inserted or deleted.
- Entries are centred on 0, so unrelated vectors are nearly orthogonal, and the dot product of two
  fingerprints estimates how many paragraphs their documents share.

A paragraph is a non-empty line, with no normalization applied. Fingerprints are meant to distinguish
documents, not to resist adversarial collisions.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from macropanel.functions.names import ColumnOrName, as_column

LANES = 64
MODULUS = 1 << 32

_DIGITS_PER_LANE = 8
_LANES_PER_WORD = 4


def with_fingerprint(docs: DataFrame) -> DataFrame:
    """Set `fingerprint` to the hex-encoded fingerprint of `text`. Rows are processed independently."""
    return docs.withColumn("fingerprint", to_hex(fingerprint("text")))


def fingerprint(text: ColumnOrName) -> Column:
    """Compute the fingerprint as signed integer lanes, all 0 if the text is null or has no paragraphs."""
    paragraphs = F.array_remove(
        F.split(F.coalesce(as_column(text).cast("string"), F.lit("")), "\n"), ""
    )
    digests = F.transform(
        F.transform(paragraphs, lambda paragraph: F.sha2(paragraph, 512)), _digest_words
    )

    def add_digest(acc: Column, words: Column) -> Column:
        return F.transform(
            acc, lambda total, lane: total + 2 * _digest_byte(words, lane) - 255
        )

    return F.transform(
        F.aggregate(
            digests, F.array_repeat(F.lit(0).cast("bigint"), LANES), add_digest
        ),
        _wrap_to_int32,
    )


def insert_paragraphs(lanes: ColumnOrName, text: ColumnOrName) -> Column:
    """Return the fingerprint after inserting the paragraphs of `text` anywhere in the document."""
    return F.zip_with(
        as_column(lanes),
        fingerprint(text),
        lambda lane, delta: _wrap_to_int32(lane + delta),
    )


def delete_paragraphs(lanes: ColumnOrName, text: ColumnOrName) -> Column:
    """Return the fingerprint after deleting the paragraphs of `text` from the document."""
    return F.zip_with(
        as_column(lanes),
        fingerprint(text),
        lambda lane, delta: _wrap_to_int32(lane - delta),
    )


def estimate_similarity(left: ColumnOrName, right: ColumnOrName) -> Column:
    """Estimate the Jaccard similarity of two documents' paragraphs from their fingerprints.

    The estimate is the Tanimoto coefficient of the lanes, clamped to a minimum of 0. It is exactly 1
    for equal fingerprints and has a standard error of about 0.07.
    """

    def sum_lanes(term_fn: Callable[[Column, Column], Column]) -> Column:
        terms = F.zip_with(
            *(as_column(lanes).cast("array<double>") for lanes in (left, right)),
            term_fn,
        )
        return F.aggregate(terms, F.lit(0.0), lambda acc, x: acc + x)

    dot = F.greatest(sum_lanes(lambda a, b: a * b), F.lit(0.0))
    sq_dist = sum_lanes(lambda a, b: (a - b) * (a - b))
    return F.when(as_column(left) == as_column(right), 1.0).otherwise(
        dot / (dot + sq_dist)
    )


def to_hex(lanes: ColumnOrName) -> Column:
    """Encode a fingerprint as 512 lowercase hex digits."""
    digits = F.transform(
        as_column(lanes),
        lambda lane: F.lpad(F.hex(F.pmod(lane, MODULUS)), _DIGITS_PER_LANE, "0"),
    )
    return F.lower(F.array_join(digits, ""))


def from_hex(hex_string: ColumnOrName) -> Column:
    """Decode a fingerprint encoded by `to_hex`."""
    lanes = F.regexp_extract_all(
        as_column(hex_string), F.lit(f".{{{_DIGITS_PER_LANE}}}"), 0
    )
    return F.transform(
        lanes, lambda lane: _wrap_to_int32(F.conv(lane, 16, 10).cast("bigint"))
    )


def _digest_words(digest: Column) -> Column:
    width = 2 * _LANES_PER_WORD
    starts = range(1, 2 * LANES, width)
    return F.array(
        *(
            F.conv(F.substring(digest, start, width), 16, 10).cast("bigint")
            for start in starts
        )
    )


def _digest_byte(words: Column, lane: Column) -> Column:
    word = F.get(words, (lane / _LANES_PER_WORD).cast("int"))
    byte_shift = _LANES_PER_WORD - 1 - lane % _LANES_PER_WORD
    return F.call_function("shiftright", word, 8 * byte_shift).bitwiseAND(255)


def _wrap_to_int32(value: Column) -> Column:
    return F.pmod(value + MODULUS // 2, MODULUS) - MODULUS // 2
