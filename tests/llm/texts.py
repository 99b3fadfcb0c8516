"""Test documents. All words, insults, junk text and pages in this directory are synthetic."""

from __future__ import annotations

import re
from collections.abc import Iterable
from random import Random

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from macropanel.runtime import small_frame

# Names the operators use for output or intermediate columns.
CLASHING_NAMES = (
    "row",
    "carried",
    "argument_0",
    "others",
    "blocks",
    "id_range",
    "_cuts",
    "_salt",
    "key",
    "label",
    "tile",
    "linked_id",
    "n_words",
    "n_bytes",
    "kept",
    "ids",
    "start",
    "a.b",
)

_SYLLABLES = (
    "ba be bi do du fa fé gi ka ko la lu mä mi no nu pe ra ro sa su ta ti vo".split()
)


def words(count: int, seed: int) -> list[str]:
    random = Random(seed)
    return [
        "".join(random.choices(_SYLLABLES, k=random.randint(1, 4)))
        for _ in range(count)
    ]


def make_prose(word_count: int, seed: int) -> str:
    """Generate text with about twelve words per sentence and four sentences per paragraph."""
    random = Random(seed)
    separators = random.choices([" ", ", ", ". ", ".\n"], [40, 4, 3, 1], k=word_count)
    return "".join(
        word + separator for word, separator in zip(words(word_count, seed), separators)
    ).rstrip()


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def unpack_ids(packed: bytes) -> list[int]:
    return np.frombuffer(packed, "<u4").tolist()


def documents(spark, rows: Iterable[tuple[int | None, str | None]]) -> DataFrame:
    return small_frame(spark, rows, "doc_id long, text string")


def with_clashing_columns(docs: DataFrame) -> DataFrame:
    return docs.select("*", *(F.lit("mine").alias(name) for name in CLASHING_NAMES))


EDGE_CASE_ROWS = [
    (5, None),
    (3, ""),
    (-(2**63), " \t\n\x0b\x0c\r "),
    (2**63 - 1, "one"),
    (
        8,
        "It's  a dog's　 life:\r\n\n  日本語 \U0001f600\x00 12,5% <|endoftext|> ▁ END\n",
    ),
    (None, make_prose(70, 1)),
    (None, make_prose(70, 1)),
    (11, make_prose(80, 2)),
    (11, make_prose(80, 2)),
    (12, make_prose(60, 3)),
    (12, make_prose(90, 4)),
    (13, make_prose(90, 4)),
    (20, make_prose(170_000, 5)),
    (21, "a" * 30_000),
    (22, "again " * 3_000),
]
