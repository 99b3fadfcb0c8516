"""Tests for near-duplicate detection: signature statistics and agreement with brute-force clustering."""

import string
from collections import defaultdict
from fractions import Fraction
from itertools import combinations
from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F

from macropanel.llm import circles
from macropanel.llm.components import connected_components
from macropanel.llm.minmax_hash import LshBanding, compute_signatures
from macropanel.llm.near_duplicates import (
    drop_near_duplicates,
    find_near_duplicate_groups,
)
from macropanel.llm.prefix_filter import find_prefix_candidate_groups
from macropanel.runtime import materialize, small_frame
from tests.llm.texts import EDGE_CASE_ROWS, documents, split_words, words
from tests.support.tables import assert_same_rows

_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def _brute_force_clusters(rows, width):
    shingle_sets = []
    for _, text in rows:
        tokens = split_words((text or "").translate(_LOWER))
        shingle_sets.append(
            {
                tuple(tokens[i : i + width])
                for i in range(max(len(tokens) - width + 1, min(len(tokens), 1)))
            }
        )
    component = {doc_id: doc_id for doc_id, _ in rows}
    for ((left_id, _), a), ((right_id, _), b) in combinations(
        zip(rows, shingle_sets), 2
    ):
        if (
            a
            and None not in (left_id, right_id)
            and 100 * len(a & b) >= 80 * len(a | b)
        ):
            min_label, max_label = sorted([component[left_id], component[right_id]])
            component = {
                doc_id: min_label if label == max_label else label
                for doc_id, label in component.items()
            }
    return [
        (doc_id, len(shingles), component[doc_id], component[doc_id] == doc_id)
        for (doc_id, _), shingles in zip(rows, shingle_sets)
    ]


def _apply_random_edits(tokens, num_edits, rng):
    edited = list(tokens)
    for position in rng.sample(range(len(edited)), num_edits):
        edited[position] = f"new{rng.randrange(10**6)}"
    return edited


def _assign_random_ids(texts, seed=0):
    return list(
        zip(
            Random(seed).sample(range(10 * len(texts)), len(texts)),
            map(" ".join, texts),
        )
    )


def _random_pairs(shared, own, count):
    hashes = np.random.default_rng(0).integers(
        0, 2**64, (count, shared + 2 * own), np.uint64
    )
    return list(hashes[:, : shared + own]), list(hashes[:, own:])


def test_minmax_hash_is_unbiased_with_lower_variance_than_minhash():
    left, right = _random_pairs(shared=2, own=1, count=4_000)
    minmax_estimates = (
        compute_signatures(left, 32) == compute_signatures(right, 32)
    ).mean(axis=1)
    minhash_estimates = (compute_signatures(left, 64) == compute_signatures(right, 64))[
        :, :64
    ].mean(axis=1)
    assert minmax_estimates.mean() == pytest.approx(0.5, abs=0.005)
    assert minmax_estimates.var() < 0.8 * minhash_estimates.var()


def test_lsh_false_negative_rate_at_threshold_is_within_target():
    banding, (left, right) = LshBanding.for_threshold(0.8, 6, 0.02), _random_pairs(
        shared=80, own=10, count=5_000
    )
    collisions = banding.buckets(left) == banding.buckets(right)
    assert collisions.mean() == pytest.approx(0.8**6, abs=0.01)
    assert 1 - collisions.any(axis=1).mean() < 0.02


@pytest.mark.usefixtures("large_data")
def test_connected_components_converge_quickly_on_chain_and_star_graphs(spark):
    chain = Random(0).sample(range(300), 300)
    rounds = []
    edges = [sorted(edge, reverse=True) for edge in zip(chain, chain[1:])] + [
        (n, 1_001) for n in range(1_002, 4_000)
    ]
    edges_df = small_frame(
        spark, [*edges, (4_000, 1_000), (4_000, 3_999)], "doc_id long, linked_id long"
    )
    components_df = connected_components(
        edges_df, lambda df: rounds.append(1) or materialize(df)
    )
    assert_same_rows(
        components_df,
        [(n, 0) for n in range(1, 300)] + [(n, 1_000) for n in range(1_001, 4_001)],
    )
    assert len(rounds) < 16


@pytest.mark.usefixtures("large_data")
@pytest.mark.parametrize(("width", "docs_per_tile"), [(2, 4), (5, 128)])
def test_clusters_near_threshold_match_brute_force(spark, width, docs_per_tile):
    rng = Random(1)
    base = words(150, 0)
    chain = [words(200, 1)]
    variants = [
        _apply_random_edits(base, rng.randint(1, 22 // width), rng) for _ in range(70)
    ]
    derived_variants = [
        _apply_random_edits(rng.choice(variants), rng.randint(0, 16 // width), rng)
        for _ in range(30)
    ]
    for _ in range(12):
        chain.append(_apply_random_edits(chain[-1], 16 // width, rng))
    boundary_texts = [
        [f"w{n}" for n in range(size + width - 1)] for size in (63, 80, 100)
    ]
    short_texts = [
        ["Two", "WORDS"],
        ["two", "words"],
        ["words", "two"],
        ["É"],
        ["é"],
        [],
        [],
    ]
    rows = _assign_random_ids(
        variants + derived_variants + chain + boundary_texts + short_texts
    )
    groups_df = find_near_duplicate_groups(
        documents(spark, rows), shingle_words=width, docs_per_tile=docs_per_tile
    )
    assert_same_rows(groups_df, _brute_force_clusters(rows, width))


@pytest.fixture
def compared(monkeypatch):
    """Record how many texts are sent to comparison tiles in each pass over the candidate groups."""
    counts, map_groups = [], circles.map_groups
    monkeypatch.setattr(
        circles,
        "map_groups",
        lambda df, *args: counts.append(df.count()) or map_groups(df, *args),
    )
    return counts


@pytest.mark.parametrize(
    ("edits", "groups"), [(1, 1), (9, 1_500)], ids=["near copies", "one long notice"]
)
def test_large_candidate_group_avoids_all_pairs_comparison(
    spark, compared, edits, groups
):
    rng, base = Random(2), words(120, 0)
    docs_df = documents(
        spark,
        _assign_random_ids(
            [_apply_random_edits(base, edits, rng) for _ in range(1_500)]
        ),
    )
    assert (
        find_near_duplicate_groups(docs_df, shingle_words=2, docs_per_tile=8)
        .filter("kept")
        .count()
        == groups
    )
    assert compared[0] < 38 * 1_500 and sum(compared[1:]) < 1_500


def test_clusters_and_singletons_just_below_threshold_avoid_all_pairs_comparison(
    spark, compared
):
    template = [f"common{n}" for n in range(172)]
    suffixes = ["first"] * 500 + ["second"] * 500 + [f"stray{n}" for n in range(500)]
    texts = [
        template + [f"{suffix}.{i}" for i in range(28)] + [f"own{n}"]
        for n, suffix in enumerate(suffixes)
    ]
    groups_df = find_near_duplicate_groups(
        documents(spark, _assign_random_ids(texts)), shingle_words=2, docs_per_tile=32
    )
    assert groups_df.filter("kept").count() == 502
    assert sum(compared[1:]) < 1_500


@pytest.mark.parametrize("threshold", [Fraction(4, 5), Fraction(1, 2)], ids=str)
def test_prefix_filter_routes_every_cross_component_edge_to_a_tile(spark, threshold):
    rng = Random(3)
    vocabulary = [f"w{n}" for n in range(24)]
    token_sets = [
        (n % 280, rng.sample(vocabulary[: size + 3], size))
        for n in range(320)
        for size in [rng.randint(1, 20)]
    ]
    token_sets.append((token_sets[0][0], token_sets[0][1][::-1]))
    docs_df = documents(
        spark, [(doc_id, " ".join(tokens)) for doc_id, tokens in token_sets]
    )
    component = F.expr("if(doc_id < 100, 0, doc_id) AS component")

    members_df = find_prefix_candidate_groups(
        docs_df.select("*", component), 1, threshold, materialize
    )
    members_with_load_df = materialize(
        members_df.select("*", component, F.lit(0.25).alias("load"))
    )
    tiles_by_doc = defaultdict(set)
    for row in circles._build_cross_component_tiles(
        members_with_load_df, materialize
    ).collect():
        tiles_by_doc[row.doc_id].add(row.tile)
    edges = [
        (left_id, right_id)
        for (left_id, a), (right_id, b) in combinations(token_sets, 2)
        if left_id != right_id
        and max(left_id, right_id) >= 100
        and len({*a} & {*b}) >= threshold * len({*a, *b})
    ]
    assert len(edges) > 500 and all(
        tiles_by_doc[left_id] & tiles_by_doc[right_id] for left_id, right_id in edges
    )


def test_deduplicates_edge_case_rows_and_preserves_columns(odd_docs):
    assert_same_rows(
        find_near_duplicate_groups(odd_docs), _brute_force_clusters(EDGE_CASE_ROWS, 5)
    )
    assert_same_rows(
        drop_near_duplicates(odd_docs), odd_docs.filter("NOT doc_id <=> 13")
    )


def test_empty_input_returns_no_groups(no_docs):
    assert find_near_duplicate_groups(no_docs).collect() == []
