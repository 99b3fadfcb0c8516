"""Skew-aware joins and repartitioning, for tables where a few hot keys may account for many of the rows."""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from macropanel.functions.keys import row_salt
from macropanel.functions.names import as_column, as_columns, quote
from macropanel.runtime import (
    estimated_bytes,
    fits_one_task,
    in_small_partitions,
    input_bytes,
    is_small,
    materialize,
    shuffle_partitions,
    small_frame,
    small_tasks,
)

SAMPLED_SHARE = 0.01
MIN_SIGHTINGS = 2
PARTS_PER_TASK = 4

# Use a hash join if the facts are at least this many times the lookup's size. Hash tables cannot spill, so keep them small.
MIN_FACTS_PER_LOOKUP = 3
HASHED_BYTES_PER_TASK = 8 << 20

JoinType = Literal["inner", "left", "left_semi", "left_anti"]


def join_skewed(
    facts: DataFrame, lookup: DataFrame, keys: Sequence[str], how: JoinType = "inner"
) -> DataFrame:
    """Return the same rows as `facts.join(lookup, keys, how)`, salting hot keys to spread them across tasks.

    A small lookup uses a plain join, as Spark broadcasts it and does not shuffle `facts`.
    Otherwise hot keys are detected by sampling `facts`. Their fact rows are salted in proportion to the
    key's frequency, and their lookup rows are replicated for each salt; all other keys join as usual.
    If `facts` is much larger than the lookup, a shuffle hash join avoids sorting it.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(
            f"A {how!r} join would return copies of unmatched lookup rows."
        )
    keys = list(keys)
    if is_small(lookup):
        return facts.join(lookup, keys, how)

    key_schema = (
        facts.select(*as_columns(keys)).union(lookup.select(*as_columns(keys))).schema
    )
    key_hash = F.xxhash64(
        *(as_column(field.name).cast(field.dataType) for field in key_schema)
    )
    hot_keys = _find_hot_keys(facts, key_hash)
    num_partitions = _estimate_hash_partitions(facts, lookup)
    if not hot_keys:
        return facts.join(
            _prepare_hash_build_side(lookup, keys, num_partitions), keys, how
        )

    salt_counts = F.broadcast(
        small_frame(facts.sparkSession, hot_keys.items(), "_hash bigint, _salts int")
    )
    salted_facts, salted_lookup = (
        side.join(salt_counts, key_hash == F.col("_hash"), "left")
        for side in (facts, lookup)
    )
    num_salts = F.coalesce("_salts", F.lit(1))
    salted_facts = salted_facts.withColumn(
        "_salt", F.pmod(row_salt(facts), num_salts).cast("int")
    ).drop(*salt_counts.columns)
    salted_lookup = salted_lookup.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), num_salts - 1))
    ).drop(*salt_counts.columns)
    salted_keys = [*keys, "_salt"]
    return salted_facts.join(
        _prepare_hash_build_side(salted_lookup, salted_keys, num_partitions),
        salted_keys,
        how,
    ).drop("_salt")


def repartition_skewed(
    df: DataFrame, keys: Sequence[str], pre_aggregate: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Repartition `df` by `keys` into small partitions, so that finer groupings need no further shuffle.

    Use this when map-side aggregation would only buffer rows without reducing them. Keys that sampling finds
    too large for one partition first go through `pre_aggregate`, which must return few rows and not change
    downstream results. A table that fits in one task is returned unchanged.
    """
    if fits_one_task(df):
        return df
    key_hash = F.xxhash64(*as_columns(keys))
    with small_tasks(df.sparkSession, input_bytes(df)):
        hot_hashes = [
            hash_value
            for hash_value, num_salts in _find_hot_keys(df, key_hash).items()
            if num_salts > PARTS_PER_TASK
        ]
    if hot_hashes:
        is_hot = key_hash.isin(hot_hashes)
        df = df.filter(~is_hot).unionByName(pre_aggregate(df.filter(is_hot)))
    return in_small_partitions(df, as_columns(keys))


def with_known_key(
    facts: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    *,
    seen: DataFrame | None = None,
) -> DataFrame:
    """Return the fact rows whose key exists in `lookup` (a semi join).

    A large `lookup` requires an extra pass over the fact keys. If `facts` is expensive to compute, pass
    a cheaper table containing a superset of its keys as `seen`.
    """
    return _filter_by_membership(
        facts,
        lookup,
        facts if seen is None else seen,
        list(keys),
        "left_semi",
        "left_anti",
    )


def with_unknown_key(
    facts: DataFrame, lookup: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the fact rows whose key is not in `lookup` (an anti join), excluding keys that contain a null."""
    return _filter_by_membership(
        facts, lookup, facts, list(keys), "left_anti", "left_semi"
    )


def _filter_by_membership(
    facts: DataFrame,
    lookup: DataFrame,
    seen: DataFrame,
    keys: list[str],
    how: JoinType,
    inverse_how: JoinType,
) -> DataFrame:
    """Join against the known keys if they can be broadcast, otherwise against the unknown keys, which are usually few."""
    non_null_facts, seen = (
        df.dropna(subset=[quote(key) for key in keys]) for df in (facts, seen)
    )
    key_cols = as_columns(keys)
    known_keys = lookup.select(*key_cols).distinct()
    if is_small(known_keys):
        return non_null_facts.join(known_keys, keys, how)

    # Avoid an anti join here: Spark would push it below the aggregation and shuffle every row of a hot key.
    flagged_keys = seen.select(*key_cols, F.lit(False).alias("_is_known")).union(
        lookup.select(*key_cols, F.lit(True))
    )
    unknown_keys = (
        flagged_keys.groupBy(*key_cols)
        .agg(F.bool_or("_is_known").alias("_is_known"))
        .filter("NOT _is_known")
    )
    return join_skewed(
        non_null_facts, materialize(unknown_keys.select(*key_cols)), keys, inverse_how
    )


def _estimate_hash_partitions(facts: DataFrame, lookup: DataFrame) -> int:
    """Return the minimum partition count for a shuffle hash join, or 0 if a sort-merge join is preferable."""
    lookup_bytes = estimated_bytes(lookup)
    return (
        math.ceil(lookup_bytes / HASHED_BYTES_PER_TASK)
        if lookup_bytes * MIN_FACTS_PER_LOOKUP <= input_bytes(facts)
        else 0
    )


def _prepare_hash_build_side(
    lookup: DataFrame, keys: list[str], num_partitions: int
) -> DataFrame:
    """Prepare `lookup` as the hash join's build side. An explicit partition count stops Spark from coalescing."""
    if num_partitions > 1:
        lookup = lookup.repartition(
            max(num_partitions, shuffle_partitions(lookup.sparkSession)),
            *as_columns(keys),
        )
    return lookup.hint("shuffle_hash") if num_partitions else lookup


def _find_hot_keys(facts: DataFrame, key_hash: Column) -> dict[int, int]:
    """Map each hot key's hash to the number of salt buckets it needs. A key is hot if it exceeds one bucket.

    There are `PARTS_PER_TASK` buckets per shuffle partition, and always fewer hot keys than buckets.
    A hot key missed by the sample only makes the join less balanced.
    """
    num_buckets = PARTS_PER_TASK * shuffle_partitions(facts.sparkSession)
    counts = (
        facts.select(key_hash.alias("hash"))
        .sample(SAMPLED_SHARE, seed=0)
        .rollup("hash")
        .count()
    )
    top_counts = dict(
        counts.filter(F.col("count") >= MIN_SIGHTINGS)
        .orderBy(F.desc("count"))
        .limit(num_buckets + 1)
        .collect()
    )
    total = top_counts.pop(None, 0)
    return {
        hash_value: math.ceil(num_buckets * count / total)
        for hash_value, count in top_counts.items()
        if num_buckets * count > total
    }
