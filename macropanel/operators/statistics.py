"""Descriptive statistics."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from macropanel.functions.names import as_columns, quote
from macropanel.runtime import small_frame

# 2^14 registers give a standard error of 0.8%.
SKETCH_REGISTER_BITS = 14


def correlations(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute the Pearson `correlation` of each column pair over the rows where both are non-null.

    `pairs` counts those rows. The correlation is null unless both columns vary across them.
    The whole matrix is computed in a single scan.
    """
    pairs = list(enumerate(combinations(sorted(columns), 2)))
    stack_args = ", ".join(
        f"{pair_id}, double({quote(a)}), double({quote(b)})"
        for pair_id, (a, b) in pairs
    )
    points = df.selectExpr(f"stack({len(pairs)}, {stack_args}) AS (cell, x, y)").filter(
        "x IS NOT NULL AND y IS NOT NULL"
    )
    coefficient = F.try_divide(
        F.covar_pop("x", "y"), F.stddev_pop("x") * F.stddev_pop("y")
    )
    clamped = F.when(F.abs(coefficient) > 1, F.signum(coefficient)).otherwise(
        coefficient
    )
    pair_stats = points.groupBy("cell").agg(
        F.count("*").alias("pairs"),
        F.when(F.expr("min(x) < max(x) AND min(y) < max(y)"), clamped).alias(
            "correlation"
        ),
    )
    matrix = small_frame(
        df.sparkSession,
        [(pair_id, *names) for pair_id, names in pairs],
        "cell int, column_a string, column_b string",
    )
    return matrix.join(pair_stats, "cell", "left").fillna({"pairs": 0}).drop("cell")


def approx_distinct_counts(
    df: DataFrame, group_col: str, keys: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Return the exact `row_count` and the approximate distinct count of each key, per group.

    A final row with a null group holds the grand total. It merges the per-group HLL sketches, so
    the table is scanned only once.
    """
    sketches = df.groupBy(group_col).agg(
        F.count("*").alias("row_count"),
        *(
            F.hll_sketch_agg(
                F.xxhash64(*as_columns(key_cols)), SKETCH_REGISTER_BITS
            ).alias(name)
            for name, key_cols in keys.items()
        ),
    )
    grand_total = sketches.agg(
        F.coalesce(F.sum("row_count"), F.lit(0)).alias("row_count"),
        *(F.hll_union_agg(name).alias(name) for name in keys),
    )
    combined = sketches.unionByName(grand_total, allowMissingColumns=True)
    return combined.withColumns({name: F.hll_sketch_estimate(name) for name in keys})
