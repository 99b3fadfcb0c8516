"""Exact and approximate percent ranks for multiple measures at once.

A row's percent rank is the number of rows in its group whose measure is smaller or null, divided
by the group size minus one; it is 0 in a single-row group and null where the measure is null. Both
operators replace each measure with its percent rank and keep all other columns.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from macropanel.functions.keys import group_key
from macropanel.functions.names import as_columns, exclude_names, quote
from macropanel.operators.joins import join_skewed
from macropanel.operators.ranks import rank_by_slices
from macropanel.operators.reshape import to_wide
from macropanel.operators.search import with_insertion_points
from macropanel.runtime import is_small, materialize

QUANTILES = 255
SKETCH_ACCURACY = 1_000


def percent_ranks(
    df: DataFrame, within: Sequence[str], measures: Sequence[str]
) -> DataFrame:
    """Compute exact percent ranks in groups of any size, preserving all rows including duplicates."""
    id_cols = exclude_names(df.columns, measures)
    # Materialize so that row IDs are stable across passes and retries.
    rows = (
        df
        if is_small(df)
        else materialize(df.withColumn("_row", F.monotonically_increasing_id()))
    )
    if is_small(rows):
        return _percent_ranks_by_windows(rows, id_cols, within, measures)
    return _percent_ranks_by_slices(rows, ["_row", *id_cols], within, measures).drop(
        "_row"
    )


def _percent_ranks_by_slices(
    df: DataFrame,
    id_cols: Sequence[str],
    within: Sequence[str],
    measures: Sequence[str],
) -> DataFrame:
    """Rank all measures together in long format, in two shuffles, without sending a whole group to one task.

    Counting greater-or-equal values does not need nulls, so they are dropped before the shuffle. Only the
    first measure keeps its nulls, which preserves every row and provides the group size.
    """
    long_df = df.select(
        *as_columns(id_cols),
        F.posexplode(F.array(*as_columns(measures))).alias("_measure", "_value"),
    )
    filtered = long_df.filter("_value IS NOT NULL OR _measure = 0")
    ranked = rank_by_slices(filtered, [*within, "_measure"], ["_value"])
    counted = ranked.withColumn(
        "_not_smaller", F.expr("if(_value IS NULL, NULL, group_rows - rows_before)")
    )
    positions = {name: index for index, name in enumerate(measures)}
    wide_df = to_wide(
        counted,
        id_cols,
        "_measure",
        "_not_smaller",
        positions,
        F.max("group_rows").alias("_rows"),
    )
    rank_exprs = (
        f"(_rows - {name}) / greatest(_rows - 1, 1) AS {name}"
        for name in map(quote, measures)
    )
    return wide_df.selectExpr(*map(quote, id_cols), *rank_exprs)


def _percent_ranks_by_windows(
    df: DataFrame,
    id_cols: Sequence[str],
    within: Sequence[str],
    measures: Sequence[str],
) -> DataFrame:
    """Rank with window functions. Each group is sorted in one task, so use only if the whole table fits in one."""
    window = Window.partitionBy(*as_columns(within))
    rank_exprs = (
        F.when(
            measure.isNotNull(), F.percent_rank().over(window.orderBy(measure))
        ).alias(name)
        for name, measure in zip(measures, as_columns(measures), strict=True)
    )
    return df.select(*as_columns(id_cols), *rank_exprs)


def approx_percent_ranks(
    df: DataFrame, within: Sequence[str], measures: Sequence[str]
) -> DataFrame:
    """Approximate percent ranks to within 0.006, without sorting or shuffling the rows.

    Quantiles are computed per group and measure, and each value is located among them by
    binary search. Equal values get equal ranks, and the order of values is preserved.
    """
    rows = materialize(df).withColumn("_group", group_key(within))
    probabilities = ", ".join(
        f"{(step + 0.5) / QUANTILES}D" for step in range(QUANTILES)
    )
    agg_exprs = ["count(*) AS _rows"]
    searches = {}
    rank_exprs = []
    for index, measure in enumerate(measures):
        value_col = quote(measure)
        quantiles_col = f"_grid{index}"
        count_col = f"_filled{index}"
        position_col = f"_below{index}"
        agg_exprs.append(f"count({value_col}) AS {count_col}")
        agg_exprs.append(
            f"percentile_approx({value_col}, array({probabilities}), {SKETCH_ACCURACY}) AS {quantiles_col}"
        )
        searches[position_col] = (quantiles_col, measure)
        num_smaller = (
            f"least(rint({position_col} * {count_col} / {QUANTILES}), {count_col} - 1)"
        )
        rank_exprs.append(
            f"if({value_col} IS NULL, NULL, (_rows - {count_col} + {num_smaller}) / greatest(_rows - 1, 1)) AS {value_col}"
        )

    group_stats = materialize(rows.groupBy("_group").agg(*map(F.expr, agg_exprs)))
    with_positions = with_insertion_points(
        join_skewed(rows, group_stats, ["_group"]), searches, QUANTILES
    )
    return with_positions.selectExpr(
        *map(quote, exclude_names(df.columns, measures)), *rank_exprs
    )
