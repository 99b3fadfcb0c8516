"""Exact ranks and medians over groups of any size. See `slices` for the partitioning strategy."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from macropanel.functions.keys import with_hash_prefix
from macropanel.functions.names import as_column, as_columns, quote
from macropanel.operators.slices import assign_slices
from macropanel.runtime import is_small


def with_rows_before(
    df: DataFrame, partition_by: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Add `rows_before` (the number of strictly smaller rows in the group) and `group_rows` (the group size).

    `rows_before + 1` equals SQL's `rank()`, and `rows_before / (group_rows - 1)` equals `percent_rank()`.
    """
    if is_small(df):
        return _rank_by_window(df, partition_by, order_by)
    return rank_by_slices(df, partition_by, order_by)


def rank_by_slices(
    df: DataFrame, partition_by: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Compute `with_rows_before` for large inputs: rank within each subslice, then add the subslice's row offset.

    Rows equal to a slice boundary all tie, so they can be salted across tasks.
    """
    subslices = _assign_subslices(df, partition_by, order_by, F.count("*"))
    return _rank_by_window(
        subslices, [*partition_by, "_piece", "_salt"], order_by
    ).selectExpr(
        *map(quote, df.columns),
        "coalesce(_start, 0) + rows_before AS rows_before",
        "coalesce(_total, group_rows) AS group_rows",
    )


def exact_median(
    df: DataFrame,
    partition_by: Sequence[str],
    value_col: str,
    count_col: str | None = None,
) -> DataFrame:
    """Return the `median` of each group's non-null values, optionally weighted by the frequencies in `count_col`.

    Groups with only nulls are omitted. For a sliced group, only the distinct values of the subslices
    containing the middle rows are shuffled.
    """
    group_cols = as_columns(partition_by)
    value = as_column(value_col)
    weighted = df.select(
        *group_cols,
        value,
        (as_column(count_col) if count_col else F.lit(1)).alias("_times"),
    )
    subslices = _assign_subslices(
        weighted.filter(value.isNotNull()), partition_by, [value_col], F.sum("_times")
    )
    candidates = (
        subslices.filter(
            "_piece IS NULL OR (_start <= _total div 2 AND _start + _size > (_total - 1) div 2)"
        )
        .groupBy(*group_cols, "_piece", "_start", "_total", value)
        .agg(F.sum("_times").alias("_times"))
    )
    window = Window.partitionBy(*group_cols, "_piece")
    ranked = candidates.withColumns(
        {
            "_before": F.zeroifnull("_start")
            + F.sum("_times").over(window.orderBy(value))
            - F.col("_times"),
            "_total": F.coalesce("_total", F.sum("_times").over(window)),
        }
    )
    lower = F.max(F.when(F.expr("_before <= (_total - 1) div 2"), value))
    upper = F.max(F.when(F.expr("_before <= _total div 2"), value))
    return ranked.groupBy(*group_cols).agg((lower / 2 + upper / 2).alias("median"))


def _assign_subslices(
    df: DataFrame, partition_by: Sequence[str], order_by: Sequence[str], size: Column
) -> DataFrame:
    """Add each row's subslice ID (`_piece`), the subslice's `_start` and `_size`, and the group's `_total`.

    All four are null for unsliced groups. Each slice has two subslices: rows below its boundary and
    rows equal to it. A hot key that could overload a task is almost certain to be sampled as a
    boundary, and so gets its own subslice.
    """
    subslices = assign_slices(df, partition_by, order_by).rows.selectExpr(
        "*", "2 * _slice + int(_salt > 0) AS _piece"
    )
    sizes = (
        subslices.filter("_piece IS NOT NULL")
        .groupBy("_group", "_piece")
        .agg(size.alias("_size"))
    )
    offsets = sizes.selectExpr(
        "*",
        "sum(_size) OVER (PARTITION BY _group ORDER BY _piece) - _size AS _start",
        "sum(_size) OVER (PARTITION BY _group) AS _total",
    )
    # With at most three subslices per boundary, the offsets are as safe to broadcast as the boundaries.
    return subslices.join(F.broadcast(offsets), ["_group", "_piece"], "left")


def _rank_by_window(
    df: DataFrame, partition_by: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    window = Window.partitionBy(*with_hash_prefix(partition_by)).orderBy(
        *as_columns(order_by)
    )
    unbounded_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    rows_before = F.rank().over(window).cast("bigint") - 1
    return df.withColumns(
        {"rows_before": rows_before, "group_rows": F.count("*").over(unbounded_window)}
    )
