"""Lag and lead over groups of any size; see `slices` for the algorithm."""

from __future__ import annotations

from collections.abc import Sequence
from typing import Literal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from macropanel.functions.keys import with_hash_prefix
from macropanel.functions.names import as_columns
from macropanel.operators.series import repeat_rows
from macropanel.operators.slices import assign_slices
from macropanel.runtime import materialize


def with_neighbour(
    df: DataFrame,
    partition_by: Sequence[str],
    order_by: Sequence[str],
    direction: Literal["previous", "next"],
) -> DataFrame:
    """Return each row's key columns and a `neighbour` struct with the adjacent row's `order_by` values.

    `neighbour` is null at the edge of a group. Slice boundaries are keys of actual rows, so the
    neighbour across a boundary is the boundary itself and one shuffle is enough. For a hot key, only
    one row is sorted; its duplicates are counted and get their own values as `neighbour`.
    """
    keys = as_columns([*partition_by, *order_by])
    order_cols = as_columns(order_by)
    descending = direction == "next"
    sliced = assign_slices(
        df.select(*keys), partition_by, order_by, descending=descending
    )
    slice_window = Window.partitionBy(*with_hash_prefix([*partition_by, "_slice"]))
    window = slice_window.orderBy(
        *(column.desc() if descending else column for column in order_cols)
    )
    neighbour = F.coalesce(
        F.lag(F.struct(*order_cols)).over(window), "_cut_before"
    ).alias("neighbour")
    if not sliced.has_hot_keys:
        return sliced.rows.select(*keys, neighbour)

    slice_cols = [*keys, "_slice", "_cut_before"]
    hot_key_counts = materialize(
        sliced.rows.filter("_salt > 0")
        .groupBy(*slice_cols)
        .agg((F.count("*") - 1).alias("_copies"))
    )
    to_sort = (
        sliced.rows.filter("_salt = 0")
        .select(*slice_cols)
        .union(hot_key_counts.select(*slice_cols))
    )
    duplicates = repeat_rows(hot_key_counts, "_copies", "_copy").select(
        *keys, F.struct(*order_cols)
    )
    return to_sort.select(*keys, neighbour).union(duplicates)
