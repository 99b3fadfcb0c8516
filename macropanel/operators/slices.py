"""Range partitioning of sorted groups into task-sized slices.

A window function sorts each group in a single task, which fails when a group is a whole year of
the panel or the entire table. The operators in `ranks` and `neighbours` therefore split large
groups at boundary keys sampled from the data, apply windows within each slice, and then adjust for
the other slices. The sample only affects load balancing, never the result.

Null sorts as the smallest value. The input is scanned more than once, so it should be a stored or
materialized table.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from macropanel.functions.keys import group_key, row_salt
from macropanel.functions.names import as_columns
from macropanel.operators.search import with_insertion_points
from macropanel.runtime import shuffle_partitions

SLICES_PER_TASK = 16
MAX_SLICES = 100_000
MIN_ROWS_PER_SLICE = 16

# A key with this many duplicates in the sample takes up about a quarter of a task on its own.
HOT_KEY_MIN_REPEATS = SLICES_PER_TASK // 4


@dataclass(frozen=True)
class SlicedRows:
    """Rows with their slice assignments, and a flag indicating whether hot keys were detected.

    `rows` has these additional columns:

    - `_group`: the `group_key` of the grouping columns.
    - `_slice`: the slice index within the group, or null for a small group with no boundaries.
    - `_cut_before`: the key of the last row before the slice, or null in a group's first slice.
    - `_salt`: positive for rows equal to their slice's end boundary, to spread them across tasks.
    """

    rows: DataFrame
    has_hot_keys: bool


def assign_slices(
    df: DataFrame,
    partition_by: Sequence[str],
    order_by: Sequence[str],
    *,
    descending: bool = False,
) -> SlicedRows:
    """Sample slice boundaries and assign each row to a slice of its group, without shuffling the input.

    The boundaries are broadcast: there are at most about `MAX_SLICES`, regardless of input size.
    """
    spark = df.sparkSession
    group_id = group_key(partition_by)
    sort_key = F.struct(*as_columns(order_by))
    target_slices = min(SLICES_PER_TASK * shuffle_partitions(spark), MAX_SLICES)
    sample_df = (
        df.sample(
            min(target_slices / max(df.count(), 1), 1 / MIN_ROWS_PER_SLICE), seed=0
        )
        .groupBy(*as_columns(partition_by))
        .agg(
            F.sort_array(F.collect_set(sort_key), asc=not descending).alias("_cuts"),
            F.count("*").alias("_draws"),
        )
        .select(
            group_id.alias("_group"),
            "_cuts",
            "_draws",
            F.expr("_draws - size(_cuts) AS _repeats"),
        )
    )
    # Collect the boundaries to the driver so that every scan and task retry uses the same ones.
    sample_arrow = sample_df.toArrow()
    boundaries = spark.createDataFrame(sample_arrow, sample_df.schema).select(
        "_group", "_cuts"
    )

    joined = df.withColumns({"_group": group_id, "_key": sort_key}).join(
        F.broadcast(boundaries), "_group", "left"
    )
    max_boundaries = max(sample_arrow["_draws"].to_pylist(), default=0)
    indexed = with_insertion_points(
        joined, {"_at": ("_cuts", "_key")}, max_boundaries, descending=descending
    )
    # The salt blocks predicate pushdown, which stops Spark from inlining the binary search into filters.
    salt = F.pmod(row_salt(df), F.lit(target_slices)) + 1
    sliced = indexed.select(
        F.expr("* EXCEPT (_cuts, _key, _at)"),
        F.expr("if(_cuts IS NULL, NULL, _at) AS _slice"),
        F.expr("get(_cuts, _at - 1) AS _cut_before"),
        F.when(F.expr("_key <=> get(_cuts, _at)"), salt).otherwise(0).alias("_salt"),
    )
    return SlicedRows(
        sliced,
        max(sample_arrow["_repeats"].to_pylist(), default=0) >= HOT_KEY_MIN_REPEATS,
    )
