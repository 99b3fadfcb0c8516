"""Exact summary statistics for a numeric column over groups of any size."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from macropanel.functions.names import as_column, as_columns
from macropanel.operators.ranks import exact_median
from macropanel.runtime import materialize


def describe_values(
    df: DataFrame, group_by: Sequence[str], value_col: str
) -> DataFrame:
    """Return `row_count`, `value_count`, `min`, `max`, `mean`, `stddev` and `median` for each group.

    Only `row_count` includes nulls. The input is scanned once to build a narrow frequency table,
    from which all statistics are derived.
    """
    group_cols = as_columns(group_by)
    counts = materialize(
        df.groupBy(*group_cols, as_column(value_col).alias("_value")).agg(
            F.count("*").alias("_times")
        )
    )
    # Spark has no weighted variance, so bucket by frequency: a bucket needs no weights, and a group has few buckets.
    bucket_stats = counts.groupBy(*group_cols, "_times").agg(
        F.expr("sum(_times) AS _rows"),
        F.expr("count(_value) * _times AS _filled"),
        F.expr("min(_value) AS _min"),
        F.expr("max(_value) AS _max"),
        F.expr("avg(_value) AS _mean"),
        F.expr("var_pop(_value) AS _variance"),
    )
    window = Window.partitionBy(*group_cols)
    mean = F.try_divide(
        F.sum(F.col("_filled") * F.col("_mean")).over(window),
        F.sum("_filled").over(window),
    )
    medians = exact_median(counts, group_by, "_value", "_times")
    sum_of_squares = "sum(_filled * (_variance + pow(_mean - _overall, 2)))"
    return (
        bucket_stats.withColumn("_overall", mean)
        .unionByName(medians, allowMissingColumns=True)
        .groupBy(*group_cols)
        .agg(
            F.expr("sum(_rows) AS row_count"),
            F.expr("sum(_filled) AS value_count"),
            F.expr("min(_min) AS min"),
            F.expr("max(_max) AS max"),
            F.expr("max(_overall) AS mean"),
            F.expr(f"sqrt(try_divide({sum_of_squares}, sum(_filled) - 1)) AS stddev"),
            F.expr("max(median) AS median"),
        )
    )
