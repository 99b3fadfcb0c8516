"""Helpers for choosing an execution strategy based on data and cluster size."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from macropanel.runtime.scratch import materialize


def is_small(df: DataFrame) -> bool:
    """Return whether `df` is small enough to broadcast, and so fits in one task. Does not trigger a job.

    Compares Spark's file-based size estimate with `spark.sql.autoBroadcastJoinThreshold`.
    A threshold of -1 makes this always false, so every operator uses its large-input strategy.
    """
    threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return estimated_bytes(df) <= threshold


def estimated_bytes(df: DataFrame) -> int:
    """Return Spark's estimate of the stored size of `df`. Greatly overestimates joins and sources of unknown size."""
    return df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()


def input_bytes(df: DataFrame) -> int:
    """Return the total stored size of the source tables of `df`, excluding those of unknown size."""
    default_size = (
        df.sparkSession._jsparkSession.sessionState().conf().defaultSizeInBytes()
    )
    leaves = df._jdf.queryExecution().optimizedPlan().collectLeaves()
    sizes = (leaves.apply(i).stats().sizeInBytes() for i in range(leaves.size()))
    return sum(size for size in sizes if size < default_size)


def materialize_if_large(df: DataFrame) -> DataFrame:
    """Materialize `df` if it is large, for operators that scan small inputs once but large inputs repeatedly."""
    return df if is_small(df) else materialize(df)


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's initial number of shuffle partitions."""
    initial_partitions = spark.conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    return int(initial_partitions or spark.conf.get("spark.sql.shuffle.partitions"))


def spread(df: DataFrame, key: str) -> DataFrame:
    """Repartition a file scan with too few splits so that expensive parsing uses all cores.

    A scan with enough partitions is returned unchanged to avoid a shuffle.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df
        if df.rdd.getNumPartitions() * 2 > parallelism
        else df.repartition(parallelism, key)
    )
