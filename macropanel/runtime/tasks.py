"""Task size limits for stages that buffer most of their input in a hash table or a sort.

Spark partitions scans and shuffles by compressed size. Rows with repetitive keys are about 15x
larger in memory, so a default-sized task holds millions of them. Task sizes do not affect results.
"""

from __future__ import annotations

import math
import threading
from collections.abc import Iterator, Sequence
from contextlib import ExitStack, contextmanager

from pyspark.sql import Column, DataFrame, SparkSession

from macropanel.runtime.scratch import materialize
from macropanel.runtime.session import overridden
from macropanel.runtime.sizing import input_bytes, shuffle_partitions

SCANNED_BYTES_PER_TASK = 16 << 20
SHUFFLED_BYTES_PER_TASK = 8 << 20

# Shuffle data is about twice the size of the same rows in Parquet.
INPUT_BYTES_PER_PARTITION = 4 << 20
MAX_PARTITIONS = 100_000

_lock = threading.Lock()
_active_scopes: list[SparkSession] = []
_changed_settings = ExitStack()


def in_small_tasks(df: DataFrame, row_weight: int = 1) -> DataFrame:
    """Materialize `df` under `small_tasks`, or return it unchanged if its input fits in one small task."""
    size = input_bytes(df)
    if size <= SCANNED_BYTES_PER_TASK:
        return df
    with small_tasks(df.sparkSession, size, row_weight):
        return materialize(df)


def fits_one_task(df: DataFrame) -> bool:
    """Return whether the input of `df` fits in one small task, ignoring sources of unknown size."""
    return input_bytes(df) <= SCANNED_BYTES_PER_TASK


def in_small_partitions(df: DataFrame, keys: Sequence[Column]) -> DataFrame:
    """Repartition `df` by `keys`, deriving the partition count from input size regardless of shuffle compression."""
    return df.repartition(_estimate_partition_count(input_bytes(df)), *keys)


@contextmanager
def small_tasks(spark: SparkSession, size: int, row_weight: int = 1) -> Iterator[None]:
    """Temporarily limit partition sizes so that `size` bytes of input are split across more tasks.

    Settings that are already stricter are preserved. Contexts may overlap across threads; the original
    settings are restored when the last one exits. Task sizes are divided by `row_weight`, the expected
    memory use per row relative to a typical row.
    """
    with _lock:
        if settings := _compute_partition_settings(spark, size, row_weight):
            _changed_settings.enter_context(overridden(spark, settings))
        _active_scopes.append(spark)
    try:
        yield
    finally:
        with _lock:
            _active_scopes.remove(spark)
            if not _active_scopes:
                _changed_settings.close()


def _compute_partition_settings(
    spark: SparkSession, size: int, row_weight: int
) -> dict[str, int]:
    parse_bytes = spark._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes
    limits = {
        "spark.sql.files.maxPartitionBytes": SCANNED_BYTES_PER_TASK // row_weight,
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": SHUFFLED_BYTES_PER_TASK
        // row_weight,
    }
    settings = {
        key: limit
        for key, limit in limits.items()
        if parse_bytes(spark.conf.get(key)) > limit
    }
    num_partitions = _estimate_partition_count(size * row_weight)
    if num_partitions > shuffle_partitions(spark):
        settings["spark.sql.shuffle.partitions"] = num_partitions
        settings["spark.sql.adaptive.coalescePartitions.initialPartitionNum"] = (
            num_partitions
        )
    return settings


def _estimate_partition_count(size: int) -> int:
    return min(math.ceil(size / INPUT_BYTES_PER_PARTITION), MAX_PARTITIONS) or 1
