"""Key-based deduplication and change detection."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from macropanel.functions.keys import with_hash_prefix
from macropanel.functions.names import ColumnOrName, as_columns, exclude_names
from macropanel.operators.joins import repartition_skewed
from macropanel.runtime import fits_one_task, in_small_tasks, input_bytes, small_tasks

# A map-side sort before the shuffle is worthwhile if a task averages at least this many rows per key.
MIN_ROWS_PER_KEY = 2


def deduplicate(
    df: DataFrame,
    keys: Sequence[ColumnOrName],
    order_by: Sequence[ColumnOrName],
    *,
    together: Sequence[str] = (),
) -> DataFrame:
    """Keep the first row per key according to `order_by`. Null is treated as a regular key value.

    Spark keeps only each task's first row per key before the shuffle, so hot keys do not cause skew.
    This sorts all rows, so a large table is processed eagerly, in tasks of bounded size.

    `together` optionally names a subset of `keys` whose groups have few distinct keys and similar rows,
    such as the years of a series. If map-side deduplication would drop few rows, all but the hot groups
    are shuffled whole and unsorted, which compresses much better. The result is the same either way.
    """
    window = Window.partitionBy(*with_hash_prefix(keys)).orderBy(*as_columns(order_by))

    def keep_first_per_key(rows: DataFrame) -> DataFrame:
        return (
            rows.withColumn("_place", F.row_number().over(window))
            .filter("_place = 1")
            .drop("_place")
        )

    if together and not fits_one_task(df) and not _keys_repeat_within_tasks(df, keys):
        df = repartition_skewed(df, together, keep_first_per_key)
    return in_small_tasks(keep_first_per_key(df))


def merge_actions(
    target: DataFrame, source: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the `action` per key that makes `target` match `source`, along with the resulting values.

    The action is 'insert', 'update', 'delete' or 'unchanged'; deleted keys have null values. Keys must
    be unique in both tables. Key and value comparisons are null-safe.
    """
    key = F.struct(*as_columns(keys))
    values = F.struct(*as_columns(exclude_names(source.columns, keys)))
    old = target.select(key.alias("_key"), values.alias("_old"))
    new = source.select(key.alias("_key"), values.alias("_new"))
    action = (
        F.when(F.col("_old").isNull(), "insert")
        .when(F.col("_new").isNull(), "delete")
        .when(F.col("_old") != F.col("_new"), "update")
        .otherwise("unchanged")
    )
    return old.join(new, "_key", "full").select(
        "_key.*", action.alias("action"), "_new.*"
    )


def _keys_repeat_within_tasks(df: DataFrame, keys: Sequence[ColumnOrName]) -> bool:
    """Return whether keys typically repeat within a scan task, as when each task reads many small loads."""
    task_key_hash = F.xxhash64(F.spark_partition_id(), *as_columns(keys)).alias("key")
    with small_tasks(df.sparkSession, input_bytes(df)):
        row_count, distinct_count = (
            df.select(task_key_hash)
            .agg(F.count("*"), F.approx_count_distinct("key"))
            .first()
        )
    return row_count >= MIN_ROWS_PER_KEY * distinct_count
