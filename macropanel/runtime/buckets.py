"""Bucket intermediate results so repeated joins on the same key do not reshuffle them."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame

from macropanel.runtime.scratch import allocate_scratch_folder
from macropanel.runtime.sizing import shuffle_partitions


def materialize_bucketed(df: DataFrame, key: str) -> DataFrame:
    """Materialize `df` with one sorted bucket per shuffle partition. `key` must not be skewed.

    Bucketing requires a catalog table, so the result is temporarily registered as one.
    """
    spark = df.sparkSession
    table_name = f"macropanel_{uuid.uuid4().hex}"
    num_buckets = shuffle_partitions(spark)
    writer = (
        df.repartition(num_buckets, key).write.bucketBy(num_buckets, key).sortBy(key)
    )
    writer.saveAsTable(
        table_name, format="parquet", path=allocate_scratch_folder(spark)
    )
    try:
        return spark.table(table_name)
    finally:
        spark.sql(f"DROP TABLE {table_name}")
