"""Run vectorized functions inside Spark tasks on size-bounded Arrow batches."""

from __future__ import annotations

import io
import weakref
import zipfile
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import groupby, pairwise
from pathlib import Path
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

import macropanel
from macropanel.functions.names import as_columns, exclude_names
from macropanel.llm.ragged import run_offsets
from macropanel.runtime import fresh_folder
from macropanel.runtime.files import resolve_hadoop_path

# Intermediate arrays take about 20x the batch size, so keep batches small for CPU cache locality.
BATCH_BYTES = 1 << 20

BatchColumns = Sequence[Any]

_contexts_with_package: weakref.WeakSet = weakref.WeakSet()


def text_or_empty(column_name: str = "text") -> Column:
    """Cast the column to string and replace nulls with empty strings."""
    return F.coalesce(F.col(column_name).cast("string"), F.lit("")).alias(column_name)


def select_id_and_text(docs: DataFrame) -> DataFrame:
    """Select the input columns for document operators: `doc_id` as a long and non-null `text`."""
    return docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), text_or_empty())


def map_batches(
    df: DataFrame,
    function: Callable[[pa.RecordBatch], BatchColumns],
    schema: str | StructType,
) -> DataFrame:
    """Apply `function` to each batch of `df`.

    It must return the columns of `schema` as Arrow arrays, NumPy arrays or lists.
    """
    return map_partitions(df, lambda batches: map(function, batches), schema)


def map_partitions(
    df: DataFrame,
    function: Callable[[Iterator[pa.RecordBatch]], Iterable[BatchColumns]],
    schema: str | StructType,
) -> DataFrame:
    """Like `map_batches`, but pass `function` an iterator so it can keep state across a partition's batches.

    Batches are never empty and hold up to about `BATCH_BYTES` of string data, unless a single row is larger.
    """
    spark_schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    arrow_schema = to_arrow_schema(spark_schema)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for columns in function(
            chunk for batch in batches for chunk in _split_by_size(batch)
        ):
            yield _to_record_batch(columns, arrow_schema)

    _ship_package_to_executors(df.sparkSession)
    return df.mapInArrow(process_partition, spark_schema)


def map_groups(
    df: DataFrame,
    key: str,
    function: Callable[[Iterator[pa.RecordBatch]], Iterable[BatchColumns]],
    schema: str,
    order_by: Sequence[str] = (),
) -> DataFrame:
    """Group by the integer column `key` and stream each group's batches through `function`, sorted by `order_by`."""

    def process_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[BatchColumns]:
        chunks = (
            chunk
            for batch in batches
            for chunk in _split_by_label(batch, batch[key].to_numpy())
        )
        for _, group in groupby(chunks, lambda chunk: chunk[key][0].as_py()):
            yield from function(group)

    return map_partitions(
        df.repartition(key).sortWithinPartitions(key, *order_by), process_groups, schema
    )


def with_batch_columns(
    df: DataFrame,
    function: Callable[..., BatchColumns],
    schema: str,
    input_cols: Sequence[Column] = (),
) -> DataFrame:
    """Add the columns that `function` computes from batches of `input_cols` (`text` by default).

    Existing columns with the same names are replaced. The rest pass through without being serialized to Python.
    """
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)

    def compute_columns(*arrays: pa.Array) -> pa.Array:
        chunks = _split_by_size(
            pa.record_batch({str(index): array for index, array in enumerate(arrays)})
        )
        return pa.concat_batches(
            [
                _to_record_batch(function(*chunk.columns), arrow_schema)
                for chunk in chunks
            ]
        ).to_struct_array()

    _ship_package_to_executors(df.sparkSession)
    # Mark the UDF nondeterministic so Spark does not evaluate it again for a filter on its output.
    result_col = F.arrow_udf(compute_columns, spark_schema).asNondeterministic()(
        *(input_cols or [text_or_empty()])
    )
    passthrough_cols = as_columns(exclude_names(df.columns, spark_schema.names))
    struct_name = spark_schema.names[0]
    return df.select(*passthrough_cols, result_col.alias(struct_name)).select(
        *passthrough_cols, f"{struct_name}.*"
    )


def _split_by_size(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    row_sizes = np.zeros(len(batch), np.int64)
    for column in batch.columns:
        if column.type in (
            pa.string(),
            pa.large_string(),
            pa.binary(),
            pa.large_binary(),
        ):
            row_sizes += pc.binary_length(column).fill_null(0).to_numpy()
        elif pa.types.is_list(column.type):
            row_sizes += 8 * pc.list_value_length(column).fill_null(0).to_numpy()
    return _split_by_label(batch, np.cumsum(row_sizes) // BATCH_BYTES)


def _split_by_label(
    batch: pa.RecordBatch, labels: np.ndarray
) -> Iterator[pa.RecordBatch]:
    return (
        batch.slice(start, stop - start)
        for start, stop in pairwise(run_offsets(labels).tolist())
    )


def _to_record_batch(columns: BatchColumns, arrow_schema: pa.Schema) -> pa.RecordBatch:
    arrays = [
        (
            values.cast(field.type)
            if isinstance(values, pa.Array)
            else pa.array(values, field.type)
        )
        for values, field in zip(columns, arrow_schema, strict=True)
    ]
    return pa.RecordBatch.from_arrays(arrays, schema=arrow_schema)


def _ship_package_to_executors(spark: SparkSession) -> None:
    """Ship this package to the executors once per SparkContext, so they do not need it installed."""
    if spark.sparkContext in _contexts_with_package:
        return
    package_dir = Path(macropanel.__file__).parent
    archive = io.BytesIO()
    with zipfile.ZipFile(archive, "w") as zip_file:
        for module_path in package_dir.rglob("*.py"):
            zip_file.writestr(
                module_path.relative_to(package_dir.parent).as_posix(),
                module_path.read_bytes(),
            )
    zip_path = f"{fresh_folder(spark)}.zip"
    fs, hadoop_path = resolve_hadoop_path(spark, zip_path)
    stream = fs.create(hadoop_path)
    try:
        stream.write(archive.getvalue())
    finally:
        stream.close()
    spark.sparkContext.addPyFile(zip_path)
    _contexts_with_package.add(spark.sparkContext)
