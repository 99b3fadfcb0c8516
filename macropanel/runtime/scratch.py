"""Materialize intermediate results to shared storage so they survive executor loss."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import ExitStack, contextmanager

from pyspark.sql import DataFrame, SparkSession

from macropanel.runtime.files import resolve_hadoop_path
from macropanel.runtime.session import overridden

Store = Callable[[DataFrame], DataFrame]

# Scratch folders allocated by this process. Cleanup never deletes any other folder.
_scratch_folders: set[str] = set()


def get_shared_folder(spark: SparkSession) -> str:
    """The folder that every executor can reach, as named by `spark.checkpoint.dir`.

    Only a session on a single machine may leave the setting out; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not folder:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share."
            )
        folder = tempfile.mkdtemp(prefix="macropanel-")
        sc.setCheckpointDir(folder)
    return folder.rstrip("/")


def fresh_folder(spark: SparkSession) -> str:
    """Return a new, unique path inside the shared folder."""
    return f"{get_shared_folder(spark)}/macropanel-{uuid.uuid4().hex}"


def allocate_scratch_folder(spark: SparkSession) -> str:
    """Return a unique scratch path and register it for cleanup by `discard_materialized`."""
    folder = fresh_folder(spark)
    _scratch_folders.add(folder)
    return folder


def materialize(df: DataFrame) -> DataFrame:
    """Compute `df` once and truncate its lineage.

    Unlike a checkpoint, the result is stored as Parquet, so later reads benefit from column pruning
    and joins are planned using its actual size.
    """
    return _write_and_read_back(df, allocate_scratch_folder(df.sparkSession))


@contextmanager
def materialized(df: DataFrame) -> Iterator[DataFrame]:
    """Materialize `df` and delete its files on exit, so streaming jobs do not accumulate scratch data."""
    folder = allocate_scratch_folder(df.sparkSession)
    try:
        yield _write_and_read_back(df, folder)
    finally:
        _delete_folder(df.sparkSession, folder)


@contextmanager
def temporary_tables(spark: SparkSession) -> Iterator[Store]:
    """Yield a function that materializes DataFrames while limiting disk usage in multi-step computations.

    Each step's shuffle files are deleted as soon as its table is written. The tables are deleted on exit.
    """
    with overridden(
        spark, {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": True}
    ), ExitStack() as stack:
        yield lambda df: stack.enter_context(materialized(df))


def discard_materialized(spark: SparkSession) -> None:
    """Delete all data materialized by this process. Call only when job results are no longer needed."""
    for folder in list(_scratch_folders):
        _delete_folder(spark, folder)


def _write_and_read_back(df: DataFrame, folder: str) -> DataFrame:
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def _delete_folder(spark: SparkSession, folder: str) -> None:
    _scratch_folders.remove(folder)
    fs, hadoop_path = resolve_hadoop_path(spark, folder)
    fs.delete(hadoop_path, True)
