"""Helpers for starting streaming queries that read landing files and checkpoint to a warehouse."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from macropanel.project import Project
from macropanel.runtime.files import exists
from macropanel.sources.pages import read_page_files
from macropanel.sources.schemas import PAGE_TABLES, SCHEMAS
from macropanel.sources.warehouse import Warehouse

# Limits how much is reprocessed after a failure while a stream catches up on a large backlog.
FILES_PER_BATCH = 10_000

# By default Spark silently skips files more than a week older than the newest, such as a backfill moved into place.
MAX_FILE_AGE = "36500d"


def read_stream(
    project: Project, table_name: str, files_per_batch: int = FILES_PER_BATCH
) -> DataFrame:
    """Stream an input table's Parquet files or landed pages with the declared schema, regardless of file age."""
    reader = project.spark.readStream.options(
        maxFilesPerTrigger=files_per_batch, maxFileAge=MAX_FILE_AGE
    )
    if exists(project.spark, project.path(table_name)):
        # A streaming source path must be a directory or a glob; this glob also matches a single file.
        return reader.schema(SCHEMAS[table_name]).parquet(
            project.path(f"{{{table_name}}}")
        )
    if table_name in PAGE_TABLES and exists(
        project.spark, project.landing_folder(table_name)
    ):
        return read_page_files(
            project.spark, project.landing_folder(table_name), reader
        )
    raise FileNotFoundError(
        f"{project.path(table_name)} does not exist, so there is nothing to stream."
    )


def start(
    stream_df: DataFrame,
    process_batch: Callable[[DataFrame, int], None],
    warehouse: Warehouse,
    table_name: str,
    *,
    every: str | None = None,
    mode: str = "append",
) -> StreamingQuery:
    """Process all available data and stop, or trigger at an interval such as `every="1 minute"`.

    The checkpoint is stored alongside the target table, so a restarted query resumes where it stopped.
    """
    trigger = {"processingTime": every} if every else {"availableNow": True}
    writer = (
        stream_df.writeStream.outputMode(mode)
        .foreachBatch(process_batch)
        .trigger(**trigger)
    )
    return writer.option(
        "checkpointLocation", f"{warehouse.location}/{table_name}/progress"
    ).start()
