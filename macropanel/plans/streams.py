"""Streaming jobs that process all files landed since their last run and return the updated table.

Given a trigger interval such as `every="1 minute"`, a job polls for new files until it is stopped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from macropanel.project import Project, Source
from macropanel.runtime import small_tasks
from macropanel.runtime.files import size_in_bytes
from macropanel.streaming import monitor
from macropanel.streaming.latest_values import LatestValuesTable
from macropanel.streaming.pages import PageIngest
from macropanel.streaming.runner import read_stream


def stream_ingest_indicators(
    spark: SparkSession, source: Source, *, every: str | None = None
) -> DataFrame:
    """Stream observation pages into the raw indicator table, processing each page exactly once.

    Rows are visible as soon as their pages are ingested, so staging can expose a partially loaded run.
    """
    project = Project.of(spark, source, history=False)
    PageIngest(project).start(
        read_stream(project, "indicator_pages"), every
    ).awaitTermination()
    return project.table("raw_indicators")


def stream_latest_values(
    spark: SparkSession, source: Source, *, every: str | None = None
) -> DataFrame:
    """Stream raw rows into a table that holds the latest value per observation."""
    project = Project.of(spark, source)
    table = LatestValuesTable(project.warehouse)
    raw_stream = read_stream(project, "raw_indicators")
    # Spark plans file splits before passing a micro-batch to the sink, so set the limits before the query starts.
    with small_tasks(spark, size_in_bytes(spark, project.path("raw_indicators"))):
        table.start(raw_stream, every).awaitTermination()
    return project.warehouse.read(table.name)


def stream_load_monitor(
    spark: SparkSession, source: Source, *, every: str | None = None
) -> DataFrame:
    """Stream raw rows into a table of volume and completeness metrics for each run."""
    project = Project.of(spark, source)
    monitor.start_monitor(
        read_stream(project, "raw_indicators"), project.warehouse, every=every
    ).awaitTermination()
    return project.warehouse.read(monitor.TABLE)
