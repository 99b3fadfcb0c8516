"""Streaming ingestion of observation pages."""

from __future__ import annotations

from collections import defaultdict

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from macropanel.ingest.rows import (
    COUNTRY_ENTRY_SCHEMA,
    INDICATOR_ENTRY_SCHEMA,
    indicator_rows,
    get_known_countries,
)
from macropanel.ingest.runs import filter_by_runs, collect_run_ids
from macropanel.project import Project
from macropanel.runtime import Store, materialize, side_by_side, temporary_tables
from macropanel.sources.pages import PAGE_KEY, get_attempted_pages
from macropanel.sources.streamed import STREAMED_VIEW
from macropanel.streaming.runner import start


class PageIngest:
    """Ingests pages into the raw indicator table, deduplicating them across micro-batches.

    A run is owned by whichever ingestion path processes it first. Streaming skips runs already loaded
    from another source, and batch ingestion skips runs with streamed pages. A run must be listed in
    `ingest_runs`, and its country pages must have landed, before its first observation page arrives.
    """

    def __init__(self, project: Project):
        self._project = project
        self._target = project.open_stream()
        self._countries: DataFrame | None = None
        self._runs_of_countries: set[str] = set()
        self._foreign_runs: set[str] = set()
        self._batches_of_run: defaultdict[str, set[int]] = defaultdict(set)
        commit_log = project.spark.table(self._target.receipts.sql_name)
        for run_id, batch_id in (
            commit_log.select("run_id", "append_no").distinct().collect()
        ):
            self._batches_of_run[run_id].add(batch_id)

    def add_batch(self, fetches: DataFrame, batch_id: int) -> None:
        """Ingest a batch of fetches. Replaying a batch is idempotent."""
        target = self._target
        with temporary_tables(fetches.sparkSession) as store:
            successful_pages = get_attempted_pages(
                fetches, INDICATOR_ENTRY_SCHEMA, store
            ).filter("fetch_id IS NOT NULL")
            run_ids = self._own(collect_run_ids(successful_pages))
            pages = filter_by_runs(successful_pages, run_ids)
            side_by_side(
                self._project.spark,
                lambda: target.rows.append(
                    self._observations(pages, run_ids, store), batch_id
                ),
                lambda: target.outranked.append(
                    self._outranked_fetches(pages, run_ids, batch_id), batch_id
                ),
            )
            target.receipts.append(pages, batch_id)
        for run_id in run_ids:
            self._batches_of_run[run_id].add(batch_id)
        target.publish()

    def start(self, fetches: DataFrame, every: str | None = None) -> StreamingQuery:
        """Start a streaming query that ingests fetches into the table."""
        return start(
            fetches, self.add_batch, self._project.warehouse, STREAMED_VIEW, every=every
        )

    def _own(self, run_ids: set[str]) -> set[str]:
        """Return the subset of `run_ids` owned by this stream. Only unseen runs are looked up in the table."""
        if new_run_ids := run_ids - self._batches_of_run.keys() - self._foreign_runs:
            self._foreign_runs |= collect_run_ids(
                filter_by_runs(self._project.table("raw_indicators"), new_run_ids)
            )
        return run_ids - self._foreign_runs

    def _observations(
        self, pages: DataFrame, run_ids: set[str], store: Store
    ) -> DataFrame:
        """Extract observation rows from `pages`. The cached country lookup is rebuilt only if it lacks a run."""
        if self._countries is None or not run_ids <= self._runs_of_countries:
            country_pages = get_attempted_pages(
                filter_by_runs(self._project.table("country_pages"), run_ids),
                COUNTRY_ENTRY_SCHEMA,
                store,
            )
            self._countries, self._runs_of_countries = (
                materialize(get_known_countries(country_pages)),
                run_ids,
            )
        return indicator_rows(
            pages, self._project.table("ingest_runs"), self._countries
        )

    def _outranked_fetches(
        self, pages: DataFrame, run_ids: set[str], batch_id: int
    ) -> DataFrame:
        """Return the superseded fetch for each previously ingested page: the higher of the new and current IDs."""
        previous_batch_ids = {
            batch
            for run_id in run_ids
            for batch in self._batches_of_run.get(run_id, ())
            if batch < batch_id
        }
        previous_fetches = filter_by_runs(
            self._target.receipts.read_appends(previous_batch_ids), run_ids
        ).withColumnRenamed("fetch_id", "earlier_id")
        duplicates = (
            pages.join(previous_fetches, list(PAGE_KEY))
            .groupBy("fetch_id")
            .agg(F.min("earlier_id").alias("counted_id"))
        )
        return duplicates.select(F.greatest("fetch_id", "counted_id").alias("fetch_id"))
