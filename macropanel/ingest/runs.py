"""Start ingest runs and load those that are fully fetched.

`ingest_runs` has one row per run regardless of data volume. Run IDs are therefore collected into
sets on the driver and applied as filters that let scans skip all other runs.
"""

from __future__ import annotations

import logging
import uuid
from collections.abc import Collection, Sequence
from datetime import UTC, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from macropanel.indicators import FIRST_YEAR, LAST_YEAR, TRACKED_CODES
from macropanel.ingest.rows import (
    COUNTRY_ENTRY_SCHEMA,
    INDICATOR_ENTRY_SCHEMA,
    country_rows,
    indicator_rows,
    get_known_countries,
)
from macropanel.project import Project
from macropanel.runtime import concurrently, side_by_side, small_frame
from macropanel.sources.pages import get_attempted_pages
from macropanel.sources.schemas import RAW_TABLES, SCHEMAS

log = logging.getLogger(__name__)


def start_run(
    project: Project, start_year: int = FIRST_YEAR, end_year: int = LAST_YEAR
) -> str:
    """Register a new run in the input folder and return the run ID to land its pages under.

    All of the run's rows in both raw tables will carry this ID and the timestamp of this call.
    """
    if start_year > end_year:
        raise ValueError(
            f"The years {start_year} to {end_year} are in the wrong order."
        )
    run_id = str(uuid.uuid4())
    run_df = small_frame(
        project.spark,
        [(run_id, datetime.now(UTC), start_year, end_year)],
        SCHEMAS["ingest_runs"],
    )
    run_df.write.mode("append").parquet(project.path("ingest_runs"))
    return run_id


def get_pending_runs(project: Project, table: str) -> set[str]:
    """Return registered run IDs that are not in the raw table and that streaming has not started loading."""
    loaded = project.table(table).select("run_id")
    if table == "raw_indicators" and project.streamed:
        loaded = loaded.union(project.streamed.receipts.read().select("run_id"))
    return {
        run.run_id
        for run in project.table("ingest_runs")
        .join(loaded.distinct(), "run_id", "left_anti")
        .collect()
    }


def collect_run_ids(df: DataFrame) -> set[str]:
    """Collect the distinct run IDs in `df` to the driver."""
    return {row.run_id for row in df.select("run_id").distinct().collect()}


def filter_by_runs(df: DataFrame, run_ids: Collection[str]) -> DataFrame:
    """Return the rows that belong to the given runs."""
    return df.filter(F.col("run_id").isin(sorted(run_ids)))


def parse_runs(project: Project, run_ids: Collection[str]) -> list[DataFrame]:
    """Return the country pages and indicator pages attempted by the given runs, parsing each only once."""
    return side_by_side(
        project.spark,
        lambda: get_attempted_pages(
            filter_by_runs(project.table("country_pages"), run_ids),
            COUNTRY_ENTRY_SCHEMA,
        ),
        lambda: get_attempted_pages(
            filter_by_runs(project.table("indicator_pages"), run_ids),
            INDICATOR_ENTRY_SCHEMA,
        ),
    )


def get_complete_runs(country_pages: DataFrame, indicator_pages: DataFrame) -> set[str]:
    """Return the IDs of runs that have both page types and a successful fetch for every attempted page."""
    return set.intersection(
        *concurrently(
            country_pages.sparkSession,
            _get_runs_without_gaps,
            [country_pages, indicator_pages],
        )
    )


def load_complete_runs(
    project: Project, indicator_codes: Sequence[str] = TRACKED_CODES
) -> None:
    """Append every fully fetched run to each raw table that lacks it, countries first.

    Each append is atomic, so a retry after an interruption loads only what is still missing.
    """
    spark = project.spark
    runs = project.table("ingest_runs")
    countries, indicators = map(project.raw_table, RAW_TABLES)
    needs_countries, needs_indicators = concurrently(
        spark, lambda name: get_pending_runs(project, name), RAW_TABLES
    )
    pending = needs_countries | needs_indicators
    country_pages, indicator_pages = parse_runs(project, pending)
    complete = get_complete_runs(country_pages, indicator_pages)
    log.info(
        "Loading runs %s; not fully fetched: %s",
        sorted(complete),
        sorted(pending - complete),
    )

    if runs_to_load := complete & needs_countries:
        countries.append(
            country_rows(filter_by_runs(country_pages, runs_to_load), runs)
        )
    if runs_to_load := complete & needs_indicators:
        known_countries = get_known_countries(
            filter_by_runs(country_pages, runs_to_load)
        )
        indicators.append(
            indicator_rows(
                filter_by_runs(indicator_pages, runs_to_load),
                runs,
                known_countries,
                indicator_codes,
            )
        )


def _get_runs_without_gaps(pages: DataFrame) -> set[str]:
    gap_counts = pages.groupBy("run_id").agg(
        F.count_if(F.col("fetch_id").isNull()).alias("gaps")
    )
    return {run.run_id for run in gap_counts.filter("gaps = 0").collect()}
