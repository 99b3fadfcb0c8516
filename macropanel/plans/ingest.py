"""Jobs that ingest landed API pages and manually maintained files into tables."""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from macropanel.indicators import TRACKED_CODES
from macropanel.ingest.audit import audit_requests
from macropanel.ingest.rows import (
    COUNTRY_ENTRY_SCHEMA,
    country_rows,
    indicator_rows,
    get_known_countries,
)
from macropanel.ingest.runs import (
    get_complete_runs,
    load_complete_runs,
    filter_by_runs,
    parse_runs,
    get_pending_runs,
)
from macropanel.models.build import Build
from macropanel.models.testing import check_models
from macropanel.operators import labelled
from macropanel.project import Project, Source
from macropanel.runtime import materialize, side_by_side, spread
from macropanel.sources.csv_files import parse_csv_files
from macropanel.sources.pages import get_attempted_pages
from macropanel.sources.schemas import RAW_TABLES

log = logging.getLogger(__name__)

CORRECTION_COLUMNS = (
    "country_iso3 string, year bigint, indicator_code string, value double, is_estimate boolean,"
    " noted_on date, note string"
)


def ingest_countries(
    spark: SparkSession, source: Source, *, unfinished: bool = False
) -> DataFrame:
    """Append countries from new, fully fetched runs to the raw table, and return the new rows.

    With `unfinished=True`, this job and `ingest_indicators` also load the available pages of incomplete
    runs. Those runs then count as loaded, so their remaining pages are never ingested.
    """
    project = Project.of(spark, source, history=False)
    target = project.raw_table("raw_countries")
    pending_runs = get_pending_runs(project, "raw_countries")
    if unfinished:
        pages = get_attempted_pages(
            filter_by_runs(project.table("country_pages"), pending_runs),
            COUNTRY_ENTRY_SCHEMA,
        )
    else:
        pages, indicator_pages = parse_runs(project, pending_runs)
        pages = filter_by_runs(pages, get_complete_runs(pages, indicator_pages))
    return target.append(country_rows(pages, project.table("ingest_runs")))


def ingest_indicators(
    spark: SparkSession,
    source: Source,
    *,
    codes: Sequence[str] = TRACKED_CODES,
    years: tuple[int, int] | None = None,
    unfinished: bool = False,
) -> DataFrame:
    """Append observations from new, fully fetched runs to the raw table, and return the new rows.

    Rows are filtered to the indicators in `codes` and to each run's requested year range, which `years` overrides.
    """
    project = Project.of(spark, source, history=False)
    target = project.raw_table("raw_indicators")
    country_pages, pages = parse_runs(
        project, get_pending_runs(project, "raw_indicators")
    )
    if not unfinished:
        pages = filter_by_runs(pages, get_complete_runs(country_pages, pages))
    runs = project.table("ingest_runs")
    if years:
        runs = runs.withColumns(
            {"start_year": F.lit(years[0]), "end_year": F.lit(years[1])}
        )
    return target.append(
        indicator_rows(pages, runs, get_known_countries(country_pages), codes)
    )


def ingest_landed_countries(spark: SparkSession, source: Source) -> DataFrame:
    """Append countries from all landed pages of new runs, including incomplete runs, and return the new rows."""
    return ingest_countries(spark, source, unfinished=True)


def ingest_landed_indicators(
    spark: SparkSession,
    source: Source,
    *,
    codes: Sequence[str] = TRACKED_CODES,
    years: tuple[int, int] | None = None,
) -> DataFrame:
    """Append observations from all landed pages of new runs, including incomplete runs, and return the new rows."""
    return ingest_indicators(spark, source, codes=codes, years=years, unfinished=True)


def ingest_run(spark: SparkSession, source: Source) -> DataFrame:
    """Append every fully fetched run to both raw tables, and return row and country counts per table and run.

    The project must have an explicitly configured warehouse.
    """
    project = Project.with_target(source)
    load_complete_runs(project)

    def summarise_table(name: str) -> DataFrame:
        run_counts = (
            project.table(name)
            .groupBy("run_id", "load_ts")
            .agg(
                F.count("*").alias("row_count"),
                F.count_distinct("country_iso3").alias("countries"),
            )
        )
        ingested_runs = (
            project.raw_table(name)
            .read()
            .select("run_id", F.lit(True).alias("appended"))
            .distinct()
        )
        return run_counts.join(ingested_runs, "run_id", "left").fillna(
            {"appended": False}
        )

    return labelled("table_name", {name: summarise_table(name) for name in RAW_TABLES})


def rehearse_ingest(spark: SparkSession, source: Source) -> DataFrame:
    """Dry-run the ingestion in a new temporary warehouse to preview what it would append to the input history."""
    return ingest_run(spark, Project.of(spark, source).rehearsal())


def pages_to_risk_scores(spark: SparkSession, source: Source) -> DataFrame:
    """Run the end-to-end pipeline: ingest complete runs, publish and test all models, and return the risk scores."""
    project = Project.of(spark, source)
    load_complete_runs(project)
    models = Build(project).publish_all()
    check_models(project, models)
    return models["risk_scores"]


def landed_page_audit(spark: SparkSession, source: Source) -> DataFrame:
    """Audit each paginated request for missing pages before loading.

    Pages declared in a response header count as missing even if they were never requested.
    """
    project = Project.of(spark, source)
    fetches = {
        kind: spread(project.table(f"{kind}_pages"), "fetch_id")
        for kind in ("country", "indicator")
    }
    return audit_requests(
        labelled("source", fetches), ["source", "run_id", "request_id"]
    )


def load_csv_corrections(spark: SparkSession, source: Source) -> DataFrame:
    """Publish valid records from the correction files to `corrections`, and invalid ones to `rejected_corrections`."""
    project = Project.of(spark, source)
    replace_table = project.warehouse.replace
    records = materialize(_read_correction_records(project))
    valid_records = records.filter("problem IS NULL").drop(
        "file_name", "record_no", "record", "problem"
    )
    corrections, n_rejected = side_by_side(
        spark,
        lambda: replace_table("corrections", valid_records),
        lambda: replace_table(
            "rejected_corrections", _filter_rejected_records(records)
        ).count(),
    )
    if n_rejected:
        log.warning(
            "%d records were rejected; see %s",
            n_rejected,
            project.warehouse.sql_name("rejected_corrections"),
        )
    return corrections


def rejected_corrections(spark: SparkSession, source: Source) -> DataFrame:
    """Return the correction records that a load would reject, with their source file and rejection reason."""
    return _filter_rejected_records(_read_correction_records(Project.of(spark, source)))


def _read_correction_records(project: Project) -> DataFrame:
    return parse_csv_files(project.table("correction_files"), CORRECTION_COLUMNS)


def _filter_rejected_records(records: DataFrame) -> DataFrame:
    return records.filter("problem IS NOT NULL").select(
        "file_id", "file_name", "record_no", "problem", "record"
    )
