"""Jobs that refresh the entire warehouse."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from macropanel.forecast.dataset import OUTLIER_LIMIT
from macropanel.forecast.publishing import publish_forecasts
from macropanel.ingest.runs import load_complete_runs
from macropanel.models.build import Build
from macropanel.models.marts import publish_dashboards, publish_feature_mart
from macropanel.models.panel import PANEL_KEY
from macropanel.models.testing import check_models
from macropanel.project import Project, Source
from macropanel.runtime import side_by_side

# Columns from each published table to include in the refresh overview.
_OVERVIEW = {
    "risk_scores": ("date_loaded", "risk_overall_score", "risk_band"),
    "feature_mart": ("region",),
    "risk_map_feed": ("country_name",),
    "risk_leaderboard": ("position",),
    "growth_forecast_scoring": ("split", "actual", "model", "prediction"),
}


def refresh_warehouse(
    spark: SparkSession, source: Source, *, outlier_limit: float = OUTLIER_LIMIT
) -> DataFrame:
    """Ingest the complete runs, then publish tested models, forecasts and dashboards from the same load.

    Fails unless the project has a target warehouse. Check failures are reported but do not block the
    refresh. Rerun an interrupted refresh to complete it. Returns an overview of every country-year,
    read back from the published tables.
    """
    project = Project.with_target(source)
    load_complete_runs(project)
    build = Build(project)
    read = project.warehouse.read
    models = build.publish_all()
    side_by_side(
        spark,
        lambda: check_models(project, models),
        lambda: publish_feature_mart(build),
        lambda: publish_dashboards(build),
        lambda: publish_forecasts(build, outlier_limit=outlier_limit),
    )
    published_dfs = (
        read(name).select(*PANEL_KEY, *columns) for name, columns in _OVERVIEW.items()
    )
    overview_df = reduce(
        lambda left, right: left.join(right, list(PANEL_KEY), "left"), published_dfs
    )
    return overview_df.withColumn(
        "model_rmse", read("growth_model_leaderboard").select(F.min("rmse")).scalar()
    )


def rehearse_refresh(spark: SparkSession, source: Source) -> DataFrame:
    """Dry-run the entire refresh in a new scratch warehouse to preview what it would publish."""
    project = Project.of(spark, source)
    dry_run_project = project.rehearsal()
    overview_df = refresh_warehouse(spark, dry_run_project)
    project.record(dry_run_project.report)
    return overview_df
