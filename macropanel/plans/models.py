"""Jobs that publish and test the panel models, individually or as a full build."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from macropanel.indicators import TARGET
from macropanel.models import catalog, panel
from macropanel.models.build import (
    FEATURES,
    MODELS,
    RISK,
    TABLE_MODELS,
    TARGETS,
    WIDE,
    Build,
    publish_selected,
)
from macropanel.models.expectations import release_checks
from macropanel.models.marts import publish_feature_mart
from macropanel.models.risk import score_risk, score_weighted_risk
from macropanel.models.staging import COUNTRIES, INDICATORS
from macropanel.models.testing import (
    check_models,
    check_published_models,
    summarize_check_results,
)
from macropanel.operators import labelled
from macropanel.project import Project, Source
from macropanel.quality import Suite
from macropanel.runtime import materialize, side_by_side, small_frame

# One representative column per table, used to spot-check which data the table was built from.
_TELLING_VALUES = {
    WIDE: "gdp_pc_growth",
    FEATURES: "d_gdp_pc_growth",
    TARGETS: TARGET,
    RISK: "risk_overall_score",
}


def staged_countries(spark: SparkSession, source: Source) -> DataFrame:
    """Publish the latest load of the country list as a view."""
    return COUNTRIES.publish(Project.of(spark, source))


def staged_indicators(spark: SparkSession, source: Source) -> DataFrame:
    """Publish the latest load of the observations as a view."""
    return INDICATORS.publish(Project.of(spark, source))


def country_year_wide(spark: SparkSession, source: Source) -> DataFrame:
    """Publish the panel: one row per country and year, one column per tracked measure."""
    return Build(Project.of(spark, source)).publish(WIDE)


def country_year_features(spark: SparkSession, source: Source) -> DataFrame:
    """Publish the panel with lag and delta features for each core measure."""
    return Build(Project.of(spark, source)).publish(FEATURES)


def growth_targets(spark: SparkSession, source: Source) -> DataFrame:
    """Publish the training table: feature rows whose next GDP per capita growth value is non-null."""
    return Build(Project.of(spark, source)).publish(TARGETS)


def feature_mart(spark: SparkSession, source: Source) -> DataFrame:
    """Publish the features enriched with each country's region and income level."""
    return publish_feature_mart(Build(Project.of(spark, source)))


def risk_scores(spark: SparkSession, source: Source) -> DataFrame:
    """Publish internal, external and overall risk scores per country-year, with the risk flag and band."""
    return Build(Project.of(spark, source)).publish(RISK)


def weighted_risk_scores(spark: SparkSession, source: Source) -> DataFrame:
    """Publish risk scores computed with fixed weights and stricter coverage rules."""
    project = Project.of(spark, source)
    return project.warehouse.replace(
        "weighted_risk_scores", score_weighted_risk(Build(project).rows(WIDE))
    )


def build_models(spark: SparkSession, source: Source) -> DataFrame:
    """Publish and test all six models, and return one summary row per model.

    Test failures are reported but do not block the build. Rerun an interrupted build to complete it.
    """
    project = Project.of(spark, source)
    models = Build(project).publish_all()
    failures_df = (
        check_models(project, models)
        .groupBy("model")
        .agg(F.expr("count_if(status = 'fail') AS failed_tests"))
    )

    def summarize_model(name: str, df: DataFrame) -> DataFrame:
        year_expr = "year" if "year" in df.columns else "bigint(NULL)"
        return df.selectExpr(
            f"'{project.warehouse.kind(name)}' AS kind",
            "count(*) AS row_count",
            "count(DISTINCT country_code) AS countries",
            f"min({year_expr}) AS first_year",
            f"max({year_expr}) AS last_year",
            "max(date_loaded) AS date_loaded",
        )

    return labelled(
        "model", {name: summarize_model(name, df) for name, df in models.items()}
    ).join(failures_df, "model")


def build_selected_models(
    spark: SparkSession, source: Source, *, models: Sequence[str] = MODELS
) -> DataFrame:
    """Rebuild the selected models from their published parents and return a spot-check value per published row.

    Other models are left unchanged, so a model built from a stale parent is also stale. The job fails
    before writing anything if an unselected parent has not been published.
    """
    project = Project.of(spark, source)
    publish_selected(project, models)
    tables = {
        name: project.warehouse.read(name).select(
            *panel.PANEL_KEY, "date_loaded", F.col(value_col).alias("value")
        )
        for name, value_col in _TELLING_VALUES.items()
        if project.warehouse.has(name)
    }
    empty_df = small_frame(
        spark, [], "country_code string, year bigint, date_loaded date, value double"
    )
    return labelled("model", tables or {"": empty_df})


def model_tests(spark: SparkSession, source: Source) -> DataFrame:
    """Publish any missing models, then return the check results for all six."""
    project = Project.of(spark, source)
    publish_selected(
        project, [name for name in TABLE_MODELS if not project.warehouse.has(name)]
    )
    return check_published_models(project).drop("checked")


def published_model_tests(spark: SparkSession, source: Source) -> DataFrame:
    """Return the check results for the six models as currently published, without building any.

    A check that depends on a missing or unreadable model has the status 'error'.
    """
    return check_published_models(Project.of(spark, source))


def model_catalog(spark: SparkSession, source: Source) -> DataFrame:
    """Publish a catalog of the raw tables and models: columns, types, lineage, sizes and descriptions.

    Missing or stale models are published first.
    """
    project = Project.of(spark, source)
    publish_selected(project, [COUNTRIES.name, INDICATORS.name])
    build = Build(project)
    for name in TABLE_MODELS:
        build.table(name)
    return project.warehouse.replace(
        "model_catalog", catalog.build_column_catalog(project.warehouse)
    )


def indicator_dictionary(spark: SparkSession, source: Source) -> DataFrame:
    """Publish each tracked indicator's display label, theme, source name and latest year with data."""
    project = Project.of(spark, source)
    return project.warehouse.replace(
        "indicator_dictionary",
        catalog.build_indicator_catalog(INDICATORS.read(project)),
    )


def documented_model_tests(spark: SparkSession, source: Source) -> DataFrame:
    """Run the additional pre-release checks on features, scores and targets, and return the results."""
    project = Project.of(spark, source)
    indicators_df = INDICATORS.read(project)
    countries_df = COUNTRIES.read(project)
    wide_df = materialize(panel.wide_panel(indicators_df))
    features_df = panel.features(wide_df)
    mart_df, risk_df, targets_df = side_by_side(
        spark,
        lambda: materialize(
            panel.with_country_classifications(features_df, countries_df)
        ),
        lambda: materialize(score_risk(wide_df)),
        lambda: materialize(panel.targets(features_df)),
    )
    models = {
        "feature_mart": mart_df,
        "risk_scores": risk_df,
        "staged_indicators": indicators_df,
        "growth_targets": targets_df,
    }
    report = project.record(
        Suite("documented_model_tests", models, release_checks(wide_df)).run()
    )
    results_df = summarize_check_results(spark, report).join(
        _count_model_rows(models), "model"
    )
    return results_df.select("model", "test_name", "checked", "failures", "status")


def _count_model_rows(models: Mapping[str, DataFrame]) -> DataFrame:
    return labelled(
        "model",
        {name: df.selectExpr("count(*) AS checked") for name, df in models.items()},
    )
