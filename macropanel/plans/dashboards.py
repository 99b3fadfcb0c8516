"""Jobs that build the risk dashboard tables, reusing the published models when they are up to date."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from macropanel.models.build import Build
from macropanel.models.marts import DASHBOARDS, publish_dashboard, publish_dashboards
from macropanel.operators import labelled
from macropanel.project import Project, Source


def risk_map_feed(spark: SparkSession, source: Source) -> DataFrame:
    """Publish the risk map table: risk scores and capital coordinates per country-year.

    Countries missing from the latest country list are excluded from the output but still count in the ranking.
    """
    return publish_dashboard(Build(Project.of(spark, source)), "risk_map_feed")


def risk_leaderboard(spark: SparkSession, source: Source) -> DataFrame:
    """Publish the 20 highest-risk countries per year, with their rank in the previous year.

    Only rated countries are ranked, and ties are broken by ascending country code. The previous rank may exceed 20.
    """
    return publish_dashboard(Build(Project.of(spark, source)), "risk_leaderboard")


def country_profile(spark: SparkSession, source: Source) -> DataFrame:
    """Publish a summary of growth and risk history for each country in the country list.

    Risk metrics cover only the `labelled_years`, in which the country had enough measures to be rated.
    """
    return publish_dashboard(Build(Project.of(spark, source)), "country_profile")


def regional_risk_summary(spark: SparkSession, source: Source) -> DataFrame:
    """Aggregate risk scores by year, region and income level.

    Countries missing from the country list are grouped under a null region and income level, so that
    the counts sum to the total number of scored rows.
    """
    return DASHBOARDS["regional_risk_summary"](Build(Project.of(spark, source)))


def risk_band_transitions(spark: SparkSession, source: Source) -> DataFrame:
    """Count countries by year-over-year risk band transition.

    Only consecutive years are compared. The shares sum to 1 for each starting band and year.
    """
    return DASHBOARDS["risk_band_transitions"](Build(Project.of(spark, source)))


def build_dashboards(spark: SparkSession, source: Source) -> DataFrame:
    """Publish all five dashboard tables, computing risk scores once, and return their row counts."""
    tables = publish_dashboards(Build(Project.of(spark, source)))
    return labelled(
        "table_name",
        {name: df.selectExpr("count(*) AS row_count") for name, df in tables.items()},
    )
