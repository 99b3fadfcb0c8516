"""Publish the analyst and dashboard marts from the models of a single load."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame

from macropanel.models import dashboards, panel
from macropanel.models.build import FEATURES, RISK, WIDE, Build
from macropanel.runtime import concurrently, side_by_side

# A dashboard that reads a model more than once uses its published table to avoid recomputing it.
DASHBOARDS: dict[str, Callable[[Build], DataFrame]] = {
    "risk_map_feed": lambda build: dashboards.build_map_feed(
        build.rows(RISK), build.countries
    ),
    "risk_leaderboard": lambda build: dashboards.leaderboard(build.table(RISK)),
    "country_profile": lambda build: dashboards.build_country_profiles(
        build.table(WIDE), build.rows(RISK), build.countries
    ),
    "regional_risk_summary": lambda build: dashboards.build_regional_summary(
        build.rows(RISK), build.countries
    ),
    "risk_band_transitions": lambda build: dashboards.count_band_transitions(
        build.rows(RISK)
    ),
}


def publish_feature_mart(build: Build) -> DataFrame:
    """Publish the features enriched with each country's region and income level."""
    return build.project.warehouse.replace(
        "feature_mart",
        panel.with_country_classifications(build.rows(FEATURES), build.countries),
    )


def publish_dashboard(build: Build, name: str) -> DataFrame:
    """Build and publish the named table from `DASHBOARDS`."""
    return build.project.warehouse.replace(name, DASHBOARDS[name](build))


def publish_dashboards(build: Build) -> dict[str, DataFrame]:
    """Build the shared dependencies, then publish all `DASHBOARDS` concurrently."""
    build.table(WIDE)
    side_by_side(
        build.project.spark, lambda: build.table(RISK), lambda: build.countries
    )
    tables = concurrently(
        build.project.spark, lambda name: publish_dashboard(build, name), DASHBOARDS
    )
    return dict(zip(DASHBOARDS, tables, strict=True))
