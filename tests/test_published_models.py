"""Tests for jobs that reuse, rebuild, validate and document the models published in a warehouse."""

import math
from datetime import date

import numpy as np
import pytest
from pyspark.sql import functions as F

from macropanel.indicators import MEASURE_CODES
from macropanel.models.build import FEATURES, RISK, TABLE_MODELS, TARGETS, WIDE
from macropanel.plans import dashboards, forecasts, ingest_sql, models, refreshes
from macropanel.project import Project
from macropanel.runtime import small_frame
from macropanel.sources.schemas import SCHEMAS
from tests.support.rows import LOAD_TIMES, make_country_row, make_observation_row
from tests.support.stops import reopen_with_fresh_catalog, stopped_while_writing
from tests.support.tables import assert_same_rows, to_sorted_rows, run_sql, write_tables

OLD_DAY = date(2026, 1, 1)
NEW_DAY = date(2026, 3, 1)


@pytest.fixture
def unbuilt(spark, warehouse, tmp_path):
    growth_rows = [
        make_observation_row("AAA", year, "gdp_pc_growth", year - 2020.0)
        for year in (2021, 2022, 2024)
    ]
    data_dir = write_tables(
        tmp_path / "data",
        raw_countries=[make_country_row("AAA")],
        raw_indicators=growth_rows,
    )
    return Project(spark, data_dir, warehouse)


@pytest.fixture
def built(spark, unbuilt):
    models.build_selected_models(spark, unbuilt)
    return unbuilt


def _append_raw_indicators(project):
    rows = [make_observation_row("AAA", 2025, "inflation", 7.0, "new")]
    project.raw_table("raw_indicators").append(
        small_frame(project.spark, rows, SCHEMAS["raw_indicators"])
    )


def _count_completed_writes(warehouse):
    return {name: len(warehouse.writes(name).finished()) for name in TABLE_MODELS}


def test_dashboards_and_forecasts_reuse_fresh_models_and_rebuild_stale_ones(
    spark, warehouse, built
):
    sentinel_df = warehouse.read(RISK).withColumn("risk_band", F.lit("as published"))
    warehouse.replace(RISK, sentinel_df, warehouse.basis(RISK))
    writes_before = _count_completed_writes(warehouse)
    project = Project(spark, built.data_dir, reopen_with_fresh_catalog(warehouse))
    assert (
        to_sorted_rows(dashboards.risk_map_feed(spark, project).select("risk_band"))
        == [("as published",)] * 3
    )
    assert forecasts.growth_forecast_scoring(spark, project).count() == 3
    assert _count_completed_writes(warehouse) == writes_before

    _append_raw_indicators(project)
    assert to_sorted_rows(dashboards.risk_map_feed(spark, project).select("year")) == [
        (2025,)
    ]
    assert to_sorted_rows(
        forecasts.growth_forecast_scoring(spark, project).select("year", "model")
    ) == [(2025, None)]
    assert _count_completed_writes(warehouse) == {
        name: count + (name != TARGETS) for name, count in writes_before.items()
    }


def test_selected_models_build_without_refreshing_unselected_parents(
    spark, warehouse, built
):
    _append_raw_indicators(built)
    with stopped_while_writing(RISK):
        models.build_selected_models(spark, built, models=[TARGETS, RISK, WIDE])
    assert warehouse.read(RISK).count() == 3
    assert_same_rows(
        models.build_selected_models(spark, built, models=[RISK, WIDE, TARGETS]).drop(
            "country_code"
        ),
        [
            (WIDE, 2025, NEW_DAY, None),
            (RISK, 2025, NEW_DAY, 0.0),
            (FEATURES, 2021, OLD_DAY, None),
            (FEATURES, 2022, OLD_DAY, 1.0),
            (FEATURES, 2024, OLD_DAY, 2.0),
            (TARGETS, 2021, OLD_DAY, 2.0),
            (TARGETS, 2022, OLD_DAY, 4.0),
        ],
    )
    assert _count_completed_writes(warehouse)[FEATURES] == 1
    assert (
        warehouse.basis(TARGETS) == warehouse.basis(FEATURES) != warehouse.basis(RISK)
    )


def test_invalid_model_selection_fails_before_writing(spark, warehouse, unbuilt):
    with pytest.raises(
        LookupError, match=f"{TARGETS} is built from {FEATURES}, which is not published"
    ):
        models.build_selected_models(spark, unbuilt, models=[WIDE, TARGETS])
    with pytest.raises(ValueError, match="no model risk"):
        models.build_selected_models(spark, unbuilt, models=[WIDE, "risk"])
    assert not warehouse.has(WIDE)


@pytest.mark.parametrize("job", [models.model_tests, models.published_model_tests])
def test_out_of_range_published_score_fails_check_without_rebuild(
    spark, warehouse, built, job
):
    warehouse.replace(
        RISK, warehouse.read(RISK).withColumn("risk_overall_score", F.lit(500.0))
    )
    writes_before = _count_completed_writes(warehouse)
    project = Project(spark, built.data_dir, reopen_with_fresh_catalog(warehouse))
    failed_df = job(spark, project).where("status != 'pass'")
    assert to_sorted_rows(failed_df.select("model", "test_name", "failures")) == [
        (RISK, "overall_score_range", 3)
    ]
    assert (
        _count_completed_writes(warehouse) == writes_before
        and len(project.report.errors) == 1
    )


def test_checks_on_missing_models_report_error_without_blocking_other_checks(
    spark, unbuilt
):
    models.country_year_wide(spark, unbuilt)
    outcomes_df = (
        models.published_model_tests(spark, unbuilt)
        .groupBy("model", "checked", "failures", "status")
        .count()
    )
    assert_same_rows(
        outcomes_df,
        [
            ("staged_countries", 1, 0, "pass", 3),
            ("staged_indicators", 3, 0, "pass", 6),
            (WIDE, 3, 0, "pass", 5),
            (FEATURES, None, None, "error", 5),
            (TARGETS, None, None, "error", 4),
            (RISK, None, None, "error", 4),
        ],
    )


def test_catalog_documents_all_columns_and_rebuild_preserves_comments(
    spark, warehouse, unbuilt
):
    catalog = (
        models.model_catalog(spark, unbuilt)
        .toArrow()
        .to_pandas()
        .set_index(["relation", "column_name"])
    )
    assert len(catalog) == 116 and catalog.index.is_unique
    metadata = catalog[["data_type", "layer", "parent", "row_count", "null_count"]]
    assert tuple(metadata.loc["raw_countries", "load_ts"]) == (
        "timestamp",
        "bronze",
        None,
        1,
        0,
    )
    assert tuple(metadata.loc["staged_countries", "region"]) == (
        "string",
        "silver",
        "raw_countries",
        1,
        1,
    )
    assert tuple(metadata.loc[TARGETS, "lag_gdp_pc_growth"]) == (
        "double",
        "gold",
        FEATURES,
        2,
        1,
    )
    for _, relation in catalog.groupby("relation"):
        assert (
            relation.relation_description.nunique() == 1
            and relation.column_description.is_unique
        )
        assert relation.column_description.str.len().min() > 10

    reopened_warehouse = reopen_with_fresh_catalog(warehouse)
    models.risk_scores(spark, Project(spark, unbuilt.data_dir, reopened_warehouse))
    comments = {
        column.name: column.description
        for column in spark.catalog.listColumns(reopened_warehouse.sql_name(RISK))
    }
    assert comments == catalog.column_description[RISK].to_dict()


def test_indicator_dictionary_uses_most_frequent_name_and_latest_year_with_data(
    spark, tmp_path
):
    observations = [
        (2021, 1.0, "b"),
        (2022, 1.0, "b"),
        (2020, 1.0, "B"),
        (2024, None, "B"),
        *[(2023, 1.0, "")] * 3,
    ]
    rows = [
        ("AAA", year, MEASURE_CODES["inflation"], *rest, None, LOAD_TIMES["new"], "new")
        for year, *rest in observations
    ]
    data_dir = write_tables(
        tmp_path,
        raw_indicators=[*rows, make_observation_row("AAA", 2025, "gov_debt_gdp", 1.0)],
    )
    entries = {
        row.measure: row[3:]
        for row in models.indicator_dictionary(spark, data_dir).collect()
    }
    assert len(entries) == 11
    assert entries["inflation"] == ("growth_macro", "B", 2023)
    assert entries["gov_debt_gdp"] == ("internal_risk", None, None)


def test_interrupted_refresh_resumes_and_produces_consistent_tables(
    spark, warehouse, sample_root
):
    data_dir = str(sample_root / "sf0.001")
    with pytest.raises(ValueError, match="target location"):
        refreshes.refresh_warehouse(spark, data_dir)
    with stopped_while_writing("growth_forecast_scoring"):
        refreshes.refresh_warehouse(spark, Project(spark, data_dir, warehouse))
    assert not warehouse.has("growth_forecast_scoring")

    project = Project(spark, data_dir, reopen_with_fresh_catalog(warehouse))
    overview_df = refreshes.refresh_warehouse(spark, project)
    score_cols = [
        "country_code",
        "year",
        "date_loaded",
        "risk_overall_score",
        "risk_band",
    ]
    assert_same_rows(
        overview_df.select(score_cols),
        run_sql(ingest_sql.PAGES_TO_RISK_SCORES, data_dir).select(score_cols),
    )
    validation_rows = overview_df.where("split = 'validation'").collect()
    rmse = math.sqrt(
        np.mean([(row.actual - row.prediction) ** 2 for row in validation_rows])
    )
    assert rmse == pytest.approx(validation_rows[0].model_rmse)
    assert (
        len(project.report.outcomes) == 27
        and len(warehouse.writes("growth_tournament").finished()) == 1
    )
    assert (
        overview_df.where("position IS NOT NULL").count()
        == project.warehouse.read("risk_leaderboard").count()
        > 0
    )


def test_refresh_with_empty_input_publishes_empty_tables(spark, empty_dir):
    assert refreshes.rehearse_refresh(spark, empty_dir).collect() == []
