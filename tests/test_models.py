"""Tests for models against hand-computed panel scores, and for interrupted or repeated builds."""

import pytest

from macropanel.indicators import MEASURES, TARGET
from macropanel.models import panel, refresh
from macropanel.models.risk import score_risk, score_weighted_risk
from macropanel.plans import history, ingest, models
from macropanel.project import Project
from macropanel.runtime import small_frame
from macropanel.sources.schemas import SCHEMAS
from tests.support.rows import (
    entry,
    make_fetch_row,
    make_country_row,
    make_observation_row,
    run,
)
from tests.support.stops import reopen_with_fresh_catalog, stopped_while_writing
from tests.support.tables import assert_same_rows, to_sorted_rows, write_tables


@pytest.fixture
def wide(spark):
    """Return a factory that builds a wide panel from (country, year, measures) rows; omitted measures are null."""

    def build_panel(*rows):
        schema = f"country_code string, year bigint, {' double, '.join(MEASURES)} double, date_loaded date"
        padded_rows = [
            (code, year, *map(measure_values.get, MEASURES), None)
            for code, year, measure_values in rows
        ]
        return small_frame(spark, padded_rows, schema)

    return build_panel


def test_lags_and_targets_skip_missing_years_but_not_null_values(wide):
    growth_by_year = {2018: 1.0, 2021: 4.0, 2022: None, 2023: 2.0}
    rows = [
        ("AAA", year, {"gdp_pc_growth": value})
        for year, value in growth_by_year.items()
    ]
    features_df = panel.features(wide(*rows, ("BBB", 2024, {"gdp_pc_growth": 9.0})))
    assert_same_rows(
        features_df.select("year", "lag_gdp_pc_growth", "d_gdp_pc_growth"),
        [
            (2018, None, None),
            (2021, 1.0, 3.0),
            (2022, 4.0, None),
            (2023, None, None),
            (2024, None, None),
        ],
    )
    assert_same_rows(
        panel.targets(features_df).select("year", TARGET), [(2018, 4.0), (2022, 2.0)]
    )


@pytest.mark.usefixtures("either_size")
def test_overall_risk_is_mean_of_available_block_scores(wide):
    risk_df = score_risk(
        wide(
            ("none", 2024, {}),
            ("internal", 2024, {"inflation": 5.0, "gov_debt_gdp": 90.0}),
            (
                "external",
                2024,
                {
                    "ext_debt_gni": 9.0,
                    "debt_service_exports": 9.0,
                    "reserves_months_imports": 1.0,
                },
            ),
            (
                "tied",
                2024,
                {
                    "inflation": 5.0,
                    "gov_debt_gdp": 10.0,
                    "reserves_months_imports": 8.0,
                },
            ),
            (
                "calm",
                2024,
                {"inflation": 1.0, "gov_debt_gdp": 10.0, "ext_debt_gni": 1.0},
            ),
            (
                "alone",
                2019,
                {"inflation": 5.0, "ext_debt_gni": 9.0, "reserves_months_imports": 1.0},
            ),
        )
    )
    assert_same_rows(
        risk_df.drop("year", "date_loaded"),
        [
            ("none", 0, 0, None, None, 0, None, None, "Insufficient data"),
            ("internal", 2, 0, 87.5, None, 2, 87.5, None, "Insufficient data"),
            ("external", 0, 3, None, 75.0, 3, 75.0, 1, "High"),
            ("tied", 2, 1, 62.5, 0.0, 3, 31.25, 0, "Low"),
            ("calm", 2, 1, 50.0, 75.0, 3, 62.5, 0, "Medium"),
            ("alone", 1, 2, 0.0, 50.0, 3, 25.0, 0, "Low"),
        ],
    )


@pytest.fixture
def ladder(wide):
    """Build a panel of eleven countries whose codes ("0" to "100") equal their subscores on four measures."""
    measures = ["inflation", "gov_debt_gdp", "ext_debt_gni", "debt_service_exports"]
    return wide(
        *(
            (str(score), 2024, dict.fromkeys(measures, float(score)))
            for score in range(0, 101, 10)
        )
    )


def test_score_at_threshold_falls_in_higher_band(ladder):
    bands = dict(to_sorted_rows(score_risk(ladder).select("country_code", "risk_band")))
    assert [bands[score] for score in ("30", "40", "60", "70")] == [
        "Low",
        "Medium",
        "Medium",
        "High",
    ]


def test_weighted_risk_flags_are_set_at_70_and_above(ladder):
    scores = {row[0]: row[2:] for row in to_sorted_rows(score_weighted_risk(ladder))}
    assert scores["60"] == pytest.approx((60, 60, 60, 0, 0, 0, None))
    assert scores["70"] == pytest.approx((70, 70, 70, 1, 1, 1, None))


@pytest.fixture
def two_loads(tmp_path):
    first_load = {"kept": 1.0, "revised": None, "withdrawn": 3.0}
    second_load = {"kept": 1.0, "revised": 2.0, "added": None}
    return write_tables(
        tmp_path / "data",
        ingest_runs=[run("new")],
        raw_countries=[make_country_row("kept")],
        raw_indicators=[
            make_observation_row(country, 2024, "inflation", value, run_id)
            for run_id, values in (("old", first_load), ("mid", second_load))
            for country, value in values.items()
        ],
        country_pages=[make_fetch_row(1, "new", [{"id": "landed"}])],
        indicator_pages=[
            make_fetch_row(1, "new", [entry("landed", 2024, "inflation", 1.0)])
        ],
    )


def test_missing_data_dir_fails_without_publishing_empty_models(
    spark, warehouse, tmp_path
):
    with pytest.raises(FileNotFoundError, match="raw_countries"):
        models.build_models(spark, Project(spark, str(tmp_path / "nowhere"), warehouse))
    assert not warehouse.has("country_year_wide")


def test_staging_view_reflects_raw_table_appends(spark, warehouse, two_loads):
    project = Project(spark, two_loads, warehouse)
    assert models.staged_indicators(spark, project).count() == 3
    new_load_df = small_frame(
        spark,
        [make_observation_row("late", 2024, "inflation", 1.0, "new")],
        SCHEMAS["raw_indicators"],
    )
    project.raw_table("raw_indicators").append(new_load_df)
    assert to_sorted_rows(
        warehouse.read("staged_indicators").select("country_code")
    ) == [("late",)]


def test_interrupted_pipeline_keeps_previous_scores_until_restart(
    spark, warehouse, two_loads
):
    project = Project(spark, two_loads, warehouse)
    models.build_models(spark, project)
    assert {outcome.name for outcome in project.report.errors} == {"known_country"}

    with stopped_while_writing("risk_scores"):
        ingest.pages_to_risk_scores(spark, project)
    assert to_sorted_rows(warehouse.read("risk_scores").select("country_code")) == [
        ("added",),
        ("kept",),
        ("revised",),
    ]

    restarted_project = Project(spark, two_loads, reopen_with_fresh_catalog(warehouse))
    assert to_sorted_rows(
        ingest.pages_to_risk_scores(spark, restarted_project).select("country_code")
    ) == [("landed",)]
    assert restarted_project.table("raw_indicators").count() == 7
    assert [outcome.status for outcome in restarted_project.report.outcomes] == [
        "pass"
    ] * 27


def test_merge_recovers_from_interruption_and_is_idempotent(
    spark, warehouse, two_loads
):
    def run_merge(target_warehouse):
        actions_df = history.wide_refresh_merge(
            spark, Project(spark, two_loads, target_warehouse)
        )
        return dict(to_sorted_rows(actions_df.select("country_code", "action")))

    with stopped_while_writing(f"{refresh.TABLE}_actions"):
        run_merge(warehouse)
    reopened_warehouse = reopen_with_fresh_catalog(warehouse)
    assert run_merge(reopened_warehouse) == {
        "kept": "unchanged",
        "revised": "update",
        "withdrawn": "delete",
        "added": "insert",
    }
    assert run_merge(reopened_warehouse) == dict.fromkeys(
        ["kept", "revised", "added"], "unchanged"
    )
    merged_df = reopened_warehouse.read(refresh.TABLE).select(
        "country_code", "inflation"
    )
    assert to_sorted_rows(merged_df) == [
        ("added", None),
        ("kept", 1.0),
        ("revised", 2.0),
    ]
