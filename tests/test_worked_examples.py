"""Tests that run jobs on small synthetic datasets with hand-calculated expected values."""

import json
from datetime import date

import pytest

from macropanel.indicators import MEASURE_CODES, TARGET
from macropanel.plans import dashboards, exploration, history, ingest, models, traffic
from macropanel.project import Project
from macropanel.runtime import small_frame
from macropanel.sources.schemas import SCHEMAS
from tests.support.rows import (
    LOAD_TIMES,
    make_fetch_row,
    make_country_row,
    make_observation_row,
    run,
)
from tests.support.tables import (
    assert_same_rows,
    parse_utc_timestamp,
    to_sorted_rows,
    write_tables,
)

UNRATED = "Insufficient data"


def _make_risk_indicator_rows(country, year, value, run_id="old"):
    """Build three risk indicator rows with the same value, so the country's score is the percent rank of that value."""
    return [
        make_observation_row(country, year, name, value, run_id)
        for name in ("inflation", "gov_debt_gdp", "ext_debt_gni")
    ]


def _make_country_row(code, name, region, income, lat=None):
    return (
        code,
        None,
        name,
        region,
        income,
        None,
        None,
        lat,
        None,
        LOAD_TIMES["old"],
        "old",
    )


@pytest.fixture(scope="module")
def world(spark, tmp_path_factory):
    """Return a project where XXX is missing from the country table and ZZZ has no observations.

    Overall scores by year: 2020: AAA 0, BBB 50, XXX 100. 2021: BBB unrated, AAA and XXX tied at 50. 2023: only AAA, at 0.
    """
    values_by_year = {
        2020: {"AAA": 1, "BBB": 2, "XXX": 3},
        2021: {"AAA": 5, "XXX": 5},
        2023: {"AAA": 9},
    }
    growth = [("AAA", 2020, 1), ("AAA", 2021, 2), ("AAA", 2023, 6), ("BBB", 2021, 3)]
    rows = [
        row
        for year in values_by_year
        for country, value in values_by_year[year].items()
        for row in _make_risk_indicator_rows(country, year, value)
    ]
    data_dir = write_tables(
        tmp_path_factory.mktemp("world"),
        raw_indicators=rows
        + [
            make_observation_row(country, year, "gdp_pc_growth", value)
            for country, year, value in growth
        ],
        raw_countries=[
            _make_country_row("AAA", "Aland", "South", "Low", 95.0),
            _make_country_row("AAA", "Zland", "North", "High"),
            _make_country_row("BBB", None, "North", "High"),
            _make_country_row("ZZZ", "Zed", None, None),
        ],
    )
    return Project(spark, data_dir)


def test_risk_map_excludes_unmatched_countries_after_ranking(spark, world):
    feed_df = dashboards.risk_map_feed(spark, world)
    assert_same_rows(
        feed_df.select(
            "country_code",
            "year",
            "country_name",
            "region",
            "capital_lat",
            "risk_overall_score",
            "risk_band",
        ),
        [
            ("AAA", 2020, "Aland", "South", 95.0, 0.0, "Low"),
            ("AAA", 2021, "Aland", "South", 95.0, 50.0, "Medium"),
            ("AAA", 2023, "Aland", "South", 95.0, 0.0, "Low"),
            ("BBB", 2020, None, "North", None, 50.0, "Medium"),
            ("BBB", 2021, None, "North", None, None, UNRATED),
        ],
    )


def test_leaderboard_breaks_ties_by_country_code_and_lags_rank_by_exactly_one_year(
    spark, world
):
    assert to_sorted_rows(dashboards.risk_leaderboard(spark, world)) == [
        (2020, 1, "XXX", 100.0, "High", None),
        (2020, 2, "BBB", 50.0, "Medium", None),
        (2020, 3, "AAA", 0.0, "Low", None),
        (2021, 1, "AAA", 50.0, "Medium", 3),
        (2021, 2, "XXX", 50.0, "Medium", 1),
        (2023, 1, "AAA", 0.0, "Low", None),
    ]


def test_country_profile_includes_every_listed_country(spark, world):
    assert_same_rows(
        dashboards.country_profile(spark, world),
        [
            ("AAA", "Aland", 3, 3.0, 3, 0, 50 / 3, 2023, 0.0, "Low"),
            ("BBB", None, 2, 3.0, 1, 0, 50.0, 2020, 50.0, "Medium"),
            ("ZZZ", "Zed", 0, None, 0, 0, None, None, None, None),
        ],
    )


def test_regional_summary_groups_unmatched_countries_under_null_region(spark, world):
    assert_same_rows(
        dashboards.regional_risk_summary(spark, world),
        [
            (2020, "North", "High", 2, 2, 0, 25.0, 50.0),
            (2020, None, None, 1, 1, 1, 100.0, 100.0),
            (2021, "North", "High", 2, 1, 0, 50.0, 50.0),
            (2021, None, None, 1, 1, 0, 50.0, 50.0),
            (2023, "North", "High", 1, 1, 0, 0.0, 0.0),
        ],
    )


def test_risk_band_transitions_require_consecutive_years(spark, world):
    transitions = [("High", "Medium"), ("Low", "Medium"), ("Medium", UNRATED)]
    assert to_sorted_rows(dashboards.risk_band_transitions(spark, world)) == [
        (2020, *transition, 1, 1.0) for transition in transitions
    ]


def test_build_dashboards_publishes_all_tables(spark, world):
    assert dict(dashboards.build_dashboards(spark, world).collect()) == {
        "risk_map_feed": 5,
        "risk_leaderboard": 6,
        "country_profile": 3,
        "regional_risk_summary": 5,
        "risk_band_transitions": 3,
    }


def test_feature_mart_takes_region_and_income_level_from_same_country_row(spark, world):
    counts_df = (
        models.feature_mart(spark, world)
        .groupBy("country_code", "region", "income_level")
        .count()
    )
    assert to_sorted_rows(counts_df) == [
        ("AAA", "North", "High", 3),
        ("BBB", "North", "High", 2),
        ("XXX", None, None, 2),
    ]


def test_release_checks_flag_null_classifications_and_targets_across_year_gaps(
    spark, world
):
    results = to_sorted_rows(models.documented_model_tests(spark, world))
    assert len(results) == 9
    assert [result[:4] for result in results if result[4] != "pass"] == [
        ("feature_mart", "not_null_income_level", 7, 2),
        ("feature_mart", "not_null_region", 7, 2),
        ("growth_targets", "next_year_exists", 3, 1),
    ]


def test_correlations_use_pairwise_complete_observations(spark, world):
    """Rows with a non-null target have inflation (1, 5, 2), growth (1, 2, null) and target (2, 6, 3)."""
    correlations = {
        row[:2]: row[2:]
        for row in to_sorted_rows(exploration.measure_correlations(spark, world))
    }
    assert len(correlations) == 66
    assert correlations["inflation", TARGET] == pytest.approx((3, 1.0))
    assert correlations["gdp_pc_growth", "inflation"] == pytest.approx((2, 1.0))
    assert correlations["inflation", "unemployment"] == (0, None)


def test_panel_gaps_distinguish_null_values_from_missing_rows(spark, tmp_path):
    observations = [
        ("AAA", 2020, 1.0),
        ("AAA", 2020, None),
        ("AAA", 2021, None),
        ("AAA", 2019, None),
        ("XXX", 2022, None),
    ]
    rows = [
        make_observation_row(country, year, "inflation", value)
        for country, year, value in observations
    ]
    data_dir = write_tables(
        tmp_path, raw_indicators=rows, raw_countries=[make_country_row("AAA")] * 2
    )
    gaps = to_sorted_rows(exploration.panel_gaps(spark, data_dir))
    assert len(gaps) == 6 * 11 - 1
    assert [gap for gap in gaps if gap[3] != "no_row"] == [
        ("AAA", 2021, MEASURE_CODES["inflation"], "null_value")
    ]


@pytest.fixture(scope="module")
def three_loads(tmp_path_factory):
    """Write three loads. The second swaps the ranks of AAA and BBB and omits CCC; the third has only CCC, with duplicate keys."""
    values_by_run = {
        "old": {"AAA": 1, "BBB": 2, "CCC": 3},
        "mid": {"AAA": 4, "BBB": 2},
        "new": {"CCC": 3},
    }
    rows = [
        row
        for run_id in values_by_run
        for code, value in values_by_run[run_id].items()
        for row in _make_risk_indicator_rows(code, 2024, value, run_id)
    ]
    return write_tables(
        tmp_path_factory.mktemp("loads"),
        raw_indicators=rows + _make_risk_indicator_rows("CCC", 2024, None, "new"),
        raw_countries=[
            make_country_row("AAA"),
            make_country_row("CCC", "new"),
            (*make_country_row("AAA")[:-1], "stray"),
        ],
        ingest_runs=[run("old"), run("mid"), ("idle", *run("new")[1:])],
    )


def test_reconciliation_detects_orphans_duplicates_and_partial_loads(
    spark, three_loads
):
    assert to_sorted_rows(history.load_reconciliation(spark, three_loads)) == [
        ("idle", 0, 0, 0, 0, "not_loaded", True),
        ("mid", 0, 6, 6, 0, "indicators_only", True),
        ("new", 1, 6, 0, 3, "loaded", False),
        ("old", 1, 9, 6, 0, "loaded", True),
        ("stray", 1, 0, 0, 0, "countries_only", False),
    ]


def test_revisions_compare_consecutive_loads(spark, three_loads):
    old, mid, new = LOAD_TIMES.values()
    revisions_df = history.snapshot_revisions(spark, three_loads).filter(
        f"indicator_code = '{MEASURE_CODES['inflation']}'"
    )
    assert to_sorted_rows(revisions_df.drop("year", "indicator_code")) == [
        (mid, old, "AAA", "revised", 1.0, 4.0, 3.0),
        (mid, old, "CCC", "removed", 3.0, None, None),
        (new, mid, "AAA", "removed", 4.0, None, None),
        (new, mid, "BBB", "removed", 2.0, None, None),
        (new, mid, "CCC", "added", None, 3.0, None),
    ]


def test_risk_scores_are_computed_per_load_and_lag_band_by_exactly_one_load(
    spark, three_loads
):
    old, mid, new = LOAD_TIMES.values()
    assert to_sorted_rows(
        history.risk_scores_by_load(spark, three_loads).drop(
            "year", "overall_components"
        )
    ) == [
        (old, "AAA", 0.0, "Low", None),
        (old, "BBB", 50.0, "Medium", None),
        (old, "CCC", 100.0, "High", None),
        (mid, "AAA", 100.0, "High", "Low"),
        (mid, "BBB", 0.0, "Low", "Medium"),
        (new, "CCC", 0.0, "Low", None),
    ]


def test_page_audit_counts_expected_pages_never_requested(spark, tmp_path):
    def make_paginated_fetch_row(fetch_id, page_no, entries):
        return *make_fetch_row(fetch_id, "new", [], page_no)[:-1], json.dumps(
            [{"pages": 4}, entries]
        )

    attempts = [
        make_paginated_fetch_row(3, 1, [{}] * 5),
        make_paginated_fetch_row(2, 1, [{}] * 2),
        make_paginated_fetch_row(4, 9, None),
    ]
    data_dir = write_tables(
        tmp_path,
        indicator_pages=[
            *attempts,
            make_fetch_row(1, "new", [], page_no=2, status=503),
        ],
        country_pages=[
            make_fetch_row(1, "new", [{}]),
            make_fetch_row(2, "mid", [], status=500),
        ],
    )
    assert to_sorted_rows(ingest.landed_page_audit(spark, data_dir)) == [
        ("country", "mid", 1, 1, 1, 0, 0, None, None, False),
        ("country", "new", 1, 1, 0, 1, 1, 1, 0, True),
        ("indicator", "new", 1, 4, 1, 2, 2, 4, 3, False),
    ]


LATE_JANUARY = parse_utc_timestamp("2026-01-31T23:59")
EARLY_FEBRUARY = parse_utc_timestamp("2026-02-01T00:01")
VISITS = [
    *[
        (
            1,
            7,
            LATE_JANUARY,
            "download",
            "/map?utm_source=mail&utm_medium=",
            "https://news.example/a?b",
        )
    ]
    * 2,
    (2, 7, LATE_JANUARY, "view", "/?x_utm_source=mail", "news.example?c"),
    (3, None, LATE_JANUARY, "View", "/?utm_source=mail", "android-app://news.example"),
    *[(4, 8, EARLY_FEBRUARY, "view", "/?utm_medium=a%20b", "")] * 2,
    (5, 9, None, "view", None, None),
]


def test_campaign_traffic_counts_distinct_visits_by_utc_month(spark, tmp_path):
    assert to_sorted_rows(
        traffic.campaign_traffic(spark, write_tables(tmp_path, dashboard_visits=VISITS))
    ) == [
        (date(2026, 1, 1), "news.example", "mail", None, 3, 1, 1),
        (date(2026, 2, 1), "", None, "a%20b", 1, 1, 0),
    ]


@pytest.mark.parametrize(
    ("visits", "expected"),
    [
        (VISITS, [(1, "", 2), (2, None, 1), (3, "news.example?c", 1)]),
        (VISITS[:2], [(1, "none", 0)]),
    ],
)
def test_top_values_count_duplicates_and_sort_nulls_first_on_ties(
    spark, tmp_path, visits, expected
):
    assert (
        to_sorted_rows(
            traffic.top_column_values(
                spark, write_tables(tmp_path, dashboard_visits=visits)
            )
        )
        == expected
    )


def test_monthly_visits_unions_tables_excluding_backups(spark, warehouse, empty_dir):
    tables = {
        "visits_202601": VISITS[:3],
        "visits_202602": VISITS[4:5],
        "visits_2026_backup": VISITS,
        "other": VISITS,
    }
    for name, rows in tables.items():
        warehouse.replace(name, small_frame(spark, rows, SCHEMAS["dashboard_visits"]))
    union_df = traffic.monthly_visits(spark, Project(spark, empty_dir, warehouse))
    assert union_df.columns == [
        "source_relation",
        "visit_id",
        "user_id",
        "visited_at",
        "event",
    ]
    assert to_sorted_rows(union_df.select("source_relation", "visit_id")) == [
        *[("visits_202601", 1)] * 2,
        ("visits_202601", 2),
        ("visits_202602", 4),
    ]
