"""Test that approximate jobs stay within their documented error bounds."""

from bisect import bisect_left, bisect_right

import pytest

from macropanel.plans import exploration
from macropanel.plans.exploration_sql import RISK_SUBSCORES
from macropanel.plans.models_sql import TRACKED_CODES
from tests.support.tables import to_sorted_rows, run_sql


@pytest.fixture(params=["awkward_dir", "empty_dir", "sf0.1"])
def folder(request, sample_root):
    return (
        request.getfixturevalue(request.param)
        if request.param.endswith("dir")
        else str(sample_root / request.param)
    )


def test_subscores_are_within_one_point(spark, folder):
    estimates = to_sorted_rows(exploration.approx_risk_subscores(spark, folder))
    for estimate, exact in zip(
        estimates, to_sorted_rows(run_sql(RISK_SUBSCORES, folder)), strict=True
    ):
        assert estimate[:2] == exact[:2]
        assert estimate[2:] == pytest.approx(exact[2:], abs=1)
        assert all(0 <= score <= 100 for score in estimate[2:] if score is not None)


def test_quantiles_are_observed_values_within_one_percent_rank_error(spark, folder):
    groups_sql = f"""
    SELECT load_ts, indicator_code, count(*), list(value ORDER BY value) FROM raw_indicators
    WHERE value IS NOT NULL AND indicator_code IN ({TRACKED_CODES}) GROUP BY ALL
    """
    estimates = to_sorted_rows(exploration.approx_indicator_quantiles(spark, folder))
    for estimate, (*group, values) in zip(
        estimates, to_sorted_rows(run_sql(groups_sql, folder)), strict=True
    ):
        assert list(estimate[:3]) == group
        assert list(estimate[3:]) == sorted(estimate[3:])
        for probability, quantile in zip(
            (0.05, 0.25, 0.5, 0.75, 0.95), estimate[3:], strict=True
        ):
            assert quantile in values
            assert bisect_left(values, quantile) <= (probability + 0.01) * len(values)
            assert bisect_right(values, quantile) >= (probability - 0.01) * len(values)


def test_distinct_counts_are_within_five_percent(spark, folder):
    counts_sql = """
    SELECT run_id, count(*), count(DISTINCT country_iso3), count(DISTINCT indicator_code),
           count(DISTINCT (country_iso3, year, indicator_code))
    FROM raw_indicators GROUP BY ROLLUP (run_id)
    """
    estimates = to_sorted_rows(exploration.approx_load_cardinalities(spark, folder))
    for estimate, exact in zip(
        estimates, to_sorted_rows(run_sql(counts_sql, folder)), strict=True
    ):
        assert estimate[:2] == exact[:2]
        assert estimate[2:] == pytest.approx(exact[2:], rel=0.05)
