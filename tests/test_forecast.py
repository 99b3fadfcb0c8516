"""Test forecasts for holdout accuracy, against NumPy references, and on degenerate panels."""

import math
from random import Random

import numpy as np
import pytest
from pyspark.ml import Estimator

from macropanel.forecast.backtest import rolling_backtest
from macropanel.forecast.dataset import Dataset
from macropanel.forecast.linear import coefficients
from macropanel.forecast.tournament import ModelSelector
from macropanel.indicators import FEATURES, TARGET
from macropanel.plans import forecasts
from macropanel.plans.models_sql import GROWTH_TARGETS
from macropanel.project import Project
from macropanel.runtime import overridden, small_frame
from tests.support.rows import make_observation_row
from tests.support.stops import reopen_with_fresh_catalog
from tests.support.tables import assert_same_rows, run_sql, write_tables


def _rmse(errors) -> float:
    return math.sqrt(np.mean(np.square(errors)))


@pytest.fixture(scope="module")
def large_dir(sample_root):
    """Return the path to the only sample with enough training rows to evaluate accuracy."""
    return str(sample_root / "sf0.1")


@pytest.fixture(scope="module")
def labelled(large_dir):
    return run_sql(GROWTH_TARGETS, large_dir).to_pandas()


@pytest.fixture(scope="module")
def training(labelled):
    return labelled[labelled.year < labelled.year.max()]


@pytest.fixture(scope="module")
def published(spark, large_dir):
    project = Project(spark, large_dir)
    forecasts.build_forecasts(spark, project)
    return lambda name: project.warehouse.read(f"growth_{name}").toArrow().to_pandas()


def test_best_model_outperforms_mean_baseline_on_holdout_year(
    published, labelled, training
):
    leaderboard = (
        published("model_leaderboard").sort_values("position").set_index("model")
    )
    holdout = labelled.drop(training.index)
    assert sorted(leaderboard.index) == [
        "baseline_mean",
        "candidate_1",
        "candidate_2",
        "candidate_3",
    ]
    assert set(zip(leaderboard.train_rows, leaderboard.validation_rows)) == {
        (len(training), len(holdout))
    }
    assert leaderboard.rmse["baseline_mean"] == pytest.approx(
        _rmse(holdout[TARGET] - training[TARGET].mean())
    )
    assert leaderboard.rmse.is_monotonic_increasing and list(leaderboard.is_best) == [
        True,
        False,
        False,
        False,
    ]
    assert leaderboard.rmse.iloc[0] <= 0.8 * leaderboard.rmse["baseline_mean"]


def test_leaderboard_is_independent_of_partitioning(spark, published, large_dir):
    with overridden(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        recomputed = forecasts.growth_model_leaderboard(spark, large_dir)
    assert_same_rows(recomputed, published("model_leaderboard").itertuples(index=False))


def test_best_model_scores_every_row(published, training):
    scoring = published("forecast_scoring")
    best_model = published("model_leaderboard").query("is_best").iloc[0]
    assert set(scoring.model) == {best_model.model}
    assert np.isfinite(scoring.prediction).all()
    assert (scoring.split == "train").sum() == len(training)
    assert ((scoring.split == "forecast") == scoring.residual.isna()).all()
    assert _rmse(scoring.residual[scoring.split == "validation"]) == pytest.approx(
        best_model.rmse
    )


def test_past_growth_has_highest_feature_importance(published, training):
    importance = published("feature_importance").sort_values("position")
    assert (
        dict(zip(importance.feature, importance.filled_rows))
        == training[list(FEATURES)].count().to_dict()
    )
    assert importance.importance.sum() == pytest.approx(1)
    assert (
        importance.importance.is_monotonic_decreasing
        and importance.importance.min() >= 0
    )
    assert importance.feature.iloc[0].endswith(("gdp_pc_growth", "gdp_growth"))


def test_linear_model_matches_coordinate_descent_reference(spark, large_dir, training):
    values = training[list(FEATURES)]
    x = ((values - values.mean()) / values.std(ddof=0)).fillna(0).to_numpy()
    gram = x.T @ x / len(x)
    xty = x.T @ training[TARGET].to_numpy() / len(x)
    weights = np.zeros(len(FEATURES))
    for j in list(range(len(FEATURES))) * 3000:
        rho = xty[j] - gram[j] @ weights + gram[j, j] * weights[j]
        weights[j] = np.sign(rho) * max(abs(rho) - 0.025, 0) / (gram[j, j] + 2 * 0.0125)

    model = (
        forecasts.growth_linear_model(spark, large_dir)
        .toArrow()
        .to_pandas()
        .set_index("term")
    )
    assert model.coefficient["intercept"] == pytest.approx(
        training[TARGET].mean(), abs=1e-4
    )
    assert list(model.coefficient[list(FEATURES)]) == pytest.approx(
        list(weights), abs=1e-4
    )
    assert list(model.center[list(FEATURES)]) == pytest.approx(list(values.mean()))
    assert list(model.spread[list(FEATURES)]) == pytest.approx(list(values.std(ddof=0)))


def test_backtest_evaluates_every_year_except_first(spark, large_dir, labelled):
    expected = []
    for year in sorted(set(labelled.year))[1:]:
        train, holdout = labelled[labelled.year < year], labelled[labelled.year == year]
        baselines = (
            train[TARGET].mean(),
            holdout.gdp_pc_growth.fillna(train[TARGET].mean()),
        )
        expected.append(
            (
                year,
                len(train),
                len(holdout),
                *(_rmse(holdout[TARGET] - pred) for pred in baselines),
            )
        )
    folds = sorted(forecasts.growth_rolling_backtest(spark, large_dir).collect())
    assert_same_rows([fold[:-1] for fold in folds], expected)
    assert all(math.isfinite(fold.model_rmse) for fold in folds)
    assert folds[-1].model_rmse <= 0.8 * folds[-1].mean_rmse


@pytest.fixture(scope="module")
def persistent_growth_dir(tmp_path_factory):
    """Write a country panel with autoregressive growth, missing values, duplicates and inflation outliers."""
    random = Random(7)
    rows = [
        make_observation_row(code, 2024, "inflation", None)
        for code in ("blank", "blank too")
    ]
    for country in map(str, range(150)):
        growth = random.gauss(2, 3)
        for year in range(2020, 2025):
            growth = 0.9 * growth + random.gauss(0.2, 0.5)
            reported = None if random.random() < 0.05 else growth
            rows += [
                make_observation_row(country, year, "gdp_pc_growth", reported)
            ] * random.choice([1, 1, 3])
            rows.append(
                make_observation_row(
                    country, year, "inflation", random.choice([None, 1e9, *range(20)])
                )
            )
    return write_tables(tmp_path_factory.mktemp("growth"), raw_indicators=rows)


def test_learns_autoregressive_growth_despite_dirty_data(spark, persistent_growth_dir):
    scoring = (
        forecasts.growth_forecast_scoring(spark, persistent_growth_dir)
        .toArrow()
        .to_pandas()
    )
    train, holdout = (
        scoring[scoring.split == split] for split in ("train", "validation")
    )
    assert len(scoring) == 150 * 5 + 2
    assert _rmse(holdout.residual) < 0.5 * _rmse(holdout.actual - train.actual.mean())
    first_blank, second_blank = scoring.prediction[
        scoring.country_code.str.startswith("blank")
    ]
    assert first_blank == second_blank


def test_importance_is_highest_for_true_predictor_and_zero_for_all_null_features(
    spark, persistent_growth_dir
):
    ranked = (
        forecasts.growth_feature_importance(spark, persistent_growth_dir)
        .orderBy("position")
        .collect()
    )
    assert ranked[0].feature == "gdp_pc_growth"
    assert {row.importance for row in ranked if row.filled_rows == 0} == {0}


def _dataset(spark, rows) -> Dataset:
    """Build a dataset from (year, growth, target) rows, with all other features null."""
    schema = f"country_code int, year bigint, {' double, '.join(FEATURES)} double, {TARGET} double"
    null_features = [None] * (len(FEATURES) - 1)
    panel = [
        (i, year, growth, *null_features, target)
        for i, (year, growth, target) in enumerate(rows)
    ]
    return Dataset(small_frame(spark, panel, schema))


def test_holdout_year_does_not_leak_into_training(spark):
    random = Random(0)
    train_rows = [
        (2020, growth, 2 * growth + random.random())
        for growth in (random.gauss(0, 1) for _ in range(50))
    ]
    assert_same_rows(
        *(
            coefficients(_dataset(spark, [*train_rows, (2021, value, -value)]))
            for value in (1.0, 1e6)
        )
    )


@pytest.mark.parametrize(
    "past",
    [
        [(2020, 1.0, 3.0)],
        [(2020, None, 1.0), (2020, None, 5.0)],
        [(2020, 0.1 * n, 0.1) for n in range(7)],
    ],
    ids=["one row", "no features", "constant target"],
)
def test_all_models_predict_mean_on_degenerate_training_data(spark, past):
    dataset = _dataset(spark, [*past, (2021, 9.0, 7.0), (2022, None, None)])
    mean = np.mean([target for *_, target in past])
    selector = ModelSelector(dataset)
    assert [candidate.rmse for candidate in selector.ranking] == pytest.approx(
        [7 - mean] * 4
    )
    assert all(math.isfinite(row.prediction) for row in selector.scoring().collect())
    assert {row.importance for row in selector.importance().collect()} == {0}
    assert [
        row.coefficient for row in coefficients(dataset).collect()
    ] == pytest.approx([mean, *[0] * len(FEATURES)])


@pytest.mark.parametrize(
    "rows",
    [[], [(2020, 1.0, 2.0), (2021, 2.0, None)]],
    ids=["no rows", "one labelled year"],
)
def test_no_model_is_fitted_without_training_rows(spark, rows):
    dataset = _dataset(spark, rows)
    selector = ModelSelector(dataset)
    reports = (
        selector.leaderboard(),
        selector.importance(),
        coefficients(dataset),
        rolling_backtest(dataset),
    )
    assert all(report.isEmpty() for report in reports)
    unscored = (
        [("validation", 2.0, None, None, None), ("forecast", None, None, None, None)]
        if rows
        else []
    )
    assert_same_rows(selector.scoring().drop("country_code", "year"), unscored)


def test_scoring_and_importance_reuse_saved_best_model_until_outlier_limit_changes(
    spark, warehouse, persistent_growth_dir, monkeypatch
):
    leaderboard = forecasts.growth_model_leaderboard(
        spark, Project(spark, persistent_growth_dir, warehouse)
    )
    best_model = leaderboard.where("is_best").first()
    reopened = Project(
        spark, persistent_growth_dir, reopen_with_fresh_catalog(warehouse)
    )
    assert best_model.algorithm.endswith("clipped at 3 spreads")
    with monkeypatch.context() as patch:
        patch.setattr(
            Estimator, "fit", lambda *_: pytest.fail("A model was trained again.")
        )
        scoring = (
            forecasts.growth_forecast_scoring(spark, reopened)
            .where("split = 'validation'")
            .collect()
        )
        assert forecasts.growth_feature_importance(spark, reopened).count() == len(
            FEATURES
        )
    assert {row.model for row in scoring} == {best_model.model}
    assert _rmse([row.residual for row in scoring]) == pytest.approx(best_model.rmse)

    unclipped = forecasts.growth_model_leaderboard(spark, reopened, outlier_limit=0)
    assert "elastic net" in {row.algorithm for row in unclipped.collect()}
