"""Jobs that train, evaluate and apply models of next-period GDP per capita growth.

Features are clipped at `outlier_limit` standard deviations from their mean; 0 disables clipping.
The first four jobs share one persisted model selection result per load, so they always agree on the best model.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from macropanel.forecast.backtest import rolling_backtest
from macropanel.forecast.dataset import OUTLIER_LIMIT
from macropanel.forecast.linear import coefficients
from macropanel.forecast.publishing import publish_forecasts, build_training_dataset
from macropanel.models.build import Build
from macropanel.project import Project, Source


def growth_model_leaderboard(
    spark: SparkSession, source: Source, *, outlier_limit: float = OUTLIER_LIMIT
) -> DataFrame:
    """Publish evaluation metrics for three algorithms and a baseline on the last labelled year."""
    return publish_forecasts(
        Build(Project.of(spark, source)), ["growth_model_leaderboard"], outlier_limit
    )[0]


def growth_forecast_scoring(
    spark: SparkSession, source: Source, *, outlier_limit: float = OUTLIER_LIMIT
) -> DataFrame:
    """Publish the best model's prediction for every country-year, labelled or not.

    `split` indicates whether a row belongs to the training, holdout or forecast set.
    """
    return publish_forecasts(
        Build(Project.of(spark, source)), ["growth_forecast_scoring"], outlier_limit
    )[0]


def growth_feature_importance(
    spark: SparkSession, source: Source, *, outlier_limit: float = OUTLIER_LIMIT
) -> DataFrame:
    """Publish feature importances for the best non-baseline model.

    Importance is the increase in error on the holdout year without the feature, normalised to sum to 1.
    """
    return publish_forecasts(
        Build(Project.of(spark, source)), ["growth_feature_importance"], outlier_limit
    )[0]


def build_forecasts(
    spark: SparkSession, source: Source, *, outlier_limit: float = OUTLIER_LIMIT
) -> DataFrame:
    """Publish the leaderboard, predictions and importances from one model selection run; return the leaderboard."""
    return publish_forecasts(
        Build(Project.of(spark, source)), outlier_limit=outlier_limit
    )[0]


def growth_rolling_backtest(
    spark: SparkSession, source: Source, *, outlier_limit: float = OUTLIER_LIMIT
) -> DataFrame:
    """Backtest each year by retraining on earlier years, and compare the error with two naive baselines."""
    return rolling_backtest(
        build_training_dataset(Build(Project.of(spark, source)), outlier_limit)
    )


def growth_linear_model(spark: SparkSession, source: Source) -> DataFrame:
    """Fit the sparse linear model on unclipped features and return its coefficients and scaling parameters."""
    return coefficients(build_training_dataset(Build(Project.of(spark, source))))
