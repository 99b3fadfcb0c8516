"""Expanding-window backtest: evaluate each year's forecast using a model trained only on earlier years."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from macropanel.forecast.dataset import Dataset
from macropanel.forecast.linear import elastic_net
from macropanel.runtime import concurrently, small_frame


def rolling_backtest(dataset: Dataset) -> DataFrame:
    """Return the RMSE of a retrained model and two naive baselines for each validation year.

    The baselines are the training mean and persistence (unchanged growth). Folds are trained concurrently.
    """

    def evaluate_year(year: int) -> Row:
        fold = dataset.fold(year)
        scaling = fold.scaling
        train_mean = F.lit(fold.scaling.target.center)
        model = elastic_net(scaling).fit(scaling.vectors(fold.training))
        forecasts = (
            train_mean,
            F.coalesce("gdp_pc_growth", train_mean),
            F.col("prediction"),
        )
        scored_df = model.transform(scaling.vectors(fold.validation))
        return scored_df.select(
            F.lit(year),
            F.lit(scaling.target.filled),
            F.count("*"),
            *map(_rmse, forecasts),
        ).first()

    return small_frame(
        dataset.spark,
        concurrently(dataset.spark, evaluate_year, dataset.labelled_years[1:]),
        "validation_year bigint, train_rows bigint, validation_rows bigint, mean_rmse double,"
        " persistence_rmse double, model_rmse double",
    )


def _rmse(forecast: Column) -> Column:
    return F.sqrt(F.avg(F.pow(F.col("label") - forecast, 2)))
