"""A sparse linear model with interpretable, auditable coefficients."""

from __future__ import annotations

from dataclasses import replace

from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame

from macropanel.forecast.dataset import Dataset, Scaling
from macropanel.indicators import FEATURES
from macropanel.runtime import small_frame

L1_PENALTY = 0.025
L2_PENALTY = 0.0125


def elastic_net(scaling: Scaling) -> LinearRegression:
    """Build an estimator that minimizes half the mean squared error plus the L1 and L2 penalties.

    The normal-equation solver scans the data once and then iterates only on the covariance matrix.
    """
    # MLlib halves the L2 penalty and divides it by the label's standard deviation.
    scaled_l2 = 2 * L2_PENALTY * scaling.target.spread
    return LinearRegression(
        regParam=L1_PENALTY + scaled_l2,
        elasticNetParam=L1_PENALTY / (L1_PENALTY + scaled_l2),
        standardization=False,
        solver="normal",
        maxIter=10_000,
        tol=1e-12,
    )


def coefficients(dataset: Dataset) -> DataFrame:
    """Return the intercept and coefficients fitted on the last fold's standardized, unclipped training features."""
    terms = []
    if fold := dataset.last_fold():
        model = elastic_net(fold.scaling).fit(
            replace(fold.scaling, limit=0).vectors(fold.training)
        )
        terms.append(("intercept", None, None, model.intercept))
        for name, weight in zip(
            FEATURES, model.coefficients.toArray().tolist(), strict=True
        ):
            terms.append(
                (
                    name,
                    fold.scaling.moments[name].center,
                    fold.scaling.moments[name].spread,
                    weight,
                )
            )
    return small_frame(
        dataset.spark,
        terms,
        "term string, center double, spread double, coefficient double",
    )
