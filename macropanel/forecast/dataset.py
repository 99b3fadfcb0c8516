"""Time-based train/validation splits and feature vectorization without look-ahead leakage."""

from __future__ import annotations

import math
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from macropanel.indicators import FEATURES, TARGET
from macropanel.runtime import materialize

# Default clipping threshold in standard deviations, so hyperinflation and data entry errors do not dominate a fit.
OUTLIER_LIMIT = 3.0

SCALING_DIGITS = 10


@dataclass(frozen=True)
class Moments:
    """A column's non-null count, mean and population standard deviation over the training set."""

    filled: int = 0
    center: float | None = None
    spread: float | None = None


@dataclass(frozen=True)
class Scaling:
    """Preprocessing parameters fitted on the training set: the moments of the features and target.

    Features are clipped at `limit` standard deviations from their mean. A limit of 0 disables clipping.
    """

    moments: Mapping[str, Moments]
    limit: float

    @property
    def target(self) -> Moments:
        """The target's moments. The target is never null in the training set."""
        return self.moments[TARGET]

    def standardised(self) -> Column:
        """Return the features as an array of z-scores, using 0 for nulls and zero-variance features."""

        def z_score_sql(name: str) -> str:
            moments = self.moments[name]
            if not moments.spread or not math.isfinite(moments.spread):
                return "0D"
            # Round the moments: their last digits depend on summation order and could move a value across a tree split.
            decimals = SCALING_DIGITS - math.ceil(math.log10(moments.spread))
            mean = round(moments.center, decimals)
            stddev = round(moments.spread, decimals)
            z_score = f"coalesce(({name} - ({mean!r}D)) / {stddev!r}D, 0D)"
            return (
                f"least(greatest({z_score}, {-self.limit}D), {self.limit}D)"
                if self.limit
                else z_score
            )

        return F.expr(f"array({', '.join(map(z_score_sql, FEATURES))})")

    def vectors(self, df: DataFrame) -> DataFrame:
        """Add the `features` and `label` columns that MLlib expects."""
        return df.withColumns(
            {"features": array_to_vector(self.standardised()), "label": F.col(TARGET)}
        )


@dataclass(frozen=True)
class Fold:
    """A split that validates on one year and trains on all earlier labelled rows."""

    year: int
    training: DataFrame
    validation: DataFrame
    scaling: Scaling


class Dataset:
    """The panel's features and targets, materialized once because training scans them repeatedly."""

    def __init__(self, panel_df: DataFrame, outlier_limit: float = OUTLIER_LIMIT):
        if not 0 <= outlier_limit < math.inf:
            raise ValueError(
                "The outlier limit is a number of spreads, or 0 for no clipping."
            )
        self.outlier_limit = outlier_limit
        self.spark = panel_df.sparkSession
        self.rows = materialize(
            panel_df.select("country_code", "year", *FEATURES, TARGET)
        )
        self._labelled = self.rows.filter(F.col(TARGET).isNotNull())
        self.labelled_years = sorted(
            year for (year,) in self._labelled.select("year").distinct().collect()
        )

    def fold(self, year: int) -> Fold:
        """Return the fold that validates on `year`, which must be a labelled year other than the first."""
        train_df = self._labelled.filter(F.col("year") < year)
        scaling = Scaling(_compute_moments(train_df), self.outlier_limit)
        return Fold(
            year, train_df, self._labelled.filter(F.col("year") == year), scaling
        )

    def last_fold(self) -> Fold | None:
        """Return the fold for the last labelled year, or None if there is no earlier year to train on."""
        return (
            self.fold(self.labelled_years[-1]) if len(self.labelled_years) > 1 else None
        )


def _compute_moments(train_df: DataFrame) -> dict[str, Moments]:
    columns = (*FEATURES, TARGET)
    exploded_df = train_df.selectExpr(
        f"posexplode(array({', '.join(columns)})) AS (at, value)"
    )
    stddev = F.expr("if(min(value) = max(value), 0D, stddev_pop(value))")
    stats_df = exploded_df.groupBy("at").agg(F.count("value"), F.avg("value"), stddev)
    return {columns[index]: Moments(*moments) for index, *moments in stats_df.collect()}
