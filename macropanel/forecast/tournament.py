"""Model selection on the last labelled year, with predictions and feature importances for the best model."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from typing import NamedTuple

from pyspark.ml import Estimator, Transformer
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import DecisionTreeRegressor, RandomForestRegressor
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from macropanel.forecast.dataset import Dataset, Scaling
from macropanel.forecast.linear import elastic_net
from macropanel.indicators import FEATURES, TARGET
from macropanel.runtime import concurrently, small_frame

Algorithm = Callable[[Scaling], Estimator]
Algorithms = Mapping[str, Algorithm]

BASELINE = "baseline_mean"

# Each algorithm needs only a few passes over the data, regardless of row count.
ALGORITHMS: Algorithms = {
    "elastic net": elastic_net,
    "regression tree": lambda _: DecisionTreeRegressor(
        maxDepth=6, minInstancesPerNode=20, seed=0
    ),
    # Use feature subsampling only. Bootstrapping rows would make the result depend on partitioning.
    "random forest": lambda _: RandomForestRegressor(
        numTrees=20, maxDepth=7, minInstancesPerNode=10, bootstrap=False, seed=0
    ),
}

IMPORTANCE_METHOD = "rise in squared validation error when the feature is blanked"


class CandidateMetrics(NamedTuple):
    """A candidate model's name, algorithm and validation metrics."""

    name: str
    algorithm: str
    validation_rows: int
    rmse: float
    mae: float


class SelectionResult(NamedTuple):
    """The ranked candidates, best first, and the best non-baseline model."""

    ranking: list[CandidateMetrics]
    best_learned: Transformer | None


class ModelSelector:
    """Trains each algorithm on the years before the last labelled year and ranks the models on that holdout year.

    A baseline that predicts the training mean is included. Without training rows there are no candidates.
    Pass an earlier selection result for the same dataset as `verdict` to skip training.
    """

    def __init__(
        self,
        dataset: Dataset,
        algorithms: Algorithms = ALGORITHMS,
        verdict: SelectionResult | None = None,
    ):
        self._dataset = dataset
        self._fold = dataset.last_fold()
        self.verdict = verdict or self._hold(algorithms)
        self.ranking = self.verdict.ranking

    def leaderboard(self) -> DataFrame:
        """Return one row per candidate model, best first."""
        fold = self._fold
        rows = [
            (
                c.name,
                c.algorithm,
                fold.year,
                fold.scaling.target.filled,
                c.validation_rows,
                c.rmse,
                c.mae,
                rank,
            )
            for rank, c in enumerate(self.ranking, 1)
        ]
        schema = (
            "model string, algorithm string, validation_year bigint, train_rows bigint, validation_rows bigint,"
            " rmse double, mae double, position bigint"
        )
        return small_frame(self._dataset.spark, rows, schema).withColumn(
            "is_best", F.col("position") == 1
        )

    def scoring(self) -> DataFrame:
        """Score every row with the best model, including unlabelled rows."""
        df, actual = self._dataset.rows, F.col(TARGET)
        if self.ranking:
            best = self.ranking[0]
            scaling = self._fold.scaling
            model = (
                _ConstantModel(scaling.target.center)
                if best.name == BASELINE
                else self.verdict.best_learned
            )
            df = model.transform(scaling.vectors(df)).withColumn(
                "model", F.lit(best.name)
            )
        else:
            df = df.selectExpr(
                "*", "string(NULL) AS model", "double(NULL) AS prediction"
            )
        is_held_out = F.col("year") == max(self._dataset.labelled_years, default=None)
        return df.select(
            "country_code",
            "year",
            F.when(actual.isNull(), "forecast")
            .when(is_held_out, "validation")
            .otherwise("train")
            .alias("split"),
            actual.alias("actual"),
            "model",
            "prediction",
            (actual - F.col("prediction")).alias("residual"),
        )

    def importance(self) -> DataFrame:
        """Return normalized feature importances for the best non-baseline model, measured by ablation."""
        rows = []
        if best_model := self.verdict.best_learned:
            loss_increases = self._loss_without_each_feature(best_model)
            total = sum(loss_increases.values()) or 1.0
            ranked_features = sorted(
                (-increase / total, name) for name, increase in loss_increases.items()
            )
            for rank, (neg_share, name) in enumerate(ranked_features, 1):
                rows.append(
                    (
                        name,
                        self._fold.scaling.moments[name].filled,
                        IMPORTANCE_METHOD,
                        abs(neg_share),
                        rank,
                    )
                )
        schema = "feature string, filled_rows bigint, method string, importance double, position bigint"
        return small_frame(self._dataset.spark, rows, schema)

    def _hold(self, algorithms: Algorithms) -> SelectionResult:
        if self._fold is None:
            return SelectionResult([], None)
        limit = self._dataset.outlier_limit
        clip_suffix = f" on features clipped at {limit:g} spreads" if limit else ""
        specs = [(BASELINE, "training mean", None)]
        specs += [
            (f"candidate_{n}", name + clip_suffix, algorithms[name])
            for n, name in enumerate(algorithms, 1)
        ]
        models = dict(
            concurrently(self._dataset.spark, lambda spec: self._compete(*spec), specs)
        )
        ranking = sorted(models, key=lambda candidate: (candidate.rmse, candidate.name))
        return SelectionResult(
            ranking, next((models[c] for c in ranking if c.name != BASELINE), None)
        )

    def _compete(
        self, name: str, algorithm: str, estimator_factory: Algorithm | None
    ) -> tuple[CandidateMetrics, Transformer]:
        scaling = self._fold.scaling
        if estimator_factory is None:
            model = _ConstantModel(scaling.target.center)
        else:
            model = estimator_factory(scaling).fit(scaling.vectors(self._fold.training))
        errors_df = model.transform(scaling.vectors(self._fold.validation)).selectExpr(
            "label - prediction AS error"
        )
        row_count, rmse, mae = errors_df.selectExpr(
            "count(*)", "sqrt(avg(error * error))", "avg(abs(error))"
        ).first()
        # Cap MAE at RMSE: when all absolute errors are equal, the two differ only by floating-point error.
        return CandidateMetrics(name, algorithm, row_count, rmse, min(mae, rmse)), model

    def _loss_without_each_feature(self, model: Transformer) -> dict[str, float]:
        """Compute the increase in squared error from ablating each feature, in a single pass."""
        scaling = self._fold.scaling
        reference_df = model.transform(scaling.vectors(self._fold.validation)).select(
            "label",
            F.pow(F.col("label") - F.col("prediction"), 2).alias("loss"),
            scaling.standardised().alias("values"),
        )
        masked_values_sql = ", ".join(
            f"if(blank = {i}, 0D, values[{i}])" for i in range(len(FEATURES))
        )
        exploded_df = reference_df.withColumn(
            "blank", F.expr(f"explode(sequence(0, {len(FEATURES) - 1}))")
        )
        ablated_df = exploded_df.withColumn(
            "features", array_to_vector(F.expr(f"array({masked_values_sql})"))
        )
        loss_increase = F.expr("greatest(sum(pow(label - prediction, 2) - loss), 0D)")
        return {
            FEATURES[i]: loss
            for i, loss in model.transform(ablated_df)
            .groupBy("blank")
            .agg(loss_increase)
            .collect()
        }


class _ConstantModel(Transformer):
    """A model that predicts the same value for every row."""

    def __init__(self, prediction: float):
        super().__init__()
        self._prediction = prediction

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return dataset.withColumn("prediction", F.lit(self._prediction))
