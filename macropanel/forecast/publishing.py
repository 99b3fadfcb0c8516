"""Publish all forecast tables from one model selection result per load, persisted in the warehouse.

On large datasets MLlib samples rows to find tree splits, so a rerun could select a different model.
The leaderboard, predictions and feature importances therefore share one persisted result.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame

from macropanel.forecast.dataset import OUTLIER_LIMIT, Dataset
from macropanel.forecast.tournament import (
    CandidateMetrics,
    ModelSelector,
    SelectionResult,
)
from macropanel.indicators import TARGET
from macropanel.models import panel
from macropanel.models.build import FEATURES, TARGETS, Build
from macropanel.runtime import concurrently, small_frame
from macropanel.sources.warehouse import Warehouse

FORECAST_TABLES = {
    "growth_model_leaderboard": ModelSelector.leaderboard,
    "growth_forecast_scoring": ModelSelector.scoring,
    "growth_feature_importance": ModelSelector.importance,
}
SELECTION_RESULT_TABLE = "growth_tournament"

_SELECTION_RESULT_SCHEMA = "model string, algorithm string, validation_rows bigint, rmse double, mae double, saved_at string"


def build_training_dataset(
    build: Build, outlier_limit: float = OUTLIER_LIMIT
) -> Dataset:
    """Build a dataset of features for every country-year, reusing the published targets if they are up to date."""
    features_df = build.rows(FEATURES)
    if not build.is_current(TARGETS):
        return Dataset(panel.with_target(features_df), outlier_limit)
    targets_df = build.rows(TARGETS).select(*panel.PANEL_KEY, TARGET)
    return Dataset(
        features_df.join(targets_df, list(panel.PANEL_KEY), "left"), outlier_limit
    )


def publish_forecasts(
    build: Build,
    table_names: Sequence[str] = tuple(FORECAST_TABLES),
    outlier_limit: float = OUTLIER_LIMIT,
) -> list[DataFrame]:
    """Publish the named `FORECAST_TABLES`, reusing any selection result saved for this load and outlier limit."""
    warehouse = build.project.warehouse
    dataset = build_training_dataset(build, outlier_limit)
    cache_key = f"{build.basis}_{float(outlier_limit)}"
    if warehouse.basis(SELECTION_RESULT_TABLE) == cache_key:
        selector = ModelSelector(dataset, verdict=_load_selection_result(warehouse))
    else:
        selector = ModelSelector(dataset)
        _save_selection_result(warehouse, selector.verdict, cache_key)
    return concurrently(
        warehouse.spark,
        lambda name: warehouse.replace(name, FORECAST_TABLES[name](selector)),
        table_names,
    )


def _save_selection_result(
    warehouse: Warehouse, result: SelectionResult, cache_key: str
) -> None:
    """Save the model to a new directory, then the ranking, so the table never references a partially written model."""
    model_path = (
        f"{warehouse.location}/{SELECTION_RESULT_TABLE}_models/{uuid.uuid4().hex}"
        if result.best_learned
        else None
    )
    if model_path:
        PipelineModel([result.best_learned]).save(model_path)
    rows = [(*candidate, model_path) for candidate in result.ranking]
    warehouse.replace(
        SELECTION_RESULT_TABLE,
        small_frame(warehouse.spark, rows, _SELECTION_RESULT_SCHEMA),
        cache_key,
    )


def _load_selection_result(warehouse: Warehouse) -> SelectionResult:
    rows = warehouse.read(SELECTION_RESULT_TABLE).orderBy("rmse", "model").collect()
    model_path = rows[0].saved_at if rows else None
    return SelectionResult(
        [CandidateMetrics(*row[:-1]) for row in rows],
        PipelineModel.load(model_path) if model_path else None,
    )
