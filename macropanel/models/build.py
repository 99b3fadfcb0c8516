"""Publish the six models to the warehouse in dependency order, and reuse them while they are up to date."""

from __future__ import annotations

from collections.abc import Callable, Collection
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame

from macropanel.models import panel
from macropanel.models.risk import score_risk
from macropanel.models.staging import COUNTRIES, INDICATORS, STAGING_MODELS
from macropanel.operators.snapshots import Load, latest_load
from macropanel.project import Project
from macropanel.runtime import side_by_side

WIDE = "country_year_wide"
FEATURES = "country_year_features"
TARGETS = "growth_targets"
RISK = "risk_scores"


@dataclass(frozen=True)
class TableModel:
    """A table derived from a single upstream model."""

    parent: str
    derive: Callable[[DataFrame], DataFrame]


# Listed in topological order: parents before children.
TABLE_MODELS = {
    WIDE: TableModel(INDICATORS.name, panel.wide_panel),
    FEATURES: TableModel(WIDE, panel.features),
    TARGETS: TableModel(FEATURES, panel.targets),
    RISK: TableModel(WIDE, score_risk),
}
MODELS = (*STAGING_MODELS, *TABLE_MODELS)


class Build:
    """A build pinned to one load. Each raw table's latest load is resolved once and shared by all models."""

    def __init__(self, project: Project):
        self.project = project
        self._warehouse = project.warehouse

    @cached_property
    def countries(self) -> DataFrame:
        """The `staged_countries` DataFrame."""
        return COUNTRIES.read(self.project)

    @cached_property
    def basis(self) -> str:
        """The source version recorded on this build's tables. It changes when a stream appends to the load."""
        load, streamed = self._load, self.project.streamed
        return f"{load.micros}_{load.row_count}_{streamed.receipts.writes.last() + 1 if streamed else 0}"

    def is_current(self, name: str) -> bool:
        """Return whether the table was published from this load."""
        return self._warehouse.basis(name) == self.basis

    def rows(self, name: str) -> DataFrame:
        """Read a model, republishing it first if stale. An unpublished model is computed without being published."""
        if name in STAGING_MODELS:
            return (
                self.countries
                if name == COUNTRIES.name
                else INDICATORS.from_load(self._load.rows)
            )
        return self.table(name) if self._warehouse.has(name) else self._derived(name)

    def table(self, name: str) -> DataFrame:
        """Read a model's table, publishing it from this load first if it is missing or stale."""
        return (
            self._warehouse.read(name) if self.is_current(name) else self.publish(name)
        )

    def publish(self, name: str) -> DataFrame:
        """Rebuild and overwrite a table, even if it is up to date."""
        return self._warehouse.replace(name, self._derived(name), self.basis)

    def publish_all(self) -> dict[str, DataFrame]:
        """Publish the two staging views and four tables, and return their DataFrames by name.

        The views track the raw tables, but the returned DataFrames stay pinned to this load. Every table
        is fully overwritten, so an interrupted build can be completed by rerunning it.
        """
        for staging_model in STAGING_MODELS.values():
            staging_model.publish(self.project)
        side_by_side(
            self.project.spark, lambda: self.publish(WIDE), lambda: self.countries
        )
        side_by_side(
            self.project.spark,
            lambda: [*map(self.publish, (FEATURES, TARGETS))],
            lambda: self.publish(RISK),
        )
        return {
            name: (
                self.rows(name)
                if name in STAGING_MODELS
                else self._warehouse.read(name)
            )
            for name in MODELS
        }

    @cached_property
    def _load(self) -> Load:
        return latest_load(self.project.table(INDICATORS.raw_table))

    def _derived(self, name: str) -> DataFrame:
        return TABLE_MODELS[name].derive(self.rows(TABLE_MODELS[name].parent))


def publish_selected(project: Project, names: Collection[str]) -> None:
    """Publish the selected models in dependency order, reading each parent as is, even if it is stale."""
    warehouse = project.warehouse
    if unknown := sorted(set(names) - set(MODELS)):
        raise ValueError(
            f"There is no model {', '.join(unknown)}; choose from {', '.join(MODELS)}."
        )
    selected_tables = {
        name: model for name, model in TABLE_MODELS.items() if name in names
    }
    for name, model in selected_tables.items():
        if (
            model.parent in TABLE_MODELS
            and model.parent not in names
            and not warehouse.has(model.parent)
        ):
            raise LookupError(
                f"{name} is built from {model.parent}, which is not published; select that too."
            )

    # Views store no data, so it is safe to recreate one for a downstream model.
    for name, staging_model in STAGING_MODELS.items():
        if name in names or any(
            model.parent == name for model in selected_tables.values()
        ):
            staging_model.publish(project)
    for name, model in selected_tables.items():
        if model.parent in STAGING_MODELS:
            Build(project).publish(name)
        else:
            warehouse.replace(
                name,
                model.derive(warehouse.read(model.parent)),
                warehouse.basis(model.parent),
            )
