"""Refresh the stored panel and record the changes."""

from __future__ import annotations

from pyspark.sql import DataFrame

from macropanel.models.panel import PANEL_KEY, panel_by_load
from macropanel.operators import merge_actions
from macropanel.sources.warehouse import Warehouse

TABLE = "merged_panel"


def pivot_load(load: DataFrame) -> DataFrame:
    """Pivot a single raw load to one row of measures per country and year."""
    return panel_by_load(load).drop("load_ts")


def merge_load(warehouse: Warehouse, load: DataFrame, name: str = TABLE) -> DataFrame:
    """Pivot a single raw load and merge it into the stored panel, creating the table if needed.

    Returns the merge action for every key, also written to `<name>_actions`. The stored panel is replaced
    atomically and always ends up matching the load, so an interrupted merge is safe to retry.
    """
    source = pivot_load(load)
    target = warehouse.read(name) if warehouse.has(name) else source.limit(0)
    actions = warehouse.replace(
        f"{name}_actions", merge_actions(target, source, PANEL_KEY)
    )
    warehouse.replace(name, actions.filter("action != 'delete'").drop("action"))
    return actions
