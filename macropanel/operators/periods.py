"""Lag and lead operators for a panel, which has one row per entity and period.

Each entity's window is therefore bounded by the number of calendar periods. Lag and lead use the
nearest period that has a row, regardless of gaps, and do not skip null values.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def with_lags(
    panel: DataFrame,
    entity_keys: Sequence[str],
    period_col: str,
    measures: Sequence[str],
) -> DataFrame:
    """Add `lag_<measure>` (the previous row's value) and `d_<measure>` (the difference) for each measure."""
    window = Window.partitionBy(*entity_keys).orderBy(period_col)
    lagged = panel.withColumns(
        {f"lag_{name}": F.lag(name).over(window) for name in measures}
    )
    return lagged.withColumns(
        {f"d_{name}": F.col(name) - F.col(f"lag_{name}") for name in measures}
    )


def with_next(
    panel: DataFrame, entity_keys: Sequence[str], period_col: str, **columns: str
) -> DataFrame:
    """Add values from the next row, e.g. `with_next(panel, entity_keys, period_col, next_band="band")`."""
    window = Window.partitionBy(*entity_keys).orderBy(period_col)
    return panel.withColumns(
        {name: F.lead(source).over(window) for name, source in columns.items()}
    )
