"""Pivot and unpivot between long and wide formats."""

from __future__ import annotations

import itertools
import operator
from collections.abc import Callable, Iterable, Mapping, Sequence
from typing import Any

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from macropanel.functions.names import (
    ColumnOrName,
    as_column,
    as_columns,
    intersect_names,
    exclude_names,
    slugify,
)


def to_wide(
    df: DataFrame,
    keys: Sequence[str],
    code_col: str,
    value_col: str,
    codes: Mapping[str, Any],
    *extra_aggs: Column,
) -> DataFrame:
    """Pivot to one row per key, taking the maximum `value_col` for each code.

    `codes` maps output column names to codes. Keys with no matching code are retained.
    `extra_aggs` are additional aggregates computed over all rows of each key.
    """
    code = as_column(code_col)
    value = as_column(value_col)
    pivot_aggs = (
        F.max(F.when(code == target_code, value)).alias(name)
        for name, target_code in codes.items()
    )
    return df.groupBy(*as_columns(keys)).agg(*pivot_aggs, *extra_aggs)


def pivot_columns(
    column: ColumnOrName,
    values: Iterable[Any],
    *,
    aggregate: Callable[[Column], Column] = F.sum,
    compare: Callable[[Column, Any], Column] = operator.eq,
    then_value: Any = 1,
    else_value: Any = 0,
    prefix: str = "",
    suffix: str = "",
    slug_names: bool = False,
) -> list[Column]:
    """Build one aggregate per value, over `then_value` if `compare(column, value)` and `else_value` otherwise.

    The defaults count the rows with each value. Unlike `GroupedData.pivot`, a missing combination
    yields 0 and a row can match several values. None matches null rows and is named "null".
    Values with the same slug share a column; other case-insensitive name collisions, such as
    "view" and "View", get a numeric suffix from the second occurrence onward.
    """
    conditions: dict[str, Column] = {}
    for value in dict.fromkeys(values):
        name = f"{prefix}{'null' if value is None else value}{suffix}"
        name = slugify(name) if slug_names else _make_unique_name(name, conditions)
        is_match = (
            as_column(column).isNull()
            if value is None
            else compare(as_column(column), value)
        )
        conditions[name] = (
            conditions[name] | is_match if name in conditions else is_match
        )
    return [
        aggregate(F.when(is_match, then_value).otherwise(else_value)).alias(name)
        for name, is_match in conditions.items()
    ]


def _make_unique_name(name: str, existing_names: Iterable[str]) -> str:
    lowercase_names = {existing.lower() for existing in existing_names}
    candidates = itertools.chain(
        [name], (f"{name}_{suffix}" for suffix in itertools.count(2))
    )
    return next(
        candidate
        for candidate in candidates
        if candidate.lower() not in lowercase_names
    )


def pivot(
    df: DataFrame,
    keys: Sequence[ColumnOrName],
    column: ColumnOrName,
    values: Iterable[Any],
    **options: Any,
) -> DataFrame:
    """Pivot `column` on `values`, returning one row per key. `options` are passed to `pivot_columns`."""
    aggs = pivot_columns(column, values, **options)
    return (
        df.groupBy(*as_columns(keys)).agg(*aggs)
        if aggs
        else df.select(*as_columns(keys)).distinct()
    )


def unpivot(
    df: DataFrame,
    *,
    keep: Sequence[str] = (),
    remove: Sequence[str] = (),
    cast_to: str = "string",
    field_name: str = "field_name",
    value_name: str = "value",
) -> DataFrame:
    """Unpivot all columns not listed in `keep` or `remove`, preserving null values.

    Names in both lists are matched case-insensitively.
    """
    id_cols = as_columns(intersect_names(df.columns, keep))
    value_cols = exclude_names(df.columns, [*keep, *remove])
    if not value_cols:
        null = F.lit(None)
        return df.select(
            *id_cols,
            null.cast("string").alias(field_name),
            null.cast(cast_to).alias(value_name),
        ).limit(0)
    cast_df = df.select(
        *id_cols, *(as_column(name).cast(cast_to).alias(name) for name in value_cols)
    )
    return cast_df.unpivot(id_cols, as_columns(value_cols), field_name, value_name)


def group_by_leading(df: DataFrame, num_columns: int) -> GroupedData:
    """Group by the first `num_columns` columns."""
    if not 0 < num_columns <= len(df.columns):
        raise ValueError(
            f"Cannot group by the first {num_columns} of {len(df.columns)} columns."
        )
    return df.groupBy(*as_columns(df.columns[:num_columns]))
