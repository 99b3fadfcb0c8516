"""Arithmetic expressions that handle nulls and division by zero."""

from __future__ import annotations

import math
from collections.abc import Iterable, Mapping
from functools import reduce
from operator import add, sub

from pyspark.sql import Column
from pyspark.sql import functions as F

from macropanel.functions.names import ColumnOrName, as_column, as_columns


def _fill_nulls_with_zero(values: Iterable[ColumnOrName]) -> list[Column]:
    columns = as_columns(values)
    if not columns:
        raise ValueError("At least one column is needed.")
    return [F.coalesce(column, F.lit(0)) for column in columns]


def safe_add(values: Iterable[ColumnOrName]) -> Column:
    """Sum the values from left to right, treating null as 0."""
    return reduce(add, _fill_nulls_with_zero(values))


def safe_subtract(values: Iterable[ColumnOrName]) -> Column:
    """Subtract the remaining values from the first, left to right, treating null as 0."""
    return reduce(sub, _fill_nulls_with_zero(values))


def safe_divide(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Return the quotient, or null if the denominator is 0 or the result is not finite."""
    quotient = F.try_divide(as_column(numerator), as_column(denominator))
    return F.when(F.abs(quotient) < math.inf, quotient)


def count_present(values: Iterable[ColumnOrName]) -> Column:
    """Count the non-null values in each row."""
    return reduce(
        add, (column.isNotNull().cast("long") for column in as_columns(values))
    )


def mean_present(values: Iterable[ColumnOrName]) -> Column:
    """Return the row-wise mean of the non-null values, or null if all are null."""
    columns = as_columns(values)
    return F.try_divide(safe_add(columns), count_present(columns))


def weighted_mean_present(weights: Mapping[str, float]) -> Column:
    """Return the row-wise weighted mean, excluding null values and their weights."""
    weighted_values = [as_column(name) * weight for name, weight in weights.items()]
    effective_weights = [
        F.when(as_column(name).isNotNull(), weight) for name, weight in weights.items()
    ]
    return F.try_divide(safe_add(weighted_values), safe_add(effective_weights))


def width_bucket(
    value: ColumnOrName,
    low: Column | float,
    high: Column | float,
    num_buckets: Column | int,
) -> Column:
    """Return the equal-width bucket number: 0 below `low`, `num_buckets` + 1 at or above `high`."""
    return F.width_bucket(as_column(value), F.lit(low), F.lit(high), F.lit(num_buckets))
