"""Look up frequent, distinct or scalar values in large tables for use in other queries."""

from __future__ import annotations

from collections.abc import Sequence
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from macropanel.functions.names import (
    ColumnOrName,
    as_column,
    as_columns,
    as_expression,
)

MAX_LISTED_VALUES = 10_000


def top_values(
    df: DataFrame, column: ColumnOrName, limit: int, default: Any = None
) -> DataFrame:
    """Return the `position`, `value` and `row_count` of the most frequent values, smallest first on ties.

    Null counts as a regular value. If `df` is empty and `default` is set, it is returned with a count of 0.
    """
    counts = df.groupBy(as_column(column).alias("value")).agg(
        (-F.count("*")).alias("rarity")
    )
    top = counts.orderBy("rarity", "value").limit(limit)
    ranking = F.sort_array(F.collect_list(F.struct("rarity", "value")))
    if default is not None:
        fallback = F.array(
            F.struct(F.lit(0).alias("rarity"), F.lit(default).alias("value"))
        )
        ranking = F.when(F.count("*") > 0, ranking).otherwise(fallback)
    ranked = top.agg(ranking.alias("ranking")).select(F.posexplode("ranking"))
    return ranked.selectExpr(
        "pos + 1L AS position", "col.value", "-col.rarity AS row_count"
    )


def column_values(
    table: DataFrame | str,
    column: ColumnOrName,
    *,
    where: Column | str | None = None,
    order_by: Sequence[Column] = (),
    limit: int | None = None,
    default: Sequence[Any] | None = None,
) -> list[Any]:
    """Collect a column's distinct values into a Python list, for example to use as pivot values.

    Values are sorted by the aggregates in `order_by`, or by descending frequency if it is omitted, with the
    smallest first on ties. Returns `default` if there are no values or the named table does not exist.
    Raises `ValueError` if there are more than `MAX_LISTED_VALUES` and no `limit` is given.
    """
    if isinstance(table, str):
        spark = SparkSession.active()
        if default is not None and not spark.catalog.tableExists(table):
            return list(default)
        table = spark.table(table)
    filtered = table if where is None else table.filter(as_expression(where))
    counts = filtered.groupBy(as_column(column).alias("_value")).count()
    ordered = counts.orderBy(*(order_by or [F.desc("count")]), "_value")
    values = [
        row[0]
        for row in ordered.limit(
            MAX_LISTED_VALUES + 1 if limit is None else limit
        ).collect()
    ]
    if limit is None and len(values) > MAX_LISTED_VALUES:
        raise ValueError(
            f"The column has more than {MAX_LISTED_VALUES} values; pass a limit."
        )
    return values or list(default or ())


def single_value(
    df: DataFrame,
    column: ColumnOrName,
    order_by: Sequence[ColumnOrName] = (),
    default: Any = None,
) -> Column:
    """Return `column` from the first row of `df` as a scalar subquery.

    `default` applies only if `df` is empty; a null in the first row stays null.
    """
    ordered = df.orderBy(*as_columns(order_by)) if order_by else df
    first_row = (
        ordered.limit(1).select(F.struct(as_column(column).alias("value"))).scalar()
    )
    return F.coalesce(first_row, F.struct(F.lit(default).alias("value")))["value"]
