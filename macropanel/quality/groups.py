"""Group-level rules. Each is a single aggregation that Spark partially aggregates before the shuffle.

Without `group_by`, the whole table is treated as one group.
"""

from __future__ import annotations

from collections.abc import Collection, Sequence
from dataclasses import dataclass
from datetime import datetime
from decimal import Decimal
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from macropanel.functions.dates import add_units, clock_time
from macropanel.functions.names import ColumnOrName, as_column, as_columns
from macropanel.quality.rule import Rule
from macropanel.runtime import in_small_tasks


def _row_count() -> Column:
    return F.count("*").alias("row_count")


@dataclass(frozen=True, eq=False)
class UniqueCombination(Rule):
    """Check that the columns form a unique composite key, treating nulls as equal."""

    columns: Sequence[ColumnOrName]

    def findings(self, df: DataFrame) -> DataFrame:
        return in_small_tasks(
            df.groupBy(*as_columns(self.columns))
            .agg(_row_count())
            .filter("row_count > 1")
        )


@dataclass(frozen=True, eq=False)
class Unique(Rule):
    """Check that the column has no duplicates, ignoring nulls."""

    column: ColumnOrName

    def findings(self, df: DataFrame) -> DataFrame:
        return UniqueCombination([self.column]).findings(
            df.filter(as_column(self.column).isNotNull())
        )


@dataclass(frozen=True, eq=False)
class NotAcceptedValues(Rule):
    """Check that the column contains none of `values`. Findings list each invalid value and its row count."""

    column: ColumnOrName
    values: Collection[Any]

    def findings(self, df: DataFrame) -> DataFrame:
        value = as_column(self.column)
        return (
            df.filter(value.isin(*self.values))
            .groupBy(value.alias("value_field"))
            .agg(_row_count())
        )


@dataclass(frozen=True, eq=False)
class AcceptedValues(Rule):
    """Check that every non-null value is in `values`. Findings list each invalid value and its row count."""

    column: ColumnOrName
    values: Collection[Any]

    def findings(self, df: DataFrame) -> DataFrame:
        value = as_column(self.column)
        invalid_df = df.filter(value.isNotNull() & ~value.isin(*self.values))
        return invalid_df.groupBy(value.alias("value_field")).agg(_row_count())


@dataclass(frozen=True, eq=False)
class NotConstant(Rule):
    """Check that each group has more than one distinct non-null value. All-null groups pass."""

    column: ColumnOrName
    group_by: Sequence[str] = ()

    def findings(self, df: DataFrame) -> DataFrame:
        value = as_column(self.column)
        grouped = df.filter(value.isNotNull()).groupBy(*as_columns(self.group_by))
        constant_value = F.when(F.min(value) == F.max(value), F.min(value))
        stats_df = grouped.agg(
            constant_value.alias("constant_value"), F.count("*").alias("value_count")
        )
        return stats_df.filter(F.col("constant_value").isNotNull())


@dataclass(frozen=True, eq=False)
class AtLeastOne(Rule):
    """Check that each group has a non-null value. An empty table fails only without `group_by`."""

    column: ColumnOrName
    group_by: Sequence[str] = ()

    def findings(self, df: DataFrame) -> DataFrame:
        value = as_column(self.column)
        if not self.group_by:
            # EXISTS short-circuits on the first non-null value, and count(*) reads no columns.
            return df.agg(_row_count()).filter(~df.filter(value.isNotNull()).exists())
        counts_df = df.groupBy(*as_columns(self.group_by)).agg(
            _row_count(), F.count(value).alias("_filled")
        )
        return counts_df.filter("_filled = 0").drop("_filled")


@dataclass(frozen=True, eq=False)
class NotNullProportion(Rule):
    """Check that each group's proportion of non-null values is within bounds, without rounding."""

    column: ColumnOrName
    at_least: float
    at_most: float = 1
    group_by: Sequence[str] = ()

    def findings(self, df: DataFrame) -> DataFrame:
        non_null_count = F.col("_filled")
        row_count = F.col("row_count")
        min_count, max_count = (
            row_count * F.lit(Decimal(str(ratio)))
            for ratio in (self.at_least, self.at_most)
        )
        return (
            df.groupBy(*as_columns(self.group_by))
            .agg(_row_count(), F.count(as_column(self.column)).alias("_filled"))
            .filter(~non_null_count.between(min_count, max_count))
            .withColumn("not_null_proportion", non_null_count / row_count)
            .drop("_filled")
        )


@dataclass(frozen=True, eq=False)
class Recency(Rule):
    """Check that each group's latest value is at most `interval` units older than `as_of` (default: now).

    With `date_only`, only the UTC dates are compared. All-null groups pass.
    """

    column: ColumnOrName
    unit: str
    interval: int
    as_of: datetime | None = None
    date_only: bool = False
    group_by: Sequence[str] = ()

    def findings(self, df: DataFrame) -> DataFrame:
        latest_df = df.groupBy(*as_columns(self.group_by)).agg(
            F.max(as_column(self.column)).alias("most_recent")
        )
        reference_time = F.lit(self.as_of) if self.as_of else F.current_timestamp()
        comparison_type = "date" if self.date_only else "timestamp_ntz"
        threshold = add_units(self.unit, -self.interval, reference_time).cast(
            comparison_type
        )
        is_stale = clock_time("most_recent").cast(comparison_type) < threshold
        return latest_df.filter(is_stale).withColumn("threshold", threshold)
