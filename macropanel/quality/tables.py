"""Rules that compare two tables.

Both sides are tagged, unioned and aggregated together. This takes one shuffle instead of a join or
two set differences, and partially aggregates hot keys before the shuffle.
"""

from __future__ import annotations

from collections.abc import Callable, Collection, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import FractionalType, StructField

from macropanel.functions.names import (
    ColumnOrName,
    as_column,
    as_columns,
    as_expression,
    exclude_names,
)
from macropanel.operators.joins import with_unknown_key
from macropanel.quality.rule import Rule
from macropanel.runtime import small_frame


@dataclass(frozen=True, eq=False)
class Relationships(Rule):
    """Check referential integrity: every non-null value must exist in the parent's `field`.

    Either side may be filtered first.
    """

    column: ColumnOrName
    parent: DataFrame
    field: ColumnOrName
    child_where: Column | str = "true"
    parent_where: Column | str = "true"

    def findings(self, df: DataFrame) -> DataFrame:
        child_df = df.filter(as_expression(self.child_where)).withColumn(
            "_id", as_column(self.column)
        )
        parent_df = self.parent.filter(as_expression(self.parent_where)).select(
            as_column(self.field).alias("_id")
        )
        return with_unknown_key(child_df, parent_df, ["_id"]).drop("_id")


@dataclass(frozen=True, eq=False)
class CardinalityEquality(Rule):
    """Check that value counts, including nulls, match between `column` (side a) and `field` in `other` (side b)."""

    column: str
    other: DataFrame
    field: ColumnOrName

    def findings(self, df: DataFrame) -> DataFrame:
        value = as_column(self.column)
        union_df = _union_with_side_flag(
            df.select(value), self.other.select(as_column(self.field))
        )
        mismatched_df = (
            union_df.groupBy(value)
            .agg(*_side_counts())
            .filter("NOT count_a <=> count_b")
        )
        unpivoted_df = mismatched_df.select(
            value, F.expr("stack(2, 'a', count_a, 'b', count_b) AS (side, num_rows)")
        )
        return unpivoted_df.filter("num_rows IS NOT NULL").select(
            "side", value, "num_rows"
        )


@dataclass(frozen=True, eq=False)
class Equality(Rule):
    """Check that both tables contain the same distinct rows. Findings are their symmetric difference.

    All columns are compared unless `compare_columns` or `exclude_columns` is set. A non-zero
    `precision` first rounds fractional columns to that many decimal places.
    """

    other: DataFrame
    compare_columns: Sequence[str] = ()
    exclude_columns: Sequence[str] = ()
    precision: int | None = None

    def __post_init__(self) -> None:
        if self.compare_columns and self.exclude_columns:
            raise ValueError(
                "Give either the columns to compare or those to exclude, not both."
            )

    @property
    def measure(self) -> str:
        """The number of unmatched rows, plus the absolute difference between the two sides' unmatched counts."""
        return "2 * greatest(count_if(which_diff = 'a_minus_b'), count_if(which_diff = 'b_minus_a'))"

    def findings(self, df: DataFrame) -> DataFrame:
        columns = as_columns(self.compare_columns or self._shared_columns(df))
        union_df = _union_with_side_flag(
            df.select(*columns), self.other.select(*columns)
        )
        if self.precision:
            fractional_fields = (
                field
                for field in union_df.schema
                if isinstance(field.dataType, FractionalType)
            )
            union_df = union_df.withColumns(
                {
                    field.name: _round_to_decimals(field, self.precision)
                    for field in fractional_fields
                }
            )
        diff_side = F.when(F.bool_and("_is_a"), "a_minus_b").when(
            ~F.bool_or("_is_a"), "b_minus_a"
        )
        diff_df = union_df.groupBy(*columns).agg(diff_side.alias("which_diff"))
        return diff_df.filter("which_diff IS NOT NULL").select("which_diff", *columns)

    def _shared_columns(self, df: DataFrame) -> list[str]:
        cols_a, cols_b = (
            exclude_names(side_df.columns, self.exclude_columns)
            for side_df in (df, self.other)
        )
        if unmatched_cols := exclude_names(cols_a, cols_b) + exclude_names(
            cols_b, cols_a
        ):
            raise ValueError(
                f"Only one of the tables has the columns {unmatched_cols}."
            )
        return cols_a


@dataclass(frozen=True, eq=False)
class EqualRowCount(Rule):
    """Check that each group has the same row count in this table (a) and `other` (b). Findings list all groups.

    Groups missing from one side, including when that table is empty, pass unless `strict` is set.
    """

    other: DataFrame
    group_by: Sequence[str] = ()
    strict: bool = False

    @property
    def measure(self) -> str:
        """The sum of the absolute row count differences."""
        return (
            "sum(coalesce(diff_count, count_a, count_b))"
            if self.strict
            else "sum(diff_count)"
        )

    def findings(self, df: DataFrame) -> DataFrame:
        return _count_rows_by_group(df, self.other, self.group_by).selectExpr(
            "*",
            "abs(count_a - count_b) AS diff_count",
            "coalesce(count_a != count_b, false) AS fails",
            "coalesce(count_a != count_b, true) AS fails_strict",
        )


@dataclass(frozen=True, eq=False)
class FewerRowsThan(Rule):
    """Check that each group has fewer rows in this table (a) than in `other` (b). Findings list all groups.

    Groups missing from one side pass, except that `strict` fails groups missing from `other`.
    """

    other: DataFrame
    group_by: Sequence[str] = ()
    strict: bool = False

    @property
    def measure(self) -> str:
        """The total number of excess rows, where a group with equal row counts contributes 1."""
        return "sum(row_count_delta)"

    def findings(self, df: DataFrame) -> DataFrame:
        excess_count = F.col("count_a") - (
            F.zeroifnull("count_b") if self.strict else F.col("count_b")
        )
        delta = F.when(excess_count >= 0, F.greatest(excess_count, F.lit(1))).otherwise(
            0
        )
        return _count_rows_by_group(df, self.other, self.group_by).withColumn(
            "row_count_delta", delta
        )


@dataclass(frozen=True, eq=False)
class ColumnSet(Rule):
    """Check that the table has exactly the expected columns, in any order, after normalizing names with `fold`."""

    expected: Collection[str]
    fold: Callable[[str], str] = str.upper

    def findings(self, df: DataFrame) -> DataFrame:
        expected = set(map(self.fold, self.expected))
        actual = set(map(self.fold, df.columns))
        mismatches = [
            (name, "missing" if name in expected else "unexpected")
            for name in sorted(expected ^ actual)
        ]
        return small_frame(
            df.sparkSession, mismatches, "column_name string, problem string"
        )


def _union_with_side_flag(df_a: DataFrame, df_b: DataFrame) -> DataFrame:
    return df_a.withColumn("_is_a", F.lit(True)).union(
        df_b.withColumn("_is_a", F.lit(False))
    )


def _side_counts() -> list[Column]:
    """Return a row count aggregate for each side, evaluating to null if that side has no rows."""
    return [
        F.expr("sum(if(_is_a, 1, NULL)) AS count_a"),
        F.expr("sum(if(_is_a, NULL, 1)) AS count_b"),
    ]


def _count_rows_by_group(
    df_a: DataFrame, df_b: DataFrame, group_by: Sequence[str]
) -> DataFrame:
    """Return `count_a` and `count_b` per group. As in a join, keys containing nulls never match."""
    keys = as_columns(group_by)
    has_null = reduce(or_, (key.isNull() for key in keys), F.lit(False))
    null_key_side = F.when(has_null, F.col("_is_a")).alias("_apart")
    return (
        _union_with_side_flag(df_a.select(*keys), df_b.select(*keys))
        .groupBy(*keys, null_key_side)
        .agg(*_side_counts())
        .drop("_apart")
    )


def _round_to_decimals(field: StructField, decimals: int) -> Column:
    """Round via decimal(38, 9). Values that overflow the cast have no fractional part and are left unchanged."""
    value = as_column(field.name)
    return F.coalesce(F.round(value.try_cast("decimal(38, 9)"), decimals), value)
