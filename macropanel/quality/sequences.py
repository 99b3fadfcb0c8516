"""Rules that compare adjacent rows without sorting an entire group or table in a single task."""

from __future__ import annotations

import operator
from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from macropanel.functions.dates import add_units, clock_time
from macropanel.functions.keys import with_hash_prefix
from macropanel.functions.names import as_column, as_columns, as_expression, slugify
from macropanel.operators.neighbours import with_neighbour
from macropanel.operators.series import repeat_rows
from macropanel.quality.rule import Rule
from macropanel.runtime import fits_one_task, in_small_partitions, in_small_tasks

# The required comparison between a range's upper bound and the next range's lower bound, by policy.
GAP_POLICIES = {
    "allowed": operator.le,
    "not_allowed": operator.eq,
    "required": operator.lt,
}

# The counts for this many values take about as much space as the grouping key, doubling the row size.
VALUES_PER_BLOCK = 16
BLOCK_WEIGHT = 2


@dataclass(frozen=True, eq=False)
class SequentialValues(Rule):
    """Check that each group's values increase by `interval`, measured in `unit`s for dates and timestamps.

    Both gaps and duplicates fail. Nulls and a group's first value pass. Set `few_values` to scan the
    table only once; this assumes the column has low cardinality in every group (e.g. years).
    """

    column: str
    interval: int | float = 1
    unit: str | None = None
    group_by: Sequence[str] = ()
    few_values: bool = False

    def findings(self, df: DataFrame) -> DataFrame:
        non_null_df = df.filter(as_column(self.column).isNotNull())
        if self.few_values:
            return self._from_counts(non_null_df)
        lagged_df = with_neighbour(
            non_null_df, self.group_by, [self.column], "previous"
        )
        return (
            lagged_df.withColumn(self._previous, F.col("neighbour")[self.column])
            .drop("neighbour")
            .filter(self._breaks())
        )

    def _from_counts(self, df: DataFrame) -> DataFrame:
        """Find violations by counting values before the shuffle. A duplicate's previous value equals its own."""
        value = as_column(self.column)
        keys = as_columns([*self.group_by, self.column])
        lag_value = F.lag(value).over(
            Window.partitionBy(*with_hash_prefix(self.group_by)).orderBy(value)
        )
        data_type = df.select(value).schema[0].dataType
        if (
            isinstance(data_type, IntegralType)
            and self.interval == 1
            and self.group_by
            and not fits_one_task(df)
        ):
            counts_df = self._count_in_blocks(df, data_type)
            row_weight = BLOCK_WEIGHT
        else:
            counts_df = df.groupBy(*keys).agg(F.count("*").alias("_copies"))
            row_weight = 1
        lagged_df = counts_df.withColumn(self._previous, lag_value)
        candidates_df = in_small_tasks(
            lagged_df.filter(self._breaks() | (F.col("_copies") > 1)), row_weight
        )
        expanded_df = repeat_rows(candidates_df, "_copies", "_copy")
        previous_value = F.when(F.col("_copy") == 0, F.col(self._previous)).otherwise(
            value
        )
        return expanded_df.select(*keys, previous_value.alias(self._previous)).filter(
            self._breaks()
        )

    def _count_in_blocks(self, df: DataFrame, data_type: IntegralType) -> DataFrame:
        """Return each integer's count per group as `_copies`, partitioned by group.

        Counts for consecutive integers are packed into one row, so the grouping key is shuffled once per block.
        """
        value = as_column(self.column)
        group_cols = as_columns(self.group_by)
        offset = F.pmod(value, F.lit(VALUES_PER_BLOCK))
        counts = F.array(*(F.count_if(offset == i) for i in range(VALUES_PER_BLOCK)))
        blocks_df = df.groupBy(*group_cols, (value - offset).alias("_start")).agg(
            counts.alias("_counts")
        )
        return (
            in_small_partitions(blocks_df, group_cols)
            .select(
                *group_cols,
                "_start",
                F.posexplode("_counts").alias("_offset", "_copies"),
            )
            .filter("_copies > 0")
            .select(
                *group_cols,
                F.expr("_start + _offset").cast(data_type).alias(self.column),
                "_copies",
            )
        )

    @property
    def _previous(self) -> str:
        return f"previous_{slugify(self.column)}"

    def _breaks(self) -> Column:
        if self.unit:
            actual = clock_time(self.column)
            expected = add_units(self.unit, self.interval, self._previous)
        else:
            actual = as_column(self.column)
            expected = F.try_add(F.col(self._previous), F.lit(self.interval))
        return F.col(self._previous).isNotNull() & ~actual.eqNullSafe(expected)


@dataclass(frozen=True, eq=False)
class ExclusiveRanges(Rule):
    """Check that each range in a group starts before it ends and does not overlap the next one.

    The bounds are columns or SQL expressions. `gaps` sets whether gaps between adjacent ranges are
    'allowed', 'not_allowed' or 'required'. Null bounds fail. The columns in `keep` are included
    in the findings.
    """

    lower: Column | str
    upper: Column | str
    gaps: str = "allowed"
    zero_length_allowed: bool = False
    group_by: Sequence[str] = ()
    keep: Sequence[str] = ()

    def __post_init__(self) -> None:
        _get_gap_comparator(self.gaps)

    def findings(self, df: DataFrame) -> DataFrame:
        return self.findings_by_policy(df, [self.gaps]).drop("gaps")

    def findings_by_policy(self, df: DataFrame, policies: Iterable[str]) -> DataFrame:
        """Return findings for several gap policies using one sort, with the policy name in the `gaps` column."""
        upper = F.col("upper_bound")
        next_lower = F.col("neighbour.lower_bound")
        compare_bounds = operator.le if self.zero_length_allowed else operator.lt
        policy_results = [
            F.struct(
                F.lit(policy).alias("gaps"),
                (
                    F.col("neighbour").isNull()
                    | _is_true(_get_gap_comparator(policy)(upper, next_lower))
                ).alias("next_ok"),
            )
            for policy in policies
        ]
        bounds = {
            "lower_bound": as_expression(self.lower),
            "upper_bound": as_expression(self.upper),
        }
        passthrough_cols = as_columns([*self.group_by, *self.keep, *bounds])
        return (
            with_neighbour(
                df.withColumns(bounds), self.group_by, [*bounds, *self.keep], "next"
            )
            .select(
                *passthrough_cols,
                next_lower.alias("next_lower_bound"),
                _is_true(compare_bounds(F.col("lower_bound"), upper)).alias(
                    "bounds_ok"
                ),
                F.inline(F.array(*policy_results)),
            )
            .filter("NOT (bounds_ok AND next_ok)")
            .select(
                "gaps", *passthrough_cols, "next_lower_bound", "bounds_ok", "next_ok"
            )
        )


def _get_gap_comparator(policy: str):
    if policy not in GAP_POLICIES:
        raise ValueError(
            f"Unknown gaps policy {policy!r}; use one of {', '.join(GAP_POLICIES)}."
        )
    return GAP_POLICIES[policy]


def _is_true(condition: Column) -> Column:
    return condition.eqNullSafe(True)
