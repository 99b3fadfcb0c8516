"""Snapshot operators for tables that append full loads, where all rows of a load share one timestamp.

A snapshot resolves its timestamp once and filters on that literal. Repeated reads therefore return
the same load, and scans can use file statistics to skip all other loads.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from macropanel.operators.joins import repartition_skewed, join_skewed
from macropanel.runtime import in_small_tasks


class Load(NamedTuple):
    """A load's rows, timestamp in microseconds (None for an empty table) and row count."""

    rows: DataFrame
    micros: int | None
    row_count: int


def latest_load(df: DataFrame, ts_col: str = "load_ts") -> Load:
    """Return the latest snapshot with its timestamp and row count, for detecting new loads or appended rows."""
    load_counts = df.groupBy(F.unix_micros(ts_col).alias("micros")).count()
    micros, row_count = load_counts.orderBy(F.desc("micros")).first() or (None, 0)
    return Load(_filter_by_load_ts(df, ts_col, micros), micros, row_count)


def latest_snapshot(df: DataFrame, ts_col: str = "load_ts") -> DataFrame:
    """Return the rows of the latest load. Keys that appear only in earlier loads are excluded."""
    return _filter_by_load_ts(
        df, ts_col, df.select(F.max(F.unix_micros(ts_col))).first()[0]
    )


def first_snapshot(df: DataFrame, ts_col: str = "load_ts") -> DataFrame:
    """Return the rows of the first load."""
    return _filter_by_load_ts(
        df, ts_col, df.select(F.min(F.unix_micros(ts_col))).first()[0]
    )


def last_two_snapshots(
    df: DataFrame, ts_col: str = "load_ts"
) -> tuple[DataFrame, DataFrame]:
    """Return the previous and latest snapshots. The previous one is empty if there is only one load."""
    timestamps_desc = (
        df.select(F.unix_micros(ts_col).alias("micros"))
        .distinct()
        .orderBy(F.desc("micros"))
    )
    latest, previous, *_ = [row.micros for row in timestamps_desc.take(2)] + [
        None,
        None,
    ]
    return _filter_by_load_ts(df, ts_col, previous), _filter_by_load_ts(
        df, ts_col, latest
    )


def _filter_by_load_ts(df: DataFrame, ts_col: str, micros: int | None) -> DataFrame:
    return df.filter(F.col(ts_col) == F.timestamp_micros(F.lit(micros).cast("bigint")))


def with_adjacent_loads(
    df: DataFrame, history: DataFrame, ts_col: str = "load_ts"
) -> DataFrame:
    """Add `previous_<ts_col>` and `next_<ts_col>`, the load timestamps in `history` adjacent to each row's own.

    Only the distinct load timestamps are sorted, and there is just one per ingestion run.
    """
    timestamps = (
        history.select(ts_col)
        .distinct()
        .agg(F.sort_array(F.collect_list(ts_col)).alias("_stamps"))
    )
    adjacent_loads = timestamps.select(
        "_stamps", F.posexplode("_stamps").alias("_at", ts_col)
    ).select(
        ts_col,
        F.expr("get(_stamps, _at - 1)").alias(f"previous_{ts_col}"),
        F.expr("get(_stamps, _at + 1)").alias(f"next_{ts_col}"),
    )
    return join_skewed(df, adjacent_loads, [ts_col])


def revisions(
    df: DataFrame, keys: Sequence[str], value_col: str, ts_col: str = "load_ts"
) -> DataFrame:
    """Return the keys that were 'added', 'removed' or 'revised' between consecutive loads.

    Duplicate keys within a load resolve to their maximum value. Each row acts as the new side for
    its own load and the old side for the next, so a single aggregation compares all loads.
    In a large table the two sides rarely share an input partition, so rows are first repartitioned
    by key and then compared directly in tasks of bounded size.
    """

    def deduplicate_by_max(input_df: DataFrame) -> DataFrame:
        return input_df.groupBy(*keys, ts_col).agg(F.max(value_col).alias(value_col))

    prev_ts_col = f"previous_{ts_col}"
    next_ts_col = f"next_{ts_col}"
    comparisons = F.array(
        F.struct(F.col(ts_col), F.col(prev_ts_col), F.lit(True).alias("_is_new")),
        F.struct(
            F.col(next_ts_col).alias(ts_col),
            F.col(ts_col).alias(prev_ts_col),
            F.lit(False).alias("_is_new"),
        ),
    )
    is_new = F.col("_is_new")
    old_value = F.max(F.when(~is_new, F.col(value_col)))
    new_value = F.max(F.when(is_new, F.col(value_col)))
    change_type = (
        F.when(F.bool_and(is_new), "added")
        .when(~F.bool_or(is_new), "removed")
        .when(~old_value.eqNullSafe(new_value), "revised")
    )
    return in_small_tasks(
        with_adjacent_loads(
            repartition_skewed(
                df.select(*keys, ts_col, value_col), keys, deduplicate_by_max
            ),
            df,
            ts_col,
        )
        .select(*keys, value_col, F.inline(comparisons))
        .dropna(subset=[ts_col, prev_ts_col])
        .groupBy(ts_col, prev_ts_col, *keys)
        .agg(
            change_type.alias("change"),
            old_value.alias("old_value"),
            new_value.alias("new_value"),
        )
        .filter(F.col("change").isNotNull())
    )
