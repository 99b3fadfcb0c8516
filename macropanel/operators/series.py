"""Row generators for number series, date spines and repeated rows."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType

from macropanel.functions.dates import (
    DATE_UNITS,
    add_date_units,
    add_units,
    boundaries_crossed,
    validate_unit,
)
from macropanel.functions.names import ColumnOrName, as_column
from macropanel.runtime import shuffle_partitions

ROWS_PER_TASK = 50_000_000
ROWS_PER_CHUNK = 10_000


def generate_series(spark: SparkSession, last: int) -> DataFrame:
    """Generate the integers from 1 to `last` (inclusive) as `generated_number`."""
    if last < 1:
        raise ValueError(f"A series must end at 1 or above, not at {last}.")
    num_partitions = max(spark.sparkContext.defaultParallelism, last // ROWS_PER_TASK)
    return spark.range(1, last + 1, numPartitions=min(num_partitions, last)).toDF(
        "generated_number"
    )


def date_spine(
    spark: SparkSession, unit: str, start: date | Column, end: date | Column
) -> DataFrame:
    """Generate `date_<unit>` from `start` in steps of one unit, stopping before the unit containing `end`.

    The column is a date if `start` is a date and the unit spans whole days, and a timestamp without
    time zone otherwise.
    """
    start, end = F.lit(start), F.lit(end)
    (num_steps,) = (
        spark.sql("VALUES (0)").select(boundaries_crossed(unit, start, end)).first()
    )
    series = generate_series(spark, num_steps or 0)
    spine_date = _add_interval(series, unit, F.col("generated_number") - 1, start)
    return series.select(spine_date.alias(f"date_{validate_unit(unit)}"))


def expand_periods(
    periods: DataFrame, unit: str, start: ColumnOrName, end: ColumnOrName
) -> DataFrame:
    """Expand each row into a date spine indexed by `<unit>_index`, dropping periods that cross no unit boundary."""
    index = f"{validate_unit(unit)}_index"
    expanded = repeat_rows(periods, boundaries_crossed(unit, start, end), index)
    return expanded.withColumn(
        f"date_{unit.lower()}",
        _add_interval(expanded, unit, F.col(index), as_column(start)),
    )


def repeat_rows(df: DataFrame, repeat_count: ColumnOrName, index: str) -> DataFrame:
    """Repeat each row `repeat_count` times, numbering the copies from 0 in `index`.

    The repeats are split into chunks and repartitioned before being exploded, so that even billions
    of copies of one row cannot overflow an array or overload a task.
    """
    chunks = (
        df.withColumn("_times", as_column(repeat_count).cast("bigint"))
        .filter("_times > 0")
        .withColumn(
            "_first", F.expr(f"explode(sequence(0L, _times - 1, {ROWS_PER_CHUNK}))")
        )
    )
    repartitioned = chunks.repartition(shuffle_partitions(df.sparkSession))
    indices = F.expr(
        f"explode(sequence(_first, least(_first + {ROWS_PER_CHUNK}, _times) - 1))"
    )
    return repartitioned.withColumn(index, indices).drop("_times", "_first")


def _add_interval(df: DataFrame, unit: str, offset: Column, start: Column) -> Column:
    """Add `offset` units to `start` in a single step, preserving the date type where possible."""
    is_date = isinstance(df.select(start).schema[0].dataType, DateType)
    add_fn = (
        add_date_units if is_date and validate_unit(unit) in DATE_UNITS else add_units
    )
    return add_fn(unit, offset, start)
