"""Jobs that reshape tables: pivot, unpivot, union, deduplication and spine generation."""

from __future__ import annotations

import operator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from macropanel import operators
from macropanel.indicators import FIRST_YEAR, LAST_YEAR, MEASURE_CODES, OBSERVATION_KEY
from macropanel.models.panel import PANEL_KEY, latest_panel
from macropanel.project import Project, Source, read_table

INFLATION_THRESHOLDS = (0, 5, 10, 50)
PIVOTED_LABELS = 12
OPEN_PERIODS_END = "2026-07-01"


def pivot_year_counts(spark: SparkSession, source: Source) -> DataFrame:
    """Count rows per run and country, with one column per covered year."""
    raw_df = read_table(spark, source, "raw_indicators")
    years = range(FIRST_YEAR, LAST_YEAR + 1)
    return operators.pivot(
        raw_df, ["run_id", "country_iso3"], "year", years, prefix="y_", suffix="_rows"
    )


def pivot_inflation_thresholds(spark: SparkSession, source: Source) -> DataFrame:
    """Count the inflation values at or above each of four thresholds, per run and year."""
    raw_df = read_table(spark, source, "raw_indicators")
    inflation_df = raw_df.filter(F.col("indicator_code") == MEASURE_CODES["inflation"])
    return operators.pivot(
        inflation_df,
        ["run_id", "year"],
        "value",
        INFLATION_THRESHOLDS,
        compare=operator.ge,
        prefix="at_least_",
    )


def pivot_discovered_labels(spark: SparkSession, source: Source) -> DataFrame:
    """Publish row counts per country, pivoted on the most frequent indicator names, and return them unpivoted.

    The schema of the published `label_counts` table depends on the data; the returned schema is fixed.
    """
    project = Project.of(spark, source)
    latest_df = operators.latest_snapshot(project.table("raw_indicators"))
    labels = operators.column_values(
        latest_df,
        "indicator_name",
        where="indicator_name IS NOT NULL",
        limit=PIVOTED_LABELS,
    )
    counts_df = operators.pivot(
        latest_df,
        ["country_iso3"],
        "indicator_name",
        labels,
        prefix="n_",
        slug_names=True,
    )
    published_df = project.warehouse.replace("label_counts", counts_df)
    return operators.unpivot(
        published_df,
        keep=["country_iso3"],
        cast_to="bigint",
        field_name="column_name",
        value_name="row_count",
    )


def unpivot_measures(spark: SparkSession, source: Source) -> DataFrame:
    """Unpivot the panel to long format, keeping null values."""
    wide_df = latest_panel(Project.of(spark, source))
    return operators.unpivot(
        wide_df, keep=PANEL_KEY, remove=["date_loaded"], cast_to="double"
    )


def unpivot_mixed_types(spark: SparkSession, source: Source) -> DataFrame:
    """Unpivot the income periods to property-value pairs, casting the values to strings."""
    periods_df = read_table(spark, source, "income_periods")
    return operators.unpivot(
        periods_df,
        keep=["period_id"],
        remove=["country_iso3"],
        field_name="prop",
        value_name="val",
    )


def union_by_name(spark: SparkSession, source: Source) -> DataFrame:
    """Union the raw and archived indicators by name, keeping all columns and tagging rows with their source table."""
    tables = {
        name: read_table(spark, source, name)
        for name in ("raw_indicators", "archived_indicators")
    }
    return operators.stack(tables)


def union_filtered(spark: SparkSession, source: Source) -> DataFrame:
    """Union the non-null archived and raw indicator values from 2024 onward, excluding descriptive columns."""
    return operators.stack(
        {
            name: read_table(spark, source, name)
            for name in ("archived_indicators", "raw_indicators")
        },
        label=None,
        exclude=["footnote", "indicator_name", "country_name", "exported_on"],
        types={"run_id": "string", "year": "bigint"},
        where="year >= 2024 AND value IS NOT NULL",
    )


def deduplicate_observations(spark: SparkSession, source: Source) -> DataFrame:
    """Deduplicate observations across all loads, keeping the latest row and breaking ties by highest value.

    Unlike the latest load, this retains withdrawn observations. A newer null supersedes an older non-null value.
    """
    latest_first = [F.desc_nulls_last("load_ts"), F.desc_nulls_last("value")]
    tie_breakers = [
        F.asc_nulls_last(name) for name in ("indicator_name", "country_name", "run_id")
    ]
    raw_df = read_table(spark, source, "raw_indicators")
    series_keys = ["country_iso3", "indicator_code"]
    return operators.deduplicate(
        raw_df, OBSERVATION_KEY, latest_first + tie_breakers, together=series_keys
    )


def select_all_except(spark: SparkSession, source: Source) -> DataFrame:
    """Join each observation to the country name and classifications from the same run.

    Country columns are renamed to avoid collisions. Duplicate country records fan out the join.
    """
    project = Project.of(spark, source)
    observations_df = project.table("raw_indicators")
    countries_df = project.table("raw_countries")
    join_keys = ["run_id", "country_iso3"]
    excluded_cols = [
        *join_keys,
        "country_iso2",
        "capital_city",
        "capital_lat",
        "capital_lon",
        "load_ts",
    ]
    # Prune columns first so that the join is planned on size estimates for only the columns it needs.
    fact_df = observations_df.select(
        *operators.all_except(observations_df, ["load_ts", "indicator_name"])
    )
    dim_df = countries_df.select(
        *join_keys,
        *operators.all_except(
            countries_df, excluded_cols, prefix="dim_", suffix="_label"
        ),
    )
    return operators.join_skewed(fact_df, dim_df, join_keys).select(
        *fact_df.columns, *dim_df.drop(*join_keys).columns
    )


def group_by_leading_columns(spark: SparkSession, source: Source) -> DataFrame:
    """Aggregate the archived indicators by their first two columns, country and year."""
    return operators.group_by_leading(
        read_table(spark, source, "archived_indicators"), 2
    ).agg(
        F.count("*").alias("row_count"),
        F.count("value").alias("value_count"),
        F.sum("value").alias("value_total"),
    )


def number_series(spark: SparkSession, source: Source) -> DataFrame:
    """Generate consecutive integers from 1 to the row count of `raw_indicators`."""
    return operators.generate_series(
        spark, read_table(spark, source, "raw_indicators").count()
    )


def period_month_spine(spark: SparkSession, source: Source) -> DataFrame:
    """Expand each income period to one row per month so that it can be joined to monthly data.

    Months are offset from the period's start date, and open-ended periods run until `OPEN_PERIODS_END`.
    """
    end_date = F.coalesce("valid_to", F.lit(OPEN_PERIODS_END).cast("date"))
    months_df = operators.expand_periods(
        read_table(spark, source, "income_periods"), "month", "valid_from", end_date
    )
    return months_df.select(
        "period_id", "month_index", "date_month", "country_iso3", "income_level"
    )
