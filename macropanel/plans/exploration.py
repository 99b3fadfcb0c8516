"""Exploratory analysis jobs: profiles, distributions, missing observations and nearest neighbours."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from macropanel.functions import width_bucket
from macropanel.indicators import (
    FIRST_YEAR,
    LAST_YEAR,
    MEASURE_CODES,
    MEASURES,
    OBSERVATION_KEY,
    TARGET,
    TRACKED_CODES,
)
from macropanel.models import panel
from macropanel.models.risk import compute_subscores
from macropanel.models.staging import COUNTRIES, INDICATORS, deduplicate_countries
from macropanel.operators import (
    approx_distinct_counts,
    approx_percent_ranks,
    correlations,
    describe_values,
    nearest_neighbours,
)
from macropanel.project import Project, Source, read_table

SUBSCORE_NAMES = {
    "inflation": "inflation_score",
    "gov_debt_gdp": "gov_debt_score",
    "ext_debt_gni": "ext_debt_score",
    "debt_service_exports": "debt_service_score",
    "reserves_months_imports": "reserves_score",
}

WATCHED_PERCENTILES = (5, 25, 50, 75, 95)
QUANTILE_ACCURACY = 1_000


def indicator_profile(spark: SparkSession, source: Source) -> DataFrame:
    """Profile the latest load by indicator and year: coverage, range, mean, exact median and standard deviation."""
    staged = INDICATORS.read(Project.of(spark, source))
    keys = ["indicator_code", "year"]
    coverage = (
        staged.dropna(subset="value")
        .groupBy(*keys)
        .agg(F.count_distinct("country_code").alias("countries"))
    )
    profile = describe_values(staged, keys, "value").join(coverage, keys, "left")
    count_cols = [
        "row_count",
        "value_count",
        F.zeroifnull("countries").alias("countries"),
    ]
    stat_cols = (
        F.col(name).alias(f"{name}_value")
        for name in ("min", "max", "mean", "median", "stddev")
    )
    return profile.select(*keys, *count_cols, *stat_cols)


def measure_correlations(spark: SparkSession, source: Source) -> DataFrame:
    """Compute pairwise correlations among the measures and next-period GDP per capita growth."""
    targets = panel.targets(panel.latest_panel(Project.of(spark, source)))
    return correlations(targets, [*MEASURES, TARGET]).toDF(
        "measure_a", "measure_b", "pairs", "correlation"
    )


def risk_subscores(spark: SparkSession, source: Source) -> DataFrame:
    """Return the five exact subscores that make up each country-year's risk score."""
    return compute_subscores(
        panel.latest_panel(Project.of(spark, source))
    ).withColumnsRenamed(SUBSCORE_NAMES)


def approx_risk_subscores(spark: SparkSession, source: Source) -> DataFrame:
    """Approximate the five subscores to within one point, without ranking the rows."""
    wide_panel = panel.latest_panel(Project.of(spark, source))
    return compute_subscores(wide_panel, rank=approx_percent_ranks).withColumnsRenamed(
        SUBSCORE_NAMES
    )


def approx_indicator_quantiles(spark: SparkSession, source: Source) -> DataFrame:
    """Compute five approximate quantiles per load and tracked indicator to monitor distribution drift.

    Each quantile is an observed value with a relative rank error of at most `1 / QUANTILE_ACCURACY`.
    """
    raw = read_table(spark, source, "raw_indicators")
    quantiles = F.percentile_approx(
        "value", [percent / 100 for percent in WATCHED_PERCENTILES], QUANTILE_ACCURACY
    )
    return (
        raw.filter(
            F.col("value").isNotNull() & F.col("indicator_code").isin(*TRACKED_CODES)
        )
        .groupBy("load_ts", "indicator_code")
        .agg(
            F.count("*").alias("value_count"),
            *(
                quantiles[i].alias(f"p{percent:02d}")
                for i, percent in enumerate(WATCHED_PERCENTILES)
            ),
        )
    )


def approx_load_cardinalities(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate distinct counts of countries, indicators and observations, per run and across all runs.

    The row with a null `run_id` covers all runs. The standard error is below 1%.
    """
    keys = {
        "countries": ["country_iso3"],
        "indicators": ["indicator_code"],
        "observations": OBSERVATION_KEY,
    }
    return approx_distinct_counts(
        read_table(spark, source, "raw_indicators"), "run_id", keys
    )


def inflation_histogram(spark: SparkSession, source: Source) -> DataFrame:
    """Build an inflation histogram per run and year, with eight equal-width buckets from 0 to 16 percent.

    Bucket 0 is the underflow bucket and bucket 9 is the overflow bucket. Null values get a null bucket.
    """
    return (
        read_table(spark, source, "raw_indicators")
        .filter(F.col("indicator_code") == MEASURE_CODES["inflation"])
        .groupBy("run_id", "year", width_bucket("value", 0, 16, 8).alias("bucket"))
        .agg(
            F.count("*").alias("row_count"),
            F.min("value").alias("min_value"),
            F.max("value").alias("max_value"),
        )
    )


def panel_gaps(spark: SparkSession, source: Source) -> DataFrame:
    """Return expected observations with no value in the latest load, for each country in the country list.

    `reason` indicates whether the source sent no row or only rows with null values.
    """
    project = Project.of(spark, source)
    return panel.find_missing_observations(
        INDICATORS.read(project),
        COUNTRIES.read(project),
        range(FIRST_YEAR, LAST_YEAR + 1),
    )


def nearest_capitals(spark: SparkSession, source: Source) -> DataFrame:
    """Find each country's nearest neighbour by distance between capitals.

    Countries without valid coordinates are excluded. Ties are broken by ascending country code.
    """
    valid_rows = COUNTRIES.read(Project.of(spark, source)).filter(
        "abs(capital_lat) <= 90 AND abs(capital_lon) <= 180"
    )
    capitals = deduplicate_countries(valid_rows, ["capital_lat", "capital_lon"])
    nearest = nearest_neighbours(capitals, "country_code", "capital_lat", "capital_lon")
    return nearest.withColumnRenamed("neighbour", "neighbour_code")
