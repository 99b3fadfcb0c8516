"""Jobs that derive row-level columns: keys, slugs, distances, durations and ratios."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from macropanel import functions, operators
from macropanel.functions.dates import DATE_UNITS
from macropanel.functions.keys import NULL_MARKER
from macropanel.indicators import MEASURE_CODES, OBSERVATION_KEY
from macropanel.models.panel import PANEL_KEY, latest_panel
from macropanel.project import Project, Source, read_table

MAP_CENTRE = (10.0, 20.0)
LAND_AREA_CODE = "XP.LAND.AREA"
NO_SUCH_SERIES = -1.0


def empty_strings_to_null(spark: SparkSession, source: Source) -> DataFrame:
    """Return the country history with empty strings replaced by null."""
    return operators.empty_to_null(read_table(spark, source, "raw_countries"))


def slugify_labels(spark: SparkSession, source: Source) -> DataFrame:
    """Generate a slug, usable as a column name, for each distinct indicator and country name."""
    names = read_table(spark, source, "raw_indicators").select(
        "indicator_name", "country_name"
    )
    labels = operators.unpivot(
        names, field_name="source_column", value_name="label"
    ).distinct()
    return labels.withColumn("slug", functions.slug("label"))


def surrogate_keys(
    spark: SparkSession, source: Source, *, null_marker: str = NULL_MARKER
) -> DataFrame:
    """Generate a hashed surrogate key per archived observation, and a legacy key that hashes nulls as empty strings."""
    return read_table(spark, source, "archived_indicators").select(
        *OBSERVATION_KEY,
        functions.surrogate_key(OBSERVATION_KEY, null_marker).alias("surrogate_key"),
        functions.surrogate_key(OBSERVATION_KEY, null_marker="").alias("legacy_key"),
    )


def null_safe_arithmetic(spark: SparkSession, source: Source) -> DataFrame:
    """Derive debt load, growth margin and debt service per month of reserves using null-safe arithmetic."""
    return latest_panel(Project.of(spark, source)).select(
        *PANEL_KEY,
        functions.safe_add(
            ["gov_debt_gdp", "ext_debt_gni", "debt_service_exports"]
        ).alias("debt_load"),
        functions.safe_subtract(["gdp_growth", "inflation", "unemployment"]).alias(
            "growth_margin"
        ),
        functions.safe_divide("debt_service_exports", "reserves_months_imports").alias(
            "service_per_reserve_month"
        ),
    )


def single_value_lookup(spark: SparkSession, source: Source) -> DataFrame:
    """Compare each inflation value in the latest load with the maximum for the latest year.

    That maximum is the `benchmark`. `fallback` is the same lookup for land area, a series that may be
    missing from a load. A lookup that matches no rows returns `NO_SUCH_SERIES`.
    """
    latest = operators.latest_snapshot(read_table(spark, source, "raw_indicators"))

    def filter_series(code: str) -> DataFrame:
        return latest.filter(F.col("indicator_code") == code)

    def get_latest_max(code: str) -> Column:
        order_by = [F.desc("year"), F.desc_nulls_last("value")]
        return operators.single_value(
            filter_series(code), "value", order_by, default=NO_SUCH_SERIES
        )

    return (
        filter_series(MEASURE_CODES["inflation"])
        .select("country_iso3", "year", "value")
        .withColumns(
            {
                "benchmark": get_latest_max(MEASURE_CODES["inflation"]),
                "fallback": get_latest_max(LAND_AREA_CODE),
            }
        )
        .withColumn("gap", F.col("value") - F.col("benchmark"))
    )


def period_boundaries_crossed(spark: SparkSession, source: Source) -> DataFrame:
    """Count the day, week, month, quarter and year boundaries crossed by each income period."""
    return read_table(spark, source, "income_periods").select(
        "period_id",
        *(
            functions.boundaries_crossed(unit, "valid_from", "valid_to").alias(
                f"{unit}_count"
            )
            for unit in DATE_UNITS
        ),
    )


def capital_distances(
    spark: SparkSession, source: Source, *, origin: tuple[float, float] = MAP_CENTRE
) -> DataFrame:
    """Compute the great-circle distance from each capital to `origin`, in miles and kilometres."""
    coords = ("capital_lat", "capital_lon", *map(F.lit, origin))
    return read_table(spark, source, "raw_countries").select(
        "run_id",
        "country_iso3",
        "capital_lat",
        "capital_lon",
        *(
            functions.haversine_distance(*coords, unit).alias(f"distance_{unit}")
            for unit in ("mi", "km")
        ),
    )
