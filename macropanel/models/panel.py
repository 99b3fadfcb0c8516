"""Build the panel (one row per country and year), its features and the forecast target."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from macropanel.indicators import (
    CORE_MEASURES,
    FEATURES,
    MEASURE_CODES,
    TARGET,
    TRACKED_CODES,
)
from macropanel.models.staging import INDICATORS, deduplicate_countries
from macropanel.operators import to_wide, with_lags, with_next
from macropanel.project import Project

PANEL_KEY = ("country_code", "year")


def wide_panel(staged: DataFrame) -> DataFrame:
    """Pivot to one column per tracked measure, taking the maximum of duplicate observations."""
    date_loaded = F.max("date_loaded").alias("date_loaded")
    return to_wide(
        staged, PANEL_KEY, "indicator_code", "value", MEASURE_CODES, date_loaded
    )


def latest_panel(project: Project) -> DataFrame:
    """Return the wide panel for the project's latest load."""
    return wide_panel(INDICATORS.read(project))


def panel_by_load(raw: DataFrame) -> DataFrame:
    """Return the wide panel for every load in `raw`, with `load_ts` identifying the load."""
    long_df = raw.withColumnRenamed("country_iso3", "country_code")
    return to_wide(
        long_df, ["load_ts", *PANEL_KEY], "indicator_code", "value", MEASURE_CODES
    )


def features(wide: DataFrame) -> DataFrame:
    """Return the panel with lag and delta features for each core measure."""
    return with_lags(wide, ["country_code"], "year", CORE_MEASURES).select(
        *PANEL_KEY, *FEATURES, "date_loaded"
    )


def with_target(panel: DataFrame) -> DataFrame:
    """Add the target: GDP per capita growth from the country's next row, or null if unavailable."""
    return with_next(panel, ["country_code"], "year", **{TARGET: "gdp_pc_growth"})


def targets(panel: DataFrame) -> DataFrame:
    """Add the target and keep only the rows where it is not null."""
    return with_target(panel).filter(F.col(TARGET).isNotNull())


def with_country_classifications(panel: DataFrame, countries: DataFrame) -> DataFrame:
    """Add each country's `region` and `income_level`, which are null for unmatched countries."""
    return panel.join(
        deduplicate_countries(countries, ["region", "income_level"]),
        "country_code",
        "left",
    )


def find_missing_observations(
    staged: DataFrame, countries: DataFrame, years: Sequence[int]
) -> DataFrame:
    """Return the tracked observations missing for `countries` in `years`, each with a `reason`.

    Each country-year is aggregated into two bitmasks with one bit per indicator, so the explode
    to one row per indicator happens only after the join.
    """
    codes = F.lit(list(TRACKED_CODES))
    bit = F.pow(2, F.array_position(codes, F.col("indicator_code")) - 1).cast("bigint")
    bitmasks = (
        staged.filter(
            F.col("indicator_code").isin(*TRACKED_CODES) & F.col("year").isin(*years)
        )
        .groupBy(*PANEL_KEY)
        .agg(
            F.bit_or(bit).alias("seen"),
            F.bit_or(F.when(F.col("value").isNotNull(), bit)).alias("filled"),
        )
    )
    country_codes = countries.select("country_code").distinct()
    return (
        country_codes.withColumn(
            "year", F.explode(F.lit(list(years)).cast("array<bigint>"))
        )
        .join(bitmasks, list(PANEL_KEY), "left")
        .select("*", F.posexplode(codes).alias("bit", "indicator_code"))
        .filter("NOT getbit(filled, bit) <=> 1")
        .selectExpr(
            *PANEL_KEY,
            "indicator_code",
            "if(getbit(seen, bit) = 1, 'null_value', 'no_row') AS reason",
        )
    )
