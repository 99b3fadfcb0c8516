"""Convert parsed page entries into typed rows for the raw tables, tagged with run metadata."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from macropanel.functions import parse_number, parse_whole_number
from macropanel.indicators import TRACKED_CODES
from macropanel.operators import join_skewed, with_known_key

# Fields to extract from API entries. Numbers are read as strings because some arrive quoted.
COUNTRY_ENTRY_SCHEMA = (
    "struct<id: string, iso2Code: string, name: string, region: struct<id: string, value: string>,"
    " incomeLevel: struct<value: string>, lendingType: struct<value: string>, capitalCity: string,"
    " latitude: string, longitude: string>"
)
INDICATOR_ENTRY_SCHEMA = (
    "struct<indicator: struct<id: string, value: string>, country: struct<value: string>,"
    " countryiso3code: string, date: string, value: string>"
)

# Region ID that the API assigns to country aggregates, such as "World".
AGGREGATE_REGION = "NA"


def country_rows(pages: DataFrame, runs: DataFrame) -> DataFrame:
    """Extract country rows from the pages of the given runs, excluding aggregates."""
    return _extract_countries(join_skewed(pages, runs, ["run_id"])).select(
        F.col("id").alias("country_iso3"),
        F.col("iso2Code").alias("country_iso2"),
        F.col("name").alias("country_name"),
        F.col("region.value").alias("region"),
        F.col("incomeLevel.value").alias("income_level"),
        F.col("lendingType.value").alias("lending_type"),
        F.col("capitalCity").alias("capital_city"),
        parse_number("latitude").alias("capital_lat"),
        parse_number("longitude").alias("capital_lon"),
        "load_ts",
        "run_id",
    )


def get_known_countries(country_pages: DataFrame) -> DataFrame:
    """Return the country codes listed by each run."""
    return _extract_countries(country_pages).select(
        "run_id", F.col("id").alias("country_iso3")
    )


def indicator_rows(
    pages: DataFrame,
    runs: DataFrame,
    countries: DataFrame,
    indicator_codes: Sequence[str] = TRACKED_CODES,
) -> DataFrame:
    """Extract the requested observations, each with its source `fetch_id`.

    An observation is kept if its indicator is in `indicator_codes`, its year is an integer between
    its run's `start_year` and `end_year`, and its country is in `countries` for that run.
    """
    observations = (
        join_skewed(pages, runs, ["run_id"])
        .select("fetch_id", *runs.columns, F.inline("entries"))
        .select(
            F.col("countryiso3code").alias("country_iso3"),
            parse_whole_number("date").alias("year"),
            F.col("indicator.id").alias("indicator_code"),
            parse_number("value").alias("value"),
            F.col("indicator.value").alias("indicator_name"),
            F.col("country.value").alias("country_name"),
            "fetch_id",
            *runs.columns,
        )
        .filter(F.col("indicator_code").isin(*indicator_codes))
        .filter(F.col("year").between(F.col("start_year"), F.col("end_year")))
        .drop("start_year", "end_year")
    )
    seen_keys = pages.select(
        "run_id",
        F.explode(F.array_distinct("entries.countryiso3code")).alias("country_iso3"),
    )
    return with_known_key(
        observations, countries, ["run_id", "country_iso3"], seen=seen_keys
    )


def _extract_countries(pages: DataFrame) -> DataFrame:
    entries = pages.select("*", F.inline("entries"))
    return entries.filter(
        F.col("id").isNotNull() & ~F.col("region.id").eqNullSafe(AGGREGATE_REGION)
    )
