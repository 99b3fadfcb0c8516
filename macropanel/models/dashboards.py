"""Dashboard tables derived from the risk scores."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from macropanel.models.panel import PANEL_KEY, with_country_classifications
from macropanel.models.risk import HIGH, SCORE_DECIMALS, is_rated
from macropanel.models.staging import deduplicate_countries
from macropanel.operators import join_skewed, with_next
from macropanel.runtime import materialize, materialize_if_large

LEADERBOARD_SIZE = 20

_MAP_ATTRIBUTES = (
    "country_name",
    "region",
    "income_level",
    "capital_lat",
    "capital_lon",
)
_MAP_SCORES = (
    "risk_internal_score",
    "risk_external_score",
    "risk_overall_score",
    "high_risk_flag",
    "risk_band",
)


def build_map_feed(risk_df: DataFrame, countries_df: DataFrame) -> DataFrame:
    """Join risk scores to country names, classifications and capital coordinates, dropping unmatched countries."""
    enriched_df = risk_df.join(
        deduplicate_countries(countries_df, _MAP_ATTRIBUTES), "country_code"
    )
    return enriched_df.select(*PANEL_KEY, *_MAP_ATTRIBUTES, *_MAP_SCORES)


def leaderboard(risk_df: DataFrame, top_k: int = LEADERBOARD_SIZE) -> DataFrame:
    """Return the `top_k` riskiest rated countries per year, with their overall rank in the previous year.

    Avoids a full ranking: Spark keeps only each task's top rows before the shuffle, and their previous
    ranks are computed by counting the countries ahead of them. This requires three scans of `risk_df`.
    """
    sort_key = F.struct(
        (-F.round("risk_overall_score", SCORE_DECIMALS)).alias("safety"), "country_code"
    )
    rated_df = risk_df.filter(is_rated()).withColumn("standing", sort_key)
    position = F.row_number().over(Window.partitionBy("year").orderBy("standing"))
    top_k_df = materialize(
        rated_df.withColumn("position", position).filter(F.col("position") <= top_k)
    )

    previous_year_df = rated_df.select(
        "country_code", F.try_add("year", F.lit(1)).alias("year"), "standing"
    )
    top_k_previous_year_df = previous_year_df.join(
        top_k_df.select(*PANEL_KEY), list(PANEL_KEY), "left_semi"
    )
    previous_sort_keys_df = materialize_if_large(
        top_k_previous_year_df.withColumnRenamed("standing", "own")
    )
    previous_ranks_df = (
        join_skewed(
            previous_year_df.drop("country_code"), previous_sort_keys_df, ["year"]
        )
        .filter("standing <= own")
        .groupBy(*PANEL_KEY)
        .agg(F.count("*").alias("previous_position"))
    )
    return top_k_df.join(previous_ranks_df, list(PANEL_KEY), "left").select(
        "year",
        F.col("position").cast("bigint"),
        "country_code",
        "risk_overall_score",
        "risk_band",
        "previous_position",
    )


def build_country_profiles(
    wide_df: DataFrame, risk_df: DataFrame, countries_df: DataFrame
) -> DataFrame:
    """Summarize growth and risk history as one row per country in `countries_df`."""
    combined_df = risk_df.unionByName(
        wide_df.select("country_code", "gdp_pc_growth"), allowMissingColumns=True
    )
    rated_year = F.when(is_rated(), F.col("year"))
    history_df = combined_df.groupBy("country_code").agg(
        F.count("risk_band").alias("years"),
        F.avg("gdp_pc_growth").alias("mean_gdp_pc_growth"),
        F.count(rated_year).alias("labelled_years"),
        F.count_if(F.col("risk_band") == HIGH).alias("high_years"),
        F.avg(F.when(is_rated(), F.col("risk_overall_score"))).alias(
            "mean_overall_score"
        ),
        F.max(rated_year).alias("latest_year"),
        F.max_by("risk_overall_score", rated_year).alias("latest_overall_score"),
        F.max_by("risk_band", rated_year).alias("latest_band"),
    )
    names_df = countries_df.groupBy("country_code").agg(
        F.min("country_name").alias("country_name")
    )
    return names_df.join(history_df, "country_code", "left").fillna(
        0, ["years", "labelled_years", "high_years"]
    )


def build_regional_summary(risk_df: DataFrame, countries_df: DataFrame) -> DataFrame:
    """Aggregate country counts and risk scores by year, region and income level."""
    rated_score = F.when(is_rated(), F.col("risk_overall_score"))
    return (
        with_country_classifications(risk_df, countries_df)
        .groupBy("year", "region", "income_level")
        .agg(
            F.count("*").alias("countries"),
            F.count_if(is_rated()).alias("labelled"),
            F.count_if(F.col("high_risk_flag") == 1).alias("high_risk"),
            F.avg(rated_score).alias("mean_overall_score"),
            F.max(rated_score).alias("max_overall_score"),
        )
    )


def count_band_transitions(risk_df: DataFrame) -> DataFrame:
    """Count countries per risk band transition between consecutive years, with their share of the starting band."""
    transitions_df = (
        with_next(
            risk_df, ["country_code"], "year", to_year="year", to_band="risk_band"
        )
        .filter("to_year - 1 = year")
        .groupBy(
            F.col("year").alias("from_year"),
            F.col("risk_band").alias("from_band"),
            "to_band",
        )
        .agg(F.count("*").alias("countries"))
    )
    from_band_total = F.sum("countries").over(
        Window.partitionBy("from_year", "from_band")
    )
    return transitions_df.withColumn("share", F.col("countries") / from_band_total)
