"""Jobs that analyze public dashboard traffic. Visits are delivered at least once; dates are in UTC."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from macropanel.functions import url_host, url_parameter, url_path, utc_date
from macropanel.operators import date_spine, pivot, stack, top_values
from macropanel.project import Project, Source, read_table
from macropanel.runtime import small_frame
from macropanel.sources.discovery import find_tables
from macropanel.sources.schemas import SCHEMAS

EVENTS = ("view", "filter", "download", "share")
CAMPAIGN_PARAMETERS = ("utm_source", "utm_medium")
REPORTED_DAYS = (date(2026, 1, 1), date(2026, 7, 1))
TOP_REFERRERS = 25


def url_parts(spark: SparkSession, source: Source) -> DataFrame:
    """Parse each visit's URL into host, path and campaign parameters."""
    visits_df = read_table(spark, source, "dashboard_visits")
    return visits_df.select(
        "visit_id",
        url_host("url").alias("host"),
        url_path("url").alias("path"),
        *_extract_campaign_columns(),
    )


def campaign_traffic(spark: SparkSession, source: Source) -> DataFrame:
    """Count monthly visits, users and downloads by referrer host and campaign."""
    month = F.trunc(utc_date("visited_at"), "month").alias("visit_month")
    return (
        read_table(spark, source, "dashboard_visits")
        .filter(F.col("visited_at").isNotNull())
        .select(
            "visit_id",
            "user_id",
            "event",
            month,
            url_host("referrer").alias("referrer_host"),
            *_extract_campaign_columns(),
        )
        .distinct()
        .groupBy("visit_month", "referrer_host", *CAMPAIGN_PARAMETERS)
        .agg(
            F.count("*").alias("visits"),
            F.count_distinct("user_id").alias("users"),
            F.count_if(F.col("event") == "download").alias("downloads"),
        )
    )


def daily_visit_spine(
    spark: SparkSession, source: Source, *, days: tuple[date, date] = REPORTED_DAYS
) -> DataFrame:
    """Count daily visits and users over the `days` range (end exclusive), zero-filling days with no visits."""
    daily_df = (
        read_table(spark, source, "dashboard_visits")
        .withColumn("date_day", utc_date("visited_at"))
        .filter((F.col("date_day") >= days[0]) & (F.col("date_day") < days[1]))
        .groupBy("date_day")
        .agg(
            F.count_distinct("visit_id").alias("visits"),
            F.count_distinct("user_id").alias("users"),
        )
    )
    return date_spine(spark, "day", *days).join(daily_df, "date_day", "left").fillna(0)


def pivot_distinct_users(spark: SparkSession, source: Source) -> DataFrame:
    """Count distinct users per day, with one column per event type.

    Deduplicating first avoids Spark's Expand step, which copies every row once per distinct aggregate.
    """
    visits_df = read_table(spark, source, "dashboard_visits")
    user_events_df = visits_df.select(
        utc_date("visited_at").alias("visit_date"), "event", "user_id"
    ).distinct()
    has_user_id = F.col("user_id").isNotNull().cast("int")
    return pivot(
        user_events_df,
        ["visit_date"],
        "event",
        EVENTS,
        then_value=has_user_id,
        prefix="users_",
    )


def top_column_values(spark: SparkSession, source: Source) -> DataFrame:
    """Rank the top referrers by page views."""
    views_df = read_table(spark, source, "dashboard_visits").filter(
        F.col("event") == "view"
    )
    return top_values(views_df, "referrer", TOP_REFERRERS, default="none")


def monthly_visits(spark: SparkSession, source: Source) -> DataFrame:
    """Union the monthly visit tables in the warehouse database, matched by name pattern and excluding backups."""
    matched_tables = find_tables(
        spark,
        Project.of(spark, source).warehouse.database,
        "VISITS_%",
        exclude="%backup",
    )
    monthly_tables = {
        name.rpartition(".")[2].lower(): df for name, df in matched_tables.items()
    }
    empty_df = small_frame(spark, [], SCHEMAS["dashboard_visits"])
    return stack(monthly_tables or {"": empty_df}, exclude=["url", "referrer"])


def _extract_campaign_columns() -> list[Column]:
    return [url_parameter("url", name).alias(name) for name in CAMPAIGN_PARAMETERS]
