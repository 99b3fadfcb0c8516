"""Jobs that compare historical loads in the raw tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from macropanel.indicators import OBSERVATION_KEY
from macropanel.models import refresh
from macropanel.models.panel import panel_by_load
from macropanel.models.risk import score_risk
from macropanel.operators import (
    last_two_snapshots,
    revisions,
    stack,
    with_adjacent_loads,
)
from macropanel.project import Project, Source, read_table
from macropanel.runtime import in_small_tasks


def load_reconciliation(spark: SparkSession, source: Source) -> DataFrame:
    """Reconcile both raw tables per run to detect partial loads, orphan rows and duplicate keys.

    The tables are unioned and aggregated in stages, which avoids a skewed join on country.
    """
    project = Project.of(spark, source)
    per_key = (
        project.table("raw_indicators")
        .groupBy("run_id", *OBSERVATION_KEY)
        .agg(F.count("*").alias("key_rows"))
    )
    tables = {
        "keys": per_key,
        "countries": project.table("raw_countries"),
        "runs": project.table("ingest_runs"),
    }
    per_country = (
        stack(tables, label="origin", include=["run_id", "country_iso3", "key_rows"])
        .groupBy("run_id", "country_iso3")
        .agg(
            F.count_if(F.col("origin") == "countries").alias("listings"),
            F.sum(F.zeroifnull("key_rows")).alias("observations"),
            F.count_if(F.col("key_rows") > 1).alias("repeated_keys"),
            F.bool_or(F.col("origin") == "runs").alias("is_listed"),
        )
    )
    country_rows = F.sum("listings")
    indicator_rows = F.sum("observations")
    load_state = (
        F.when((country_rows > 0) & (indicator_rows > 0), "loaded")
        .when(country_rows > 0, "countries_only")
        .when(indicator_rows > 0, "indicators_only")
        .otherwise("not_loaded")
    )
    per_run = per_country.groupBy("run_id").agg(
        country_rows.alias("country_rows"),
        indicator_rows.alias("indicator_rows"),
        F.sum(F.when(F.col("listings") == 0, F.col("observations")).otherwise(0)).alias(
            "orphan_rows"
        ),
        F.sum("repeated_keys").alias("repeated_keys"),
        load_state.alias("state"),
        F.bool_or("is_listed").alias("is_listed"),
    )
    return in_small_tasks(per_run)


def snapshot_revisions(spark: SparkSession, source: Source) -> DataFrame:
    """Return the observations added, removed or revised between consecutive loads.

    A change to or from null counts as a revision. The first load has no predecessor, so it produces no changes.
    """
    changes = revisions(
        read_table(spark, source, "raw_indicators"), OBSERVATION_KEY, "value"
    )
    return changes.withColumn("difference", F.col("new_value") - F.col("old_value"))


def risk_scores_by_load(spark: SparkSession, source: Source) -> DataFrame:
    """Compute risk scores for each load independently, and add the risk band from the previous load.

    This identifies band changes caused by source data revisions rather than real-world events.
    """
    raw = read_table(spark, source, "raw_indicators")
    scores = score_risk(panel_by_load(raw), within=["load_ts", "year"], keep=[])
    load_window = Window.partitionBy("country_code", "year").orderBy("load_ts")
    was_in_previous_load = F.lag("load_ts").over(load_window) == F.col(
        "previous_load_ts"
    )
    return with_adjacent_loads(scores, raw).select(
        "load_ts",
        "country_code",
        "year",
        "overall_components",
        "risk_overall_score",
        "risk_band",
        F.when(was_in_previous_load, F.lag("risk_band").over(load_window)).alias(
            "previous_band"
        ),
    )


def wide_refresh_merge(spark: SparkSession, source: Source) -> DataFrame:
    """Merge the latest load into the stored panel, and return the merge action for each country-year.

    If the warehouse has no panel table yet, it is first initialised from the previous load.
    """
    project = Project.of(spark, source)
    previous, latest = last_two_snapshots(project.table("raw_indicators"))
    if not project.warehouse.has(refresh.TABLE):
        project.warehouse.replace(refresh.TABLE, refresh.pivot_load(previous))
    return refresh.merge_load(project.warehouse, latest)
