"""Data catalog tables that document the warehouse's columns and indicators."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from macropanel.functions.names import as_columns
from macropanel.indicators import TRACKED, TRACKED_CODES
from macropanel.models.build import TABLE_MODELS
from macropanel.models.staging import STAGING_MODELS
from macropanel.runtime import concurrently, small_frame
from macropanel.sources.descriptions import DESCRIPTIONS
from macropanel.sources.warehouse import Warehouse

_PARENTS = {
    **{name: staging_model.raw_table for name, staging_model in STAGING_MODELS.items()},
    **{name: model.parent for name, model in TABLE_MODELS.items()},
}
_CATALOG_SCHEMA = (
    "relation string, column_name string, data_type string, layer string, parent string, row_count bigint,"
    " null_count bigint, relation_description string, column_description string"
)


def build_column_catalog(warehouse: Warehouse) -> DataFrame:
    """Return one row per column of each published raw table and model, using its comments and a single scan."""
    spark = warehouse.spark

    def profile_relation(name: str) -> list[tuple]:
        columns = spark.catalog.listColumns(warehouse.sql_name(name))
        relation_description = spark.catalog.getTable(
            warehouse.sql_name(name)
        ).description
        null_count_exprs = (
            F.count_if(col.isNull())
            for col in as_columns(column.name for column in columns)
        )
        row_count, *null_counts = (
            warehouse.read(name).agg(F.count("*"), *null_count_exprs).first()
        )
        lineage = (DESCRIPTIONS[name].layer, _PARENTS.get(name))
        return [
            (
                name,
                column.name,
                column.dataType,
                *lineage,
                row_count,
                null_count,
                relation_description,
                column.description,
            )
            for column, null_count in zip(columns, null_counts, strict=True)
        ]

    profiles = concurrently(spark, profile_relation, DESCRIPTIONS)
    return small_frame(
        spark, [entry for profile in profiles for entry in profile], _CATALOG_SCHEMA
    )


def build_indicator_catalog(staged_df: DataFrame) -> DataFrame:
    """Return each tracked indicator with its most frequent source name and its latest year with a non-null value."""
    name_counts_df = (
        staged_df.filter(F.col("indicator_code").isin(*TRACKED_CODES))
        .groupBy("indicator_code", F.nullif("indicator_name", F.lit("")).alias("name"))
        .agg(
            F.count("*").alias("times"),
            F.max(F.when(F.col("value").isNotNull(), F.col("year"))).alias("year"),
        )
    )
    name_sort_key = F.when(F.col("name").isNotNull(), F.struct(-F.col("times"), "name"))
    observed_df = name_counts_df.groupBy("indicator_code").agg(
        F.min_by("name", name_sort_key).alias("source_name"),
        F.max("year").alias("latest_year"),
    )
    tracked_df = small_frame(
        staged_df.sparkSession,
        [
            (indicator.code, indicator.measure, indicator.label, indicator.theme)
            for indicator in TRACKED
        ],
        "indicator_code string, measure string, label string, theme string",
    )
    return tracked_df.join(observed_df, "indicator_code", "left")
