"""Read the tables in a corpus folder and train quality models from its labels."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from macropanel.llm.decision_list import DecisionList
from macropanel.llm.quality_classifier import QualityModel, fit_quality_model
from macropanel.llm.quality_rules import learn_quality_rules
from macropanel.runtime import spread

JUNK, TOXIC, CLEAN = range(3)


def read_table(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """Read a Parquet table from the folder without repartitioning it."""
    return spark.read.parquet(f"{str(folder).rstrip('/')}/{table}.parquet")


def read_documents(spark: SparkSession, folder: str) -> DataFrame:
    """`documents.parquet`, with at least `doc_id` and `text`."""
    return spread(read_table(spark, folder, "documents"), "doc_id")


def read_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Read `pages.parquet`, which must contain `page_id`, `url` and `html`."""
    return spread(read_table(spark, folder, "pages"), "page_id")


def ratings(labels: DataFrame) -> DataFrame:
    """Combine the binary labels `quality` and `toxic` into one `grade`: junk, well written but toxic, or clean.

    The grade is null if a label needed to determine it is missing.
    """
    is_high_quality = F.col("quality") != 0
    is_toxic = F.col("toxic") != 0
    grade = (
        F.when(~is_high_quality, JUNK)
        .when(is_high_quality & is_toxic, TOXIC)
        .when(is_high_quality & ~is_toxic, CLEAN)
    )
    return labels.select("doc_id", grade.alias("grade"))


def train_quality_model(spark: SparkSession, folder: str) -> QualityModel:
    """The classifier that the folder's `labels.parquet` and documents give."""
    return fit_quality_model(
        read_table(spark, folder, "documents"),
        ratings(read_table(spark, folder, "labels")),
    )


def train_quality_rules(spark: SparkSession, folder: str) -> DecisionList:
    """The rules that the folder's `labels.parquet` and documents give."""
    return learn_quality_rules(
        read_table(spark, folder, "documents"), read_table(spark, folder, "labels")
    )
