"""Check that all pages of each request have landed."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from macropanel.operators import join_skewed
from macropanel.runtime import materialize
from macropanel.sources.pages import successful_fetch_id, parse_fetches


def audit_requests(
    fetches: DataFrame, request_keys: Sequence[str] = ("run_id", "request_id")
) -> DataFrame:
    """Count failed fetches and missing pages per request, using the page count in the response headers."""
    successful_id = successful_fetch_id()
    page_stats = materialize(
        parse_fetches(fetches, "struct<id: string>")
        .groupBy(*request_keys, "page_no")
        .agg(
            F.count("*").alias("fetches"),
            F.count(successful_id).alias("good_fetches"),
            F.min_by(F.array_size("entries"), successful_id).alias("entries"),
            F.min_by("page_count", successful_id).alias("page_count"),
        )
    )
    expected_counts = page_stats.groupBy(*request_keys).agg(
        F.max("page_count").alias("expected_pages")
    )
    is_delivered = F.col("good_fetches") > 0
    expected_pages = F.max("expected_pages")
    delivered_in_range = F.count_if(
        is_delivered & F.col("page_no").between(1, F.col("expected_pages"))
    )
    return (
        join_skewed(page_stats, expected_counts, request_keys)
        .groupBy(*request_keys)
        .agg(
            F.sum("fetches").alias("fetches"),
            F.sum(F.col("fetches") - F.col("good_fetches")).alias("failed_fetches"),
            F.count_if(is_delivered).alias("delivered_pages"),
            F.sum(F.coalesce("entries", F.lit(0))).alias("entries"),
            expected_pages.alias("expected_pages"),
            F.when(expected_pages < 0, 0)
            .otherwise(expected_pages - delivered_in_range)
            .alias("missing_pages"),
        )
        .withColumn("is_complete", F.col("missing_pages").eqNullSafe(0))
    )
