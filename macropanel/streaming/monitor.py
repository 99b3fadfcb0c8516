"""Monitor the volume and completeness of each run as its rows arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from macropanel.indicators import FIRST_YEAR, TRACKED_CODES
from macropanel.runtime import overridden
from macropanel.sources.warehouse import Warehouse
from macropanel.streaming.runner import start

TABLE = "load_monitor"

# Keep this low: the state is only one row per run and year, and each partition writes files every batch.
STATE_PARTITIONS = 4


def compute_load_health(raw_df: DataFrame) -> DataFrame:
    """Compute total, non-null and untracked indicator row counts, fill rate and status per run and year."""
    status = F.when(F.col("year") < FIRST_YEAR, "early_year").when(
        F.expr("2 * value_count < row_count"), "sparse"
    )
    return (
        raw_df.groupBy("run_id", "year")
        .agg(
            F.count("*").alias("row_count"),
            F.count("value").alias("value_count"),
            F.count_if(~F.col("indicator_code").isin(*TRACKED_CODES)).alias(
                "off_contract_rows"
            ),
        )
        .withColumns(
            {
                "filled_share": F.col("value_count") / F.col("row_count"),
                "status": status.otherwise("ok"),
            }
        )
    )


def start_monitor(
    raw_stream: DataFrame,
    warehouse: Warehouse,
    name: str = TABLE,
    every: str | None = None,
) -> StreamingQuery:
    """Start a streaming query that replaces the monitor table after every micro-batch."""
    health_df = compute_load_health(raw_stream)
    store = warehouse.writes(name)
    if not warehouse.has(name):
        warehouse.attach(name, f"{warehouse.location}/{name}/empty", health_df.schema)

    def publish_batch(batch_df: DataFrame, _batch_id: int) -> None:
        _, path = store.write(batch_df, store.last() + 1)
        warehouse.attach(name, path, health_df.schema)

    # A streaming query keeps the settings it was started with.
    with overridden(
        raw_stream.sparkSession, {"spark.sql.shuffle.partitions": STATE_PARTITIONS}
    ):
        return start(
            health_df, publish_batch, warehouse, name, every=every, mode="complete"
        )
