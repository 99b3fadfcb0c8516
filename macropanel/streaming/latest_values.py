"""Incrementally maintain the latest value of each observation from the raw rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from macropanel.functions.keys import with_hash_prefix
from macropanel.functions.names import quote
from macropanel.indicators import OBSERVATION_KEY
from macropanel.runtime import input_bytes, small_tasks
from macropanel.runtime.files import size_in_bytes
from macropanel.sources.warehouse import AppendOnlyTable, Warehouse
from macropanel.streaming.runner import start

TABLE = "latest_values"

# Compact pending changes into the base once they reach this fraction of its size, or this many batches.
FOLD_AT_SHARE = 0.25
FOLD_AT_BATCHES = 500

_SCHEMA = (
    "country_iso3 string, year bigint, indicator_code string, value double, first_load_ts timestamp,"
    " last_load_ts timestamp, deliveries bigint"
)

# Aggregations that merge rows with the same key. The result is independent of row order and batching.
_MERGED = (
    "max(struct(last_load_ts, value)).value AS value",
    "min(first_load_ts) AS first_load_ts",
    "max(last_load_ts) AS last_load_ts",
    "sum(deliveries) AS deliveries",
)


class LatestValuesTable:
    """A merge-on-read table with one row per observation, updated by upserting batches of raw rows.

    Rewriting a large Parquet table for every micro-batch would be too slow. Instead, batches are
    appended to a change log that the published view merges with the base snapshot. Compaction
    rewrites the base only when the changes reach a size or batch count threshold.
    """

    def __init__(self, warehouse: Warehouse, name: str = TABLE):
        self.name = name
        self._warehouse = warehouse
        self._bases = warehouse.writes(f"{name}_base")
        self._changes = AppendOnlyTable(warehouse, f"{name}_changes", _SCHEMA)
        self._publish()

    def upsert(self, batch_df: DataFrame, batch_id: int) -> None:
        """Upsert a batch of raw rows. Replaying a batch is idempotent."""
        df = batch_df.selectExpr(
            *OBSERVATION_KEY,
            "value",
            "load_ts AS first_load_ts",
            "load_ts AS last_load_ts",
            "1L AS deliveries",
        )
        if batch_id > max(self._pending, default=self._folded_up_to):
            write = self._changes.append
            if self._is_fold_due():
                df = self._warehouse.spark.sql(self._parts).union(df)
                write = self._bases.write
            with small_tasks(df.sparkSession, input_bytes(df)):
                write(_merge_by_key(df), batch_id)
        self._publish()

    def start(self, raw_stream: DataFrame, every: str | None = None) -> StreamingQuery:
        """Start a streaming query that upserts raw rows into the table."""
        return start(raw_stream, self.upsert, self._warehouse, self.name, every=every)

    def _is_fold_due(self) -> bool:
        if self._base is None or len(self._pending) >= FOLD_AT_BATCHES:
            return True
        spark = self._warehouse.spark
        pending_bytes = sum(
            size_in_bytes(spark, path) for path in self._pending.values()
        )
        return pending_bytes >= FOLD_AT_SHARE * size_in_bytes(spark, self._base)

    def _publish(self) -> None:
        """Atomically point the view at the latest base snapshot and the changes written since."""
        self._folded_up_to, self._base = max(
            self._bases.finished().items(), default=(-1, None)
        )
        change_paths = self._changes.writes.finished()
        self._pending = {
            batch_id: path
            for batch_id, path in change_paths.items()
            if batch_id > self._folded_up_to
        }
        self._parts = self._changes.query(
            after=self._folded_up_to, up_to=max(change_paths, default=-1)
        )
        if self._base:
            self._parts += f" UNION ALL SELECT * FROM parquet.{quote(self._base)}"
        merge_query = f"SELECT {', '.join(OBSERVATION_KEY + _MERGED)} FROM ({self._parts}) GROUP BY ALL"
        self._warehouse.publish_view(
            self.name, merge_query if self._pending else self._parts
        )


def _merge_by_key(df: DataFrame) -> DataFrame:
    key_hash, *key_columns = with_hash_prefix(OBSERVATION_KEY)
    return (
        df.groupBy(key_hash.alias("_hash"), *key_columns)
        .agg(*map(F.expr, _MERGED))
        .drop("_hash")
    )
