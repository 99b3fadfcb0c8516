"""Storage for the raw indicator rows written by streaming ingestion."""

from __future__ import annotations

from macropanel.runtime.files import exists
from macropanel.sources.schemas import SCHEMAS
from macropanel.sources.warehouse import AppendOnlyTable, Warehouse

STREAMED_VIEW = "streamed_raw_indicators"


class StreamedRowStore:
    """Three append-only tables partitioned by batch ID, exposed through a single view.

    A page's preferred fetch may arrive after another fetch has been written. To avoid rewriting data,
    each batch appends its `rows` tagged with their fetch ID, tombstones for superseded fetches
    (`outranked`), and finally commit records for its pages (`receipts`). The view anti-joins the rows
    against the small tombstone table.
    """

    def __init__(self, warehouse: Warehouse):
        self._warehouse = warehouse
        row_schema = f"{SCHEMAS['raw_indicators']}, fetch_id bigint"
        self.rows = AppendOnlyTable(warehouse, f"{STREAMED_VIEW}_rows", row_schema)
        self.outranked = AppendOnlyTable(
            warehouse, f"{STREAMED_VIEW}_outranked", "fetch_id bigint"
        )
        self.receipts = AppendOnlyTable(
            warehouse,
            f"{STREAMED_VIEW}_receipts",
            "run_id string, request_id bigint, page_no int, fetch_id bigint",
        )
        self.publish()

    @staticmethod
    def are_in(warehouse: Warehouse) -> bool:
        """Return whether a stream has ever written to this warehouse."""
        return exists(warehouse.spark, f"{warehouse.location}/{STREAMED_VIEW}_receipts")

    def publish(self) -> None:
        """Publish the view over committed batches. A batch is committed once its `receipts` are written."""
        last_batch_id = self.receipts.writes.last()
        self._warehouse.publish_view(
            STREAMED_VIEW,
            f"SELECT * EXCEPT (fetch_id) FROM ({self.rows.query(up_to=last_batch_id)})"
            f" LEFT ANTI JOIN ({self.outranked.query(up_to=last_batch_id)}) USING (fetch_id)",
        )
