"""Helpers to simulate a mid-write job failure and a restart in a new session."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

import pytest

from macropanel.sources.folders import VersionedParquetStore
from macropanel.sources.warehouse import Warehouse


@contextmanager
def stopped_while_writing(table: str) -> Iterator[None]:
    """Make a write to `table` fail within the block, leaving data files without a _SUCCESS marker."""
    original_write = VersionedParquetStore.write

    def write_or_fail(self, rows, number=None, label=None):
        if table not in self.root.split("/"):
            return original_write(self, rows, number, label)
        writer = rows.write.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", "false"
        )
        writer.parquet(f"{self.root}/{number or len(self.finished()):010d}-stopped")
        raise RuntimeError("The job was stopped.")

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="The job was stopped"
    ):
        patch.setattr(VersionedParquetStore, "write", write_or_fail)
        yield


def reopen_with_fresh_catalog(warehouse: Warehouse) -> Warehouse:
    """Return a warehouse at the same location with a new, empty catalog database."""
    return Warehouse(warehouse.spark, warehouse.location, f"{warehouse.database}_again")
