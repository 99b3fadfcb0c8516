"""Versioned Parquet storage in immutable directories."""

from __future__ import annotations

import uuid
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from macropanel.runtime.files import matching


class VersionedParquetStore:
    """Versioned Parquet data under one root path, with a new directory for each write.

    A version is committed once Spark writes its `_SUCCESS` marker. Interrupted writes are never
    visible and retries use a new directory, so nothing has to be renamed or deleted.
    """

    def __init__(self, spark: SparkSession, root: str):
        self._spark = spark
        self._finished: dict[int, str] | None = None
        self.root = root

    def finished(self) -> Mapping[int, str]:
        """Return the paths of committed writes, keyed by version.

        The directory listing is cached and updated as this instance commits writes. This keeps the
        per-batch listing cost from growing for a stream that is the only writer of its tables.
        """
        if self._finished is None:
            paths = (
                marker.rpartition("/")[0]
                for marker in matching(self._spark, self.root, "[0-9]*-*/_SUCCESS")
            )
            self._finished = {int(_split_folder_name(path)[0]): path for path in paths}
        return self._finished

    def last(self) -> int:
        """Return the latest committed version, or -1 if there is none."""
        return max(self.finished(), default=-1)

    def last_label(self) -> str | None:
        """Return the label of the latest committed version, if any."""
        return (
            "-".join(_split_folder_name(self.finished().get(self.last(), ""))[2:])
            or None
        )

    def write(
        self, df: DataFrame, version: int | None = None, label: str | None = None
    ) -> tuple[int, str]:
        """Write `df` as `version` (by default the next one), unless that version is already committed.

        The label is part of the directory name, so it is committed atomically with the data.
        """
        if version is None:
            self._finished = None
            version = self.last() + 1
        if version not in self.finished():
            path = f"{self.root}/{version:010d}-{uuid.uuid4().hex[:12]}" + (
                f"-{label}" if label else ""
            )
            df.write.option(
                "mapreduce.fileoutputcommitter.marksuccessfuljobs", "true"
            ).parquet(path)
            self._finished[version] = path
        return version, self.finished()[version]


def _split_folder_name(path: str) -> list[str]:
    return path.rpartition("/")[2].split("-")
