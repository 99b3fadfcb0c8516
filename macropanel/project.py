"""Shared job context: an input data directory and the output warehouse."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from macropanel.quality import Report
from macropanel.runtime.files import exists
from macropanel.sources.csv_files import read_csv_files
from macropanel.sources.pages import read_page_files
from macropanel.sources.schemas import RAW_TABLES, SCHEMAS
from macropanel.sources.streamed import STREAMED_VIEW, StreamedRowStore
from macropanel.sources.warehouse import AppendOnlyTable, Warehouse

# Tables that can also be read from landing files in `<data_dir>/<name>`, one row per file.
_LANDED_READERS = {
    "indicator_pages": read_page_files,
    "country_pages": read_page_files,
    "correction_files": read_csv_files,
}


class Project:
    """Read-only input tables at `<data_dir>/<name>.parquet` and an output warehouse.

    If no warehouse is given, the first write creates one in the session's shared folder. With
    `history=False`, the warehouse's raw tables start empty instead of including the input data.
    `report` collects the outcomes of all checks that jobs run on the project. Once
    `raw_indicators` has been opened, `streamed` is the store for its streamed rows, if any.
    """

    def __init__(
        self,
        spark: SparkSession,
        data_dir: str,
        warehouse: Warehouse | None = None,
        *,
        history: bool = True,
    ):
        self.spark = spark
        self.data_dir = str(data_dir).rstrip("/")
        self.report = Report([])
        self._given_warehouse = warehouse
        self._history = history
        self._raw_tables: dict[str, AppendOnlyTable] = {}
        self.streamed: StreamedRowStore | None = None

    @classmethod
    def of(
        cls, spark: SparkSession, source: Source, *, history: bool = True
    ) -> Project:
        """Return `source` if it is already a project; otherwise create one for that directory."""
        return (
            source
            if isinstance(source, Project)
            else cls(spark, source, history=history)
        )

    @classmethod
    def with_target(cls, source: Source) -> Project:
        """Require a project with an explicit warehouse, for jobs whose output must persist."""
        if not isinstance(source, Project) or source._given_warehouse is None:
            raise ValueError(
                "This job needs a target location; pass a Project with a Warehouse."
            )
        return source

    @cached_property
    def warehouse(self) -> Warehouse:
        """The warehouse where jobs publish their tables and views."""
        return self._given_warehouse or Warehouse.scratch(self.spark)

    def rehearsal(self) -> Project:
        """Return a dry-run project with the same input and a new scratch warehouse."""
        return Project(
            self.spark,
            self.data_dir,
            Warehouse.scratch(self.spark),
            history=self._history,
        )

    def path(self, name: str) -> str:
        """Return the path of an input table's Parquet file or folder."""
        return f"{self.data_dir}/{name}.parquet"

    def landing_folder(self, name: str) -> str:
        """Return an input table's landing folder, used when it has no Parquet data."""
        return f"{self.data_dir}/{name}"

    def table(self, name: str) -> DataFrame:
        """Read an input table. Raw tables include the runs ingested into the warehouse."""
        if name in self._raw_tables or (name in RAW_TABLES and self._given_warehouse):
            self.raw_table(name)
            return self.warehouse.read(name)
        if name in _LANDED_READERS and not exists(self.spark, self.path(name)):
            return _LANDED_READERS[name](self.spark, self.landing_folder(name))
        return self.spark.read.schema(SCHEMAS[name]).parquet(self.path(name))

    def raw_table(self, name: str) -> AppendOnlyTable:
        """Return the append-only table for new runs, creating it with the declared schema if missing.

        Historical data in the input folder is never copied or modified. The warehouse publishes its
        union with the new batch and streaming runs as a view under the raw table's name.
        """
        if name not in self._raw_tables:
            # The catalog treats a missing folder as an empty table, which would silently produce empty models.
            if self._history and not exists(self.spark, self.path(name)):
                raise FileNotFoundError(
                    f"{self.path(name)} does not exist; start without history if that is right."
                )
            self._raw_tables[name] = AppendOnlyTable(
                self.warehouse, f"{name}_ingested", SCHEMAS[name]
            )
            if name == "raw_indicators" and StreamedRowStore.are_in(self.warehouse):
                self.streamed = StreamedRowStore(self.warehouse)
            self._publish_raw(name)
        return self._raw_tables[name]

    def open_stream(self) -> StreamedRowStore:
        """Return the sink for the page stream and include it in the `raw_indicators` view."""
        self.raw_table("raw_indicators")
        if self.streamed is None:
            self.streamed = StreamedRowStore(self.warehouse)
            self._publish_raw("raw_indicators")
        return self.streamed

    def _publish_raw(self, name: str) -> None:
        ingested_table = self._raw_tables[name]
        extra_sources = []
        if self._history:
            self.warehouse.attach(
                f"{name}_history", self.path(name), ingested_table.schema
            )
            extra_sources.append(f"{name}_history")
        if name == "raw_indicators" and self.streamed:
            extra_sources.append(STREAMED_VIEW)
        queries = [
            ingested_table.query(),
            *(
                f"SELECT * FROM {self.warehouse.sql_name(source)}"
                for source in extra_sources
            ),
        ]
        self.warehouse.publish_view(name, " UNION ALL ".join(queries))

    def record(self, report: Report) -> Report:
        """Append a suite's outcomes to `self.report` so the job's caller can inspect them."""
        self.report = Report([*self.report.outcomes, *report.outcomes])
        return report


Source = Project | str


def read_table(spark: SparkSession, source: Source, name: str) -> DataFrame:
    """Read an input table from a project or data directory."""
    return Project.of(spark, source).table(name)
