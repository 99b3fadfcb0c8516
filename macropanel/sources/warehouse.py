"""Publish Parquet tables and views in a single database of the Spark catalog.

Data is written to a new directory before it is registered in the catalog, so readers never see a
partial write. Every table can be recovered from its directories, which lets a job restart with an
empty catalog. Superseded versions stay on disk for readers that are still using them;
`Warehouse.replaced_builds` lists them. Each table supports one writer at a time.
Tables and views listed in `descriptions` are always published with their comments.
"""

from __future__ import annotations

import hashlib
from collections.abc import Collection, Mapping
from itertools import batched
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from macropanel.functions.names import as_column, quote, sql_string
from macropanel.runtime import fresh_folder
from macropanel.runtime.files import qualify_path, matching
from macropanel.sources.descriptions import DESCRIPTIONS
from macropanel.sources.folders import VersionedParquetStore

PARTITIONS_PER_STATEMENT = 500


class Warehouse:
    """Manages the tables under `location`. The database name is derived from the location by default."""

    def __init__(self, spark: SparkSession, location: str, database: str | None = None):
        if not location or not location.strip():
            raise ValueError("A warehouse needs a target location.")
        self.spark = spark
        self.location = qualify_path(spark, location)
        self.database = (
            database
            or f"macropanel_{hashlib.sha256(self.location.encode()).hexdigest()[:16]}"
        )
        spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {quote(self.database)} LOCATION {sql_string(self.location)}"
        )
        if (
            database
            and qualify_path(
                spark, unquote(spark.catalog.getDatabase(database).locationUri)
            )
            != self.location
        ):
            raise ValueError(
                f"The database {database} belongs to another location than {self.location}."
            )

    @classmethod
    def scratch(cls, spark: SparkSession) -> Warehouse:
        """Create an empty warehouse in the session's shared scratch directory."""
        return cls(spark, fresh_folder(spark))

    def sql_name(self, name: str) -> str:
        """Return the quoted, database-qualified name of a table or view."""
        return f"{quote(self.database)}.{quote(name)}"

    def writes(self, name: str) -> VersionedParquetStore:
        """Return the store that holds a table's versions or appends."""
        return VersionedParquetStore(self.spark, f"{self.location}/{name}")

    def has(self, name: str) -> bool:
        """Return whether the table or view exists in the catalog or has a committed version on disk."""
        return self._in_catalog(name) or bool(self.writes(name).finished())

    def read(self, name: str) -> DataFrame:
        """Read a published table or view, re-registering the table if it is missing from the catalog."""
        if not self._in_catalog(name) and (versions := self.writes(name).finished()):
            latest_path = versions[max(versions)]
            return self.attach(
                name, latest_path, self.spark.read.parquet(latest_path).schema
            )
        return self.spark.table(self.sql_name(name))

    def replace(
        self, name: str, df: DataFrame, input_fingerprint: str | None = None
    ) -> DataFrame:
        """Replace the table's contents with `df` and return the published table.

        `input_fingerprint` is a short identifier for the inputs, which later jobs use to detect stale data.
        """
        _, path = self.writes(name).write(df, label=input_fingerprint)
        return self.attach(name, path, df.schema)

    def basis(self, name: str) -> str | None:
        """Return the input fingerprint of the table's latest version, if any."""
        return self.writes(name).last_label()

    def attach(self, name: str, path: str, schema: StructType) -> DataFrame:
        """Register Parquet files as an external table without copying them."""
        table = self.sql_name(name)
        schema = _with_column_comments(name, schema.toNullable())
        location_clause = f"LOCATION {sql_string(qualify_path(self.spark, path))}"
        if self._in_catalog(name):
            if self.spark.catalog.getTable(table).tableType != "EXTERNAL":
                raise ValueError(
                    f"{table} exists and was not published by a warehouse."
                )
            if self.spark.table(table).schema.toDDL() == schema.toDDL():
                self.spark.sql(f"ALTER TABLE {table} SET {location_clause}")
                return self.spark.table(table)
            # Dropping an external table removes the catalog entry but keeps the data files.
            self.spark.sql(f"DROP TABLE {table}")
        self.spark.sql(
            f"CREATE TABLE {table} ({schema.toDDL()}) USING parquet {_comment_clause(name)} {location_clause}"
        )
        return self.spark.table(table)

    def publish_view(self, name: str, query: str) -> DataFrame:
        """Create or replace a view. Its query is re-evaluated on every read."""
        view_spec = self.sql_name(name)
        if name in DESCRIPTIONS:
            comments = DESCRIPTIONS[name].columns
            columns = self.spark.sql(query).columns
            column_defs = (
                f"{quote(column)} COMMENT {sql_string(comments.get(column, ''))}"
                for column in columns
            )
            view_spec += f" ({', '.join(column_defs)})"
        self.spark.sql(
            f"CREATE OR REPLACE VIEW {view_spec} {_comment_clause(name)} AS {query}"
        )
        return self.spark.table(self.sql_name(name))

    def kind(self, name: str) -> str:
        """Return 'view' or 'table' according to the catalog."""
        return (
            "view"
            if self.spark.catalog.getTable(self.sql_name(name)).tableType == "VIEW"
            else "table"
        )

    def replaced_builds(self) -> list[str]:
        """Return the paths of superseded table versions. They are unreferenced once the job has finished."""
        stores = (
            VersionedParquetStore(self.spark, root)
            for root in matching(self.spark, self.location, "*")
        )
        return [
            path for store in stores for path in list(store.finished().values())[:-1]
        ]

    def _in_catalog(self, name: str) -> bool:
        return self.spark.catalog.tableExists(self.sql_name(name))


class AppendOnlyTable:
    """An append-only table with an explicit schema, created if it does not exist.

    Each append is stored as one partition, identified by the extra column `append_no`.
    """

    def __init__(self, warehouse: Warehouse, name: str, schema: str):
        self._spark = warehouse.spark
        self.writes = warehouse.writes(f"{name}/appends")
        self.schema = StructType.fromDDL(schema)
        self.sql_name = warehouse.sql_name(name)
        self._spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self.sql_name} ({schema}, append_no bigint) USING parquet"
            f" PARTITIONED BY (append_no) LOCATION {sql_string(self.writes.root)}"
        )
        self._add_partitions(self.writes.finished())

    def append(self, df: DataFrame, append_no: int | None = None) -> DataFrame:
        """Append `df` and return the stored rows. A null in a NOT NULL column fails the whole append.

        Passing an `append_no`, such as a streaming batch ID, makes the append idempotent.
        """
        append_no, path = self.writes.write(
            df.select(*map(_enforce_field_schema, self.schema)), append_no
        )
        self._add_partitions({append_no: path})
        return self.read(after=append_no - 1, up_to=append_no)

    def read(self, *, after: int = -1, up_to: int | None = None) -> DataFrame:
        """Read all rows, or only those where `after < append_no <= up_to`."""
        return self._spark.sql(self.query(after=after, up_to=up_to))

    def query(self, *, after: int = -1, up_to: int | None = None) -> str:
        """Return the SQL for `read`. Always includes a partition filter, which Spark needs to look up actual sizes."""
        upper_bound = "" if up_to is None else f" AND append_no <= {up_to}"
        return f"SELECT * EXCEPT (append_no) FROM {self.sql_name} WHERE append_no > {after}{upper_bound}"

    def read_appends(self, append_numbers: Collection[int]) -> DataFrame:
        """Read the given appends. Partition pruning avoids listing the other directories."""
        return (
            self._spark.table(self.sql_name)
            .filter(F.col("append_no").isin(sorted(append_numbers)))
            .drop("append_no")
        )

    def _add_partitions(self, paths: Mapping[int, str]) -> None:
        for chunk in batched(paths.items(), PARTITIONS_PER_STATEMENT):
            partition_specs = (
                f"PARTITION (append_no = {append_no}) LOCATION {sql_string(path)}"
                for append_no, path in chunk
            )
            self._spark.sql(
                f"ALTER TABLE {self.sql_name} ADD IF NOT EXISTS {' '.join(partition_specs)}"
            )


def _with_column_comments(name: str, schema: StructType) -> StructType:
    """Return `schema` with this table's column comments, replacing any inherited from upstream."""
    comments = DESCRIPTIONS[name].columns if name in DESCRIPTIONS else {}
    metadata = {column: {"comment": comment} for column, comment in comments.items()}
    return StructType(
        [
            StructField(field.name, field.dataType, metadata=metadata.get(field.name))
            for field in schema
        ]
    )


def _comment_clause(name: str) -> str:
    return (
        f"COMMENT {sql_string(DESCRIPTIONS[name].text)}" if name in DESCRIPTIONS else ""
    )


def _enforce_field_schema(field: StructField) -> Column:
    """Cast the column to its declared type and enforce NOT NULL, which Parquet tables do not check."""
    value = as_column(field.name).cast(field.dataType)
    if not field.nullable:
        value = F.coalesce(
            value, F.raise_error(f"The required column {field.name} received a null.")
        )
    return value.alias(field.name)
