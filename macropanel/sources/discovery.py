"""Find tables in the Spark catalog by name pattern."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from macropanel.functions.names import quote


def find_tables(
    spark: SparkSession, database_pattern: str, table_pattern: str, exclude: str = ""
) -> dict[str, DataFrame]:
    """Return the tables and views that match both patterns but not `exclude`, keyed by `database.table`.

    Patterns use case-insensitive SQL LIKE syntax: % matches any string and _ matches one character.
    """
    table_name = F.col("tableName")
    table_filter = (
        table_name.ilike(table_pattern)
        & ~table_name.ilike(exclude)
        & ~F.col("isTemporary")
    )
    tables = {}
    for (database,) in (
        spark.sql("SHOW DATABASES")
        .filter(F.col("namespace").ilike(database_pattern))
        .collect()
    ):
        for (table,) in (
            spark.sql(f"SHOW TABLES IN {database}")
            .filter(table_filter)
            .select(table_name)
            .collect()
        ):
            tables[f"{database}.{table}"] = spark.table(f"{database}.{quote(table)}")
    return {qualified_name: tables[qualified_name] for qualified_name in sorted(tables)}


def find_tables_by_prefix(
    spark: SparkSession, database: str, prefix: str, exclude: str = ""
) -> dict[str, DataFrame]:
    """Return the tables and views in `database` whose names start with `prefix`."""
    return find_tables(spark, database, f"{prefix}%", exclude)
