"""Union tables with different schemas."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField

from macropanel.functions.names import (
    as_column,
    as_expression,
    intersect_names,
    exclude_names,
)


def stack(
    tables: Mapping[str, DataFrame],
    *,
    label: str | None = "source_relation",
    include: Sequence[str] = (),
    exclude: Sequence[str] = (),
    types: Mapping[str, str] | None = None,
    where: Column | str | None = None,
) -> DataFrame:
    """Union all tables, matching column names case-insensitively.

    Each column takes its position, casing and type from its first occurrence, unless `types`
    overrides the type. Missing columns are filled with null. `where` filters each table before
    casting. If `label` is set, that column holds each row's source table name.
    """
    if include and exclude:
        raise ValueError(
            "Give either the columns to include or those to exclude, not both."
        )
    fields: dict[str, StructField] = {}
    for table in tables.values():
        for field in table.schema:
            fields.setdefault(field.name.lower(), field)
    selected_names = (
        intersect_names(fields, include) if include else exclude_names(fields, exclude)
    )
    if not selected_names:
        raise ValueError("No column is left to stack.")
    type_overrides = {
        name.lower(): data_type for name, data_type in (types or {}).items()
    }

    def align_schema(table_name: str, table: DataFrame) -> DataFrame:
        source_cols = {name.lower(): as_column(name) for name in table.columns}
        columns = [F.lit(table_name).alias(label)] if label else []
        for name in selected_names:
            value = source_cols[name] if name in source_cols else F.lit(None)
            columns.append(
                value.cast(type_overrides.get(name, fields[name].dataType)).alias(
                    fields[name].name
                )
            )
        return (table if where is None else table.filter(as_expression(where))).select(
            *columns
        )

    return union_all([align_schema(name, table) for name, table in tables.items()])


def union_all(tables: Sequence[DataFrame]) -> DataFrame:
    """Union tables with the same columns, using a balanced tree to keep planning fast for hundreds of inputs."""
    if len(tables) <= 1:
        return tables[0]
    mid = len(tables) // 2
    return union_all(tables[:mid]).unionByName(union_all(tables[mid:]))


def labelled(label: str, tables: Mapping[str, DataFrame]) -> DataFrame:
    """Union tables with the same columns, prepending a `label` column with the source table name."""
    return union_all(
        [table.select(F.lit(name).alias(label), "*") for name, table in tables.items()]
    )
