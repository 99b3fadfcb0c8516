"""Bulk operations on DataFrame columns."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from macropanel.functions.names import (
    as_column,
    intersect_names,
    exclude_names,
    quote,
    slugify,
)


def all_except(
    df: DataFrame, exclude: Sequence[str] = (), *, prefix: str = "", suffix: str = ""
) -> list[Column]:
    """Return the columns of `df` not in `exclude` (case-insensitive), aliased with a prefix and suffix.

    They stay bound to `df`, so they can be selected from a join without ambiguity.
    """
    return [
        df[quote(name)].alias(f"{prefix}{name}{suffix}")
        for name in exclude_names(df.columns, exclude)
    ]


def empty_to_null(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Replace empty strings with null in all string columns, or only those listed. Values are not trimmed."""
    string_cols = [
        field.name for field in df.schema if isinstance(field.dataType, StringType)
    ]
    target_cols = (
        string_cols if columns is None else intersect_names(string_cols, columns)
    )
    return df.withColumns(
        {name: F.nullif(as_column(name), F.lit("")) for name in target_cols}
    )


def slugify_columns(df: DataFrame) -> DataFrame:
    """Rename every column to its slug, raising `ValueError` if any slugs collide."""
    slugs = [slugify(name) for name in df.columns]
    if len(set(slugs)) < len(slugs):
        raise ValueError(f"The columns {df.columns} do not have distinct slugs.")
    return df.toDF(*slugs)
