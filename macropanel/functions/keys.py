"""Surrogate keys, grouping keys and salts."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BinaryType,
    DateType,
    IntegralType,
    StringType,
    TimestampType,
)

from macropanel.functions.names import ColumnOrName, as_columns

NULL_MARKER = "_surrogate_key_null_"


def surrogate_key(
    fields: Iterable[ColumnOrName], null_marker: str = NULL_MARKER
) -> Column:
    """Return the MD5 of the fields cast to strings and joined by '-', with nulls replaced by `null_marker`.

    To reproduce existing keys, pass the marker they were generated with. An empty marker is the
    legacy convention, under which null and the empty string produce the same key.
    """
    string_fields = [
        F.coalesce(field.cast("string"), F.lit(null_marker))
        for field in as_columns(fields)
    ]
    if not string_fields:
        raise ValueError("A key needs at least one field.")
    return F.md5(F.concat_ws("-", *string_fields))


def with_hash_prefix(keys: Sequence[ColumnOrName]) -> list[Column]:
    """Prefix window or grouping keys with their hash to speed up sorting without changing the groups.

    Spark's sort compares an eight-byte prefix of the first key and only falls back to comparing
    rows when the prefixes tie.
    """
    columns = as_columns(keys)
    return [F.xxhash64(*columns), *columns] if columns else []


def group_key(group_by: Sequence[ColumnOrName]) -> Column:
    """Return a single null-safe join key for each group, even if there are no grouping columns."""
    # Without grouping columns, use a key that Spark cannot constant-fold, so the join stays a hash join.
    return F.struct(*as_columns(group_by)) if group_by else F.spark_partition_id() >= 0


def row_salt(df: DataFrame) -> Column:
    """Return a salt that distributes the rows of a hot key by hashing their values and partition id.

    Unlike a random salt, it is stable across task retries. Floating-point columns are excluded
    because their last digits may depend on summation order.
    """
    exact_types = (BinaryType, DateType, IntegralType, StringType, TimestampType)
    return F.xxhash64(
        F.spark_partition_id(),
        *as_columns(f.name for f in df.schema if isinstance(f.dataType, exact_types)),
    )
