"""Helpers for quoting, matching and slugifying column names."""

from __future__ import annotations

import re
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str

# Applied in order to lowercased text. These patterns behave the same in Python and Spark.
_SLUG_REWRITES = (("[ -]+", "_"), ("[^a-z0-9_]+", ""), ("^(?=[0-9])", "_"))


def quote(name: str) -> str:
    """Quote `name` as a SQL identifier, handling dots, spaces and backticks."""
    return "`" + name.replace("`", "``") + "`"


def sql_string(text: str) -> str:
    """Escape and quote `text` as a SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def as_column(value: ColumnOrName) -> Column:
    """Resolve a string as a literal top-level column name, or return a Column unchanged."""
    return F.col(quote(value)) if isinstance(value, str) else value


def as_columns(values: Iterable[ColumnOrName]) -> list[Column]:
    """Convert each value to a Column. Reject a bare string, which would be iterated character by character."""
    if isinstance(values, (str, Column)):
        raise TypeError(f"Expected a list of columns, got {values!r}.")
    return [as_column(value) for value in values]


def as_expression(value: Column | str) -> Column:
    """Parse a SQL expression such as `"year >= 2020"`, or return a Column unchanged."""
    return F.expr(value) if isinstance(value, str) else value


def intersect_names(names: Iterable[str], include: Iterable[str]) -> list[str]:
    """Return the `names` in `include` (case-insensitive), preserving their order and case."""
    include_lower = {name.lower() for name in include}
    return [name for name in names if name.lower() in include_lower]


def exclude_names(names: Iterable[str], exclude: Iterable[str]) -> list[str]:
    """Return the `names` not in `exclude` (case-insensitive), preserving their order and case."""
    exclude_lower = {name.lower() for name in exclude}
    return [name for name in names if name.lower() not in exclude_lower]


def slugify(text: str | None) -> str:
    """Convert text to an identifier of a-z, 0-9 and underscores that does not start with a digit."""
    text = (text or "").lower()
    for pattern, replacement in _SLUG_REWRITES:
        text = re.sub(pattern, replacement, text)
    return text


def slug(text: ColumnOrName) -> Column:
    """Apply the `slugify` rules to a column. Null becomes the empty string."""
    result = F.lower(F.coalesce(as_column(text), F.lit("")))
    for pattern, replacement in _SLUG_REWRITES:
        result = F.regexp_replace(result, pattern, replacement)
    return result
