"""Row-level rules. Nulls pass every rule except `NotNull`."""

from __future__ import annotations

from dataclasses import dataclass
from typing import Any

from pyspark.sql import Column
from pyspark.sql import functions as F

from macropanel.functions.names import ColumnOrName, as_column, quote
from macropanel.quality.rule import RowRule


@dataclass(frozen=True, eq=False)
class NotNull(RowRule):
    """Check that the column is not null."""

    column: ColumnOrName

    def is_broken(self) -> Column:
        return as_column(self.column).isNull()


@dataclass(frozen=True, eq=False)
class ExpressionIsTrue(RowRule):
    """Check that a SQL predicate is not false. If set, `column` is prepended to an expression like `">= 2020"`."""

    expression: str
    column: str | None = None

    def is_broken(self) -> Column:
        return ~F.expr(
            f"{quote(self.column)} {self.expression}"
            if self.column
            else self.expression
        )


@dataclass(frozen=True, eq=False)
class AcceptedRange(RowRule):
    """Check that the value is within the optional bounds, which may be literals or columns."""

    column: ColumnOrName
    min_value: Any = None
    max_value: Any = None
    inclusive: bool = True

    def is_broken(self) -> Column:
        value = as_column(self.column)
        out_of_range = F.lit(False)
        if self.min_value is not None:
            out_of_range |= (
                value < self.min_value if self.inclusive else value <= self.min_value
            )
        if self.max_value is not None:
            out_of_range |= (
                value > self.max_value if self.inclusive else value >= self.max_value
            )
        return out_of_range


@dataclass(frozen=True, eq=False)
class NotEmptyString(RowRule):
    """Check that the string is not empty. With `trim`, spaces (but not tabs) are trimmed first."""

    column: ColumnOrName
    trim: bool = True

    def is_broken(self) -> Column:
        text = as_column(self.column)
        return (F.trim(text) if self.trim else text) == ""


@dataclass(frozen=True, eq=False)
class ColumnsAgree(RowRule):
    """Check that two columns are equal wherever both are non-null."""

    actual: ColumnOrName
    expected: ColumnOrName

    def is_broken(self) -> Column:
        return as_column(self.actual) != as_column(self.expected)
