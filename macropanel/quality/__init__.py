"""Data quality rules that return their findings as DataFrames, and a suite that runs them as checks."""

from macropanel.quality.declared import declared_suite
from macropanel.quality.groups import (
    AcceptedValues,
    AtLeastOne,
    NotAcceptedValues,
    NotConstant,
    NotNullProportion,
    Recency,
    Unique,
    UniqueCombination,
)
from macropanel.quality.rows import (
    AcceptedRange,
    ColumnsAgree,
    ExpressionIsTrue,
    NotEmptyString,
    NotNull,
)
from macropanel.quality.rule import RowRule, Rule
from macropanel.quality.sequences import GAP_POLICIES, ExclusiveRanges, SequentialValues
from macropanel.quality.suite import (
    Check,
    ChecksFailed,
    Outcome,
    Report,
    Suite,
    broken_rows,
)
from macropanel.quality.tables import (
    CardinalityEquality,
    ColumnSet,
    Equality,
    EqualRowCount,
    FewerRowsThan,
    Relationships,
)

__all__ = [
    "GAP_POLICIES",
    "AcceptedRange",
    "AcceptedValues",
    "AtLeastOne",
    "CardinalityEquality",
    "Check",
    "ChecksFailed",
    "ColumnSet",
    "ColumnsAgree",
    "EqualRowCount",
    "Equality",
    "ExclusiveRanges",
    "ExpressionIsTrue",
    "FewerRowsThan",
    "NotAcceptedValues",
    "NotConstant",
    "NotEmptyString",
    "NotNull",
    "NotNullProportion",
    "Outcome",
    "Recency",
    "Relationships",
    "Report",
    "RowRule",
    "Rule",
    "SequentialValues",
    "Suite",
    "Unique",
    "UniqueCombination",
    "broken_rows",
    "declared_suite",
]
