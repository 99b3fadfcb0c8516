"""Data quality checks configured in TOML, so they can be added without writing Python.

Each `[<table>.<check>]` section specifies a `rule`, its arguments and any `Check` settings.
Rules that take another table reference it by name:

    [risk_scores.known_country]
    rule = "relationships"
    column = "country_code"
    parent = "staged_countries"
    field = "country_code"
    severity = "warn"
"""

from __future__ import annotations

import tomllib
from collections.abc import Callable
from functools import cache
from typing import Any

from pyspark.sql import DataFrame

from macropanel.quality import groups, rows, sequences, tables
from macropanel.quality.suite import Check, Suite
from macropanel.sources.warehouse import Warehouse

RULES = {
    "accepted_range": rows.AcceptedRange,
    "accepted_values": groups.AcceptedValues,
    "at_least_one": groups.AtLeastOne,
    "cardinality_equality": tables.CardinalityEquality,
    "column_set": tables.ColumnSet,
    "columns_agree": rows.ColumnsAgree,
    "equal_row_count": tables.EqualRowCount,
    "equality": tables.Equality,
    "exclusive_ranges": sequences.ExclusiveRanges,
    "expression_is_true": rows.ExpressionIsTrue,
    "fewer_rows_than": tables.FewerRowsThan,
    "not_accepted_values": groups.NotAcceptedValues,
    "not_constant": groups.NotConstant,
    "not_empty_string": rows.NotEmptyString,
    "not_null": rows.NotNull,
    "not_null_proportion": groups.NotNullProportion,
    "recency": groups.Recency,
    "relationships": tables.Relationships,
    "sequential_values": sequences.SequentialValues,
    "unique": groups.Unique,
    "unique_combination": groups.UniqueCombination,
}

_CHECK_SETTINGS = ("where", "measure", "severity", "warn_if", "error_if")
_TABLE_ARGUMENTS = ("parent", "other")


def declared_suite(
    name: str,
    toml: str,
    load_table: Callable[[str], DataFrame],
    store: Warehouse | None = None,
) -> Suite:
    """Build a suite from a TOML string, using `load_table` to resolve table names."""
    load_table = cache(load_table)
    sections = tomllib.loads(toml)
    checks = [
        _build_check(table_name, check_name, arguments, load_table)
        for table_name, check_configs in sections.items()
        for check_name, arguments in check_configs.items()
    ]
    return Suite(
        name,
        {table_name: load_table(table_name) for table_name in sections},
        checks,
        store,
    )


def _build_check(
    table_name: str,
    name: str,
    arguments: dict[str, Any],
    load_table: Callable[[str], DataFrame],
) -> Check:
    rule_cls = RULES.get(arguments.pop("rule", None))
    if rule_cls is None:
        raise ValueError(
            f"The check {table_name}.{name} needs one of these rules: {', '.join(RULES)}."
        )
    settings = {key: arguments.pop(key) for key in _CHECK_SETTINGS if key in arguments}
    arguments |= {
        key: load_table(arguments[key]) for key in _TABLE_ARGUMENTS if key in arguments
    }
    try:
        return Check(table_name, name, rule_cls(**arguments), **settings)
    except (TypeError, ValueError) as error:
        raise ValueError(
            f"The check {table_name}.{name} is declared wrongly: {error}"
        ) from error
