"""Run suites of data quality checks and report their outcomes."""

from __future__ import annotations

import logging
from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import astuple, dataclass
from functools import reduce
from operator import or_
from typing import Literal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from macropanel.functions.names import slugify
from macropanel.quality.rule import RowRule, Rule
from macropanel.runtime import concurrently, small_frame
from macropanel.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

_LOG_LEVELS = {"pass": logging.INFO, "warn": logging.WARNING, "error": logging.ERROR}


@dataclass(frozen=True, eq=False)
class Check:
    """A rule applied to a named table, filtered by the SQL predicate `where`.

    The failure count is the SQL aggregate `measure` over the findings, defaulting to the rule's measure.
    The status is 'error' if the count meets `error_if` and the severity is 'error', otherwise 'warn'
    if it meets `warn_if`, otherwise 'pass'.
    """

    table: str
    name: str
    rule: Rule
    where: str = "true"
    measure: str | None = None
    severity: Literal["error", "warn"] = "error"
    warn_if: str = "!= 0"
    error_if: str = "!= 0"

    def __post_init__(self) -> None:
        if self.severity not in ("error", "warn"):
            raise ValueError(
                f"Unknown severity {self.severity!r}; use 'error' or 'warn'."
            )


@dataclass(frozen=True)
class Outcome:
    """How a check ended. `failures` is rounded away from 0, and None if the check could not be evaluated."""

    table: str
    name: str
    failures: int | None
    status: Literal["pass", "warn", "error"]


class ChecksFailed(RuntimeError):
    """Raised when at least one check has status 'error'."""


@dataclass(frozen=True)
class Report:
    """The outcomes of a suite, in the order of its checks."""

    outcomes: Sequence[Outcome]

    @property
    def errors(self) -> list[Outcome]:
        """The outcomes with status 'error'; empty if the data passed validation."""
        return [outcome for outcome in self.outcomes if outcome.status == "error"]

    def raise_on_error(self) -> None:
        """Raise `ChecksFailed` if any check has status 'error'."""
        if self.errors:
            raise ChecksFailed(
                ", ".join(f"{outcome.table}.{outcome.name}" for outcome in self.errors)
            )

    def to_frame(self, spark: SparkSession) -> DataFrame:
        """Return the report as a DataFrame with one row per check."""
        rows = [
            (outcome.table, outcome.name, outcome.failures, outcome.status)
            for outcome in self.outcomes
        ]
        return small_frame(
            spark,
            rows,
            "table_name string, check_name string, failures bigint, status string",
        )


class Suite:
    """A set of checks on named tables. A failure, exception or missing table in one does not stop the others.

    All row rules on a table share one scan, checks with the same rule instance and filter share its
    findings, and the rest run concurrently. If a warehouse is given, each check's findings are
    written to it, overwriting those from the previous run.
    """

    def __init__(
        self,
        name: str,
        tables: Mapping[str, DataFrame],
        checks: Sequence[Check],
        store: Warehouse | None = None,
    ):
        self.name = name
        self._tables = tables
        self._checks = checks
        self._store = store
        if not checks or len(set(map(self.findings_view, checks))) < len(checks):
            raise ValueError(
                "A suite needs checks, and those on a table need distinct names."
            )

    def run(self) -> Report:
        """Evaluate every check and log its outcome."""
        batches = defaultdict(list)
        for check in self._checks:
            batches[
                (
                    check.table
                    if _counts_failing_rows(check)
                    else (check.table, check.rule, check.where)
                )
            ].append(check)
        spark = (
            next((df.sparkSession for df in self._tables.values()), None)
            or SparkSession.active()
        )
        outcomes = reduce(
            or_, concurrently(spark, self._evaluate, batches.values()), {}
        )
        report = Report([outcomes[check] for check in self._checks])
        for outcome in report.outcomes:
            log.log(
                _LOG_LEVELS[outcome.status],
                "%s: %s.%s has %s failures: %s",
                self.name,
                *astuple(outcome),
            )
        return report

    def findings_view(self, check: Check) -> str:
        """Return the name of the view that exposes a check's findings."""
        return slugify(f"{self.name}_{check.table}_{check.name}")

    def _evaluate(self, batch: Sequence[Check]) -> dict[Check, Outcome]:
        """Evaluate checks that share findings in one Spark action. If it raises, retry each check individually."""
        try:
            findings_df, measures = (
                self._flag_rows(batch)
                if _counts_failing_rows(batch[0])
                else self._apply_rule(batch)
            )
            results = findings_df.agg(
                *map(_build_check_result, batch, measures)
            ).first()
        except Exception:
            if len(batch) > 1:
                return reduce(or_, (self._evaluate([check]) for check in batch))
            log.exception(
                "%s: cannot evaluate the check %s on %s",
                self.name,
                batch[0].name,
                batch[0].table,
            )
            results = [(None, "error")]
        return {
            check: Outcome(check.table, check.name, *result)
            for check, result in zip(batch, results)
        }

    def _flag_rows(self, batch: Sequence[Check]) -> tuple[DataFrame, list[str]]:
        """Return the combined findings of a table's row rules and each check's measure expression."""
        failing_df, flag_cols = _flag_failing_rows(self._tables[batch[0].table], batch)
        stored_df = self._stored(
            batch, failing_df, f"* EXCEPT ({', '.join(flag_cols)})", flag_cols
        )
        return stored_df, [f"count_if({flag})" for flag in flag_cols]

    def _apply_rule(self, batch: Sequence[Check]) -> tuple[DataFrame, list[str]]:
        """Return the findings of the batch's shared rule and each check's measure expression."""
        first_check = batch[0]
        findings_df = first_check.rule.findings(
            self._tables[first_check.table].filter(first_check.where)
        )
        findings_df = self._stored(batch, findings_df, "*", ["true"] * len(batch))
        return findings_df, [check.measure or check.rule.measure for check in batch]

    def _stored(
        self,
        batch: Sequence[Check],
        findings_df: DataFrame,
        columns: str,
        filters: Sequence[str],
    ) -> DataFrame:
        """Write a batch's findings once and publish a filtered view per check, if a warehouse is configured."""
        if self._store is None:
            return findings_df
        table_name = f"{self.findings_view(batch[0])}_stored"
        stored_df = self._store.replace(table_name, findings_df)
        for check, condition in zip(batch, filters, strict=True):
            query = f"SELECT {columns} FROM {self._store.sql_name(table_name)} WHERE {condition}"
            self._store.publish_view(self.findings_view(check), query)
        return stored_df


def broken_rows(
    df: DataFrame, checks: Sequence[Check], label_col: str = "check_name"
) -> DataFrame:
    """Return the failing rows for several row rules in one scan, with the check name in `label_col`."""
    failing_df, flag_cols = _flag_failing_rows(df, checks)
    check_names = F.array(
        *(
            F.when(F.col(flag), check.name)
            for check, flag in zip(checks, flag_cols, strict=True)
        )
    )
    return (
        failing_df.withColumn(label_col, F.explode(check_names))
        .filter(F.col(label_col).isNotNull())
        .drop(*flag_cols)
    )


def _flag_failing_rows(
    df: DataFrame, checks: Sequence[Check]
) -> tuple[DataFrame, list[str]]:
    """Return the rows that fail any row rule, with one flag column per check, and the flag column names."""
    flags = {
        f"_breaks_{i}": F.expr(check.where) & check.rule.is_broken()
        for i, check in enumerate(checks)
    }
    return df.filter(reduce(or_, flags.values())).withColumns(flags), list(flags)


def _counts_failing_rows(check: Check) -> bool:
    return isinstance(check.rule, RowRule) and check.measure is None


def _build_check_result(check: Check, measure: str) -> Column:
    failures = f"coalesce({measure}, 0)"
    is_error = f"{failures} {check.error_if}" if check.severity == "error" else "false"
    status = f"CASE WHEN {is_error} THEN 'error' WHEN {failures} {check.warn_if} THEN 'warn' ELSE 'pass' END"
    rounded_failures = (
        f"bigint(if({failures} < 0, floor({failures}), ceil({failures})))"
    )
    return F.expr(f"struct({rounded_failures} AS failures, {status} AS status)")
