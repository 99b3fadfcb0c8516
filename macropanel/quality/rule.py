"""Base classes for data quality rules."""

from __future__ import annotations

from abc import ABC, abstractmethod

from pyspark.sql import Column, DataFrame


class Rule(ABC):
    """An expectation about a table. It passes when `measure` evaluates to 0 over its `findings`."""

    @abstractmethod
    def findings(self, df: DataFrame) -> DataFrame:
        """Return the detailed results: for most rules, the failing rows or groups."""

    @property
    def measure(self) -> str:
        """The SQL aggregate expression that computes the failure count from the findings."""
        return "count(*)"

    def failures(self, df: DataFrame) -> int:
        """Evaluate the rule and return its failure count."""
        return self.findings(df).selectExpr(self.measure).first()[0] or 0


class RowRule(Rule):
    """A rule that validates each row independently, so multiple rules can share one scan."""

    @abstractmethod
    def is_broken(self) -> Column:
        """Return a predicate that is true for failing rows. Rows pass when it is false or null."""

    def findings(self, df: DataFrame) -> DataFrame:
        return df.filter(self.is_broken())
