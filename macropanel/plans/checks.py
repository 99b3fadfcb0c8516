"""Jobs that run data quality checks on the input tables and return the findings."""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from macropanel import quality
from macropanel.functions import utc_hour
from macropanel.indicators import (
    FIRST_YEAR,
    LAST_YEAR,
    MEASURE_CODES,
    OBSERVATION_KEY,
    TRACKED_CODES,
)
from macropanel.operators import (
    first_snapshot,
    join_skewed,
    labelled,
    last_two_snapshots,
    latest_snapshot,
    stack,
)
from macropanel.project import Project, Source, read_table
from macropanel.quality import Check, ChecksFailed, Rule, Suite, broken_rows
from macropanel.runtime import materialize
from macropanel.sources.schemas import SCHEMAS

SERIES_KEY = ("run_id", "country_iso3", "indicator_code")

INCOME_LEVELS = ("Low", "Lower-middle", "Upper-middle", "High")
BORROWER_TYPES = ("Grant", "Mixed", "Market")
NON_COUNTRY_CODES = ("ALL", "NA", "")
COUNTRY_TEXTS = (
    "country_iso2",
    "country_name",
    "region",
    "lending_type",
    "capital_city",
)

TOLERATED_FAILURES = 100
RECENCY_AS_OF = datetime(2026, 7, 7, 12, tzinfo=UTC)


def check_suite(spark: SparkSession, source: Source) -> DataFrame:
    """Run the routine checks on the raw history, store their failing rows, and report each outcome.

    A check warns on up to `TOLERATED_FAILURES` failures and errors above that; null values only ever warn.
    Errors are reported in the result's `status` column and in the project report.
    """
    project = Project.of(spark, source)
    table = "raw_indicators"
    tolerance = {"error_if": f"> {TOLERATED_FAILURES}"}
    unique_per_run = quality.UniqueCombination(["run_id", *OBSERVATION_KEY])
    known_country = quality.Relationships(
        "country_iso3", project.table("raw_countries"), "country_iso3"
    )
    checks = [
        Check(
            table,
            "value_not_null",
            quality.NotNull("value"),
            where=f"year < {LAST_YEAR}",
            severity="warn",
        ),
        Check(
            table,
            f"year_from_{FIRST_YEAR}",
            quality.AcceptedRange("year", FIRST_YEAR),
            **tolerance,
        ),
        Check(
            table,
            "online_share_range",
            quality.AcceptedRange("value", 0, 100),
            _measure_predicate("internet_users"),
            **tolerance,
        ),
        Check(
            table, "code_not_empty", quality.NotEmptyString("country_iso3"), **tolerance
        ),
        Check(table, "unique_observation", unique_per_run, **tolerance),
        Check(table, "known_country", known_country, **tolerance),
        Check(
            table,
            "surplus_rows",
            unique_per_run,
            measure="sum(row_count - 1)",
            **tolerance,
        ),
    ]
    report = Suite(
        "routine", {table: project.table(table)}, checks, store=project.warehouse
    ).run()
    return project.record(report).to_frame(spark).drop("table_name")


def check_not_null(spark: SparkSession, source: Source) -> DataFrame:
    """Find archived observations with null key columns, returning one row per null column."""
    checks = [
        Check("archived_indicators", name, quality.NotNull(name))
        for name in OBSERVATION_KEY
    ]
    violations = broken_rows(
        read_table(spark, source, "archived_indicators"), checks, "column_name"
    )
    return violations.select("column_name", *OBSERVATION_KEY, "value")


def check_unique(spark: SparkSession, source: Source) -> DataFrame:
    """Find duplicate two-letter ISO codes in the latest country snapshot."""
    return quality.Unique("country_iso2").findings(
        latest_snapshot(read_table(spark, source, "raw_countries"))
    )


def check_unique_combination(spark: SparkSession, source: Source) -> DataFrame:
    """Find duplicate observation keys in the archive."""
    return quality.UniqueCombination(OBSERVATION_KEY).findings(
        read_table(spark, source, "archived_indicators")
    )


def check_expression_is_true(spark: SparkSession, source: Source) -> DataFrame:
    """Find income periods that do not end after they start, or that are closed, old and still provisional."""
    is_recent = quality.ExpressionIsTrue(
        f"valid_from >= DATE '{FIRST_YEAR}-01-01' OR valid_to IS NULL"
    )
    checks = [
        Check(
            "income_periods",
            "ends_after_start",
            quality.ExpressionIsTrue("> valid_from", column="valid_to"),
        ),
        Check(
            "income_periods", "provisional_is_recent", is_recent, where="is_provisional"
        ),
    ]
    violations = broken_rows(
        read_table(spark, source, "income_periods"), checks, "rule_name"
    )
    return violations.select("rule_name", "period_id", "valid_from", "valid_to")


def check_accepted_range(spark: SparkSession, source: Source) -> DataFrame:
    """Find out-of-range internet user shares, months of reserves and inflation rates.

    Shares must be from 0 to 100, reserves strictly between 0 and 24 months, and inflation at most 100%.
    """
    table = "raw_indicators"
    in_range = quality.AcceptedRange
    checks = [
        Check(
            table,
            "online_share",
            in_range("value", 0, 100),
            _measure_predicate("internet_users"),
        ),
        Check(
            table,
            "reserves",
            in_range("value", 0, 24, inclusive=False),
            _measure_predicate("reserves_months_imports"),
        ),
        Check(
            table,
            "inflation",
            in_range("value", max_value=100),
            _measure_predicate("inflation"),
        ),
    ]
    violations = broken_rows(read_table(spark, source, table), checks, "rule_name")
    return violations.select("rule_name", "run_id", "country_iso3", "year", "value")


def check_value_lists(spark: SparkSession, source: Source) -> DataFrame:
    """Find untracked indicator codes, unknown income levels and non-country codes."""
    raw, countries = (
        read_table(spark, source, name) for name in ("raw_indicators", "raw_countries")
    )
    findings = {
        "accepted_codes": quality.AcceptedValues(
            "indicator_code", TRACKED_CODES
        ).findings(raw),
        "accepted_income": quality.AcceptedValues(
            "income_level", INCOME_LEVELS
        ).findings(countries),
        "forbidden_countries": quality.NotAcceptedValues(
            "country_iso3", NON_COUNTRY_CODES
        ).findings(raw),
    }
    return labelled("rule_name", findings)


def check_not_empty_string(spark: SparkSession, source: Source) -> DataFrame:
    """Find blank strings in the country history, flagging those that are empty even before trimming."""
    checks = [
        Check("raw_countries", name, quality.NotEmptyString(name))
        for name in COUNTRY_TEXTS
    ]
    violations = broken_rows(
        read_table(spark, source, "raw_countries"), checks, "column_name"
    )
    failing_value = F.coalesce(
        *(F.when(F.col("column_name") == name, F.col(name)) for name in COUNTRY_TEXTS)
    )
    is_empty = quality.NotEmptyString(failing_value, trim=False).is_broken()
    return violations.select(
        "run_id", "country_iso3", "column_name", is_empty.alias("fails_untrimmed")
    )


def check_not_constant(spark: SparkSession, source: Source) -> DataFrame:
    """Find series that are constant within a load, which can indicate forward-filled values."""
    return quality.NotConstant("value", SERIES_KEY).findings(
        read_table(spark, source, "raw_indicators")
    )


def check_at_least_one(spark: SparkSession, source: Source) -> DataFrame:
    """Find series with no non-null values, and apply the same check to the raw history as a whole."""
    raw = read_table(spark, source, "raw_indicators")
    rules = {
        "series": quality.AtLeastOne("value", SERIES_KEY),
        "table": quality.AtLeastOne("value"),
    }
    return stack(
        {scope: rule.findings(raw) for scope, rule in rules.items()}, label="scope"
    )


def check_not_null_proportion(spark: SparkSession, source: Source) -> DataFrame:
    """Find countries whose non-null rate in a load is below 50% or suspiciously high (above 95%)."""
    rule = quality.NotNullProportion(
        "value", at_least=0.5, at_most=0.95, group_by=["run_id", "country_iso3"]
    )
    return rule.findings(read_table(spark, source, "raw_indicators"))


def check_recency(
    spark: SparkSession, source: Source, *, as_of: datetime | None = RECENCY_AS_OF
) -> DataFrame:
    """Find countries not loaded within a day before `as_of`, comparing both by timestamp and by date.

    Pass `as_of=None` to check against the current time.
    """
    raw = read_table(spark, source, "raw_indicators")
    findings = {
        mode: quality.Recency(
            "load_ts", "day", 1, as_of, date_only, group_by=["country_iso3"]
        ).findings(raw)
        for mode, date_only in (("with_time", False), ("date_only", True))
    }
    return stack(findings, label="check_mode", exclude=["threshold"])


def check_sequential_years(spark: SparkSession, source: Source) -> DataFrame:
    """Find gaps and duplicates in the years of each series.

    The result has one row per gap, regardless of its length, and one per extra occurrence of a year.
    """
    rule = quality.SequentialValues("year", group_by=SERIES_KEY, few_values=True)
    return rule.findings(read_table(spark, source, "raw_indicators"))


def check_sequential_ids(spark: SparkSession, source: Source) -> DataFrame:
    """Find lost and redelivered visits from gaps and duplicates in `visit_id`."""
    return quality.SequentialValues("visit_id").findings(
        read_table(spark, source, "dashboard_visits")
    )


def check_sequential_hours(spark: SparkSession, source: Source) -> DataFrame:
    """Find the hours at which each event type resumes after a gap."""
    visits = read_table(spark, source, "dashboard_visits")
    event_hours = materialize(
        visits.select("event", utc_hour("visited_at").alias("visit_hour")).distinct()
    )
    gaps = quality.SequentialValues(
        "visit_hour", unit="hour", group_by=["event"]
    ).findings(event_hours)
    return gaps.withColumnRenamed("previous_visit_hour", "previous_hour")


def check_exclusive_periods(spark: SparkSession, source: Source) -> DataFrame:
    """Find invalid bounds, overlaps and gaps in each country's income periods, under all three gap policies.

    `valid_to` is exclusive, and open-ended periods are treated as running until 2099.
    """
    rule = quality.ExclusiveRanges(
        "valid_from", "coalesce(valid_to, DATE '2099-01-01')", group_by=["country_iso3"]
    )
    return rule.findings_by_policy(
        read_table(spark, source, "income_periods"), quality.GAP_POLICIES
    )


def check_exclusive_id_ranges(spark: SparkSession, source: Source) -> DataFrame:
    """Find requests whose `fetch_id` range overlaps that of the next request."""
    fetches = read_table(spark, source, "indicator_pages")
    id_ranges = fetches.groupBy("request_id").agg(
        F.min("fetch_id").alias("first"), F.max("fetch_id").alias("last")
    )
    rule = quality.ExclusiveRanges(
        "first", "last", gaps="required", zero_length_allowed=True, keep=["request_id"]
    )
    return rule.findings(materialize(id_ranges)).drop("bounds_ok", "next_ok")


def check_relationships_where(spark: SparkSession, source: Source) -> DataFrame:
    """Find external debt observations for countries that were never listed as borrowers."""
    rule = quality.Relationships(
        "country_iso3",
        read_table(spark, source, "raw_countries"),
        "country_iso3",
        child_where=f"{_measure_predicate('ext_debt_gni')} AND value IS NOT NULL",
        parent_where=F.col("lending_type").isin(*BORROWER_TYPES),
    )
    return rule.findings(read_table(spark, source, "raw_indicators")).select(
        "country_iso3", "year", "run_id"
    )


def check_names_agree(spark: SparkSession, source: Source) -> DataFrame:
    """Find observations whose country name does not match the country list from the same run.

    If a run lists several names for a country, the maximum is expected. Null names pass.
    """
    raw, countries = (
        read_table(spark, source, name) for name in ("raw_indicators", "raw_countries")
    )
    join_keys = ["run_id", "country_iso3"]
    expected = countries.groupBy(*join_keys).agg(
        F.max("country_name").alias("expected")
    )
    actual = raw.select(
        *join_keys, "year", "indicator_code", F.col("country_name").alias("actual")
    )
    return quality.ColumnsAgree("actual", "expected").findings(
        join_skewed(actual, expected, join_keys)
    )


def check_cardinality_equality(spark: SparkSession, source: Source) -> DataFrame:
    """Find countries whose row counts differ between the archive and the first load."""
    project = Project.of(spark, source)
    rule = quality.CardinalityEquality(
        "country_iso3", _read_first_load(project), "country_iso3"
    )
    return rule.findings(project.table("archived_indicators"))


def check_equality_with_precision(spark: SparkSession, source: Source) -> DataFrame:
    """Find observations that differ between the archive and the first load at four decimal places."""
    project = Project.of(spark, source)
    rule = quality.Equality(
        _read_first_load(project),
        compare_columns=[*OBSERVATION_KEY, "value"],
        precision=4,
    )
    return rule.findings(project.table("archived_indicators"))


def check_table_equality(spark: SparkSession, source: Source) -> DataFrame:
    """Find rows that differ between the last two country snapshots, and record the failure metric."""
    project = Project.of(spark, source)
    previous, latest = last_two_snapshots(project.table("raw_countries"))
    rule = quality.Equality(previous, exclude_columns=["load_ts", "run_id"])
    return _record_check_result(
        project, "raw_countries", latest, "equals_previous_load", rule
    )


def check_equal_rowcount(spark: SparkSession, source: Source) -> DataFrame:
    """Compare archive and first-load row counts per country and year, and record the failure metric.

    All groups are returned. A group missing from either side counts towards `fails_strict` but not `fails`.
    """
    project = Project.of(spark, source)
    rule = quality.EqualRowCount(
        _read_first_load(project), group_by=["country_iso3", "year"]
    )
    return _record_check_result(
        project,
        "archived_indicators",
        project.table("archived_indicators"),
        "matches_first_load",
        rule,
    )


def check_fewer_rows_than(spark: SparkSession, source: Source) -> DataFrame:
    """Check that each country's non-null count has grown since the previous load, and record the failure metric.

    All countries are returned; those with a `row_count_delta` above 0 fail.
    """
    project = Project.of(spark, source)
    previous, latest = (
        load.filter("value IS NOT NULL")
        for load in last_two_snapshots(project.table("raw_indicators"))
    )
    rule = quality.FewerRowsThan(latest, group_by=["country_iso3"])
    return _record_check_result(
        project, "raw_indicators", previous, "coverage_grows", rule
    )


def check_column_set(spark: SparkSession, source: Source) -> DataFrame:
    """Compare the columns in the archive's merged Parquet schema with those of the raw table."""
    archive = spark.read.parquet(
        Project.of(spark, source).path("archived_indicators"), mergeSchema=True
    )
    return quality.ColumnSet(
        StructType.fromDDL(SCHEMAS["raw_indicators"]).names
    ).findings(archive)


def _measure_predicate(measure: str) -> str:
    return f"indicator_code = '{MEASURE_CODES[measure]}'"


def _read_first_load(project: Project) -> DataFrame:
    return first_snapshot(project.table("raw_indicators"))


def _record_check_result(
    project: Project, table: str, df: DataFrame, name: str, rule: Rule
) -> DataFrame:
    """Store and return a rule's findings, logging the failure metric and adding it to the project report."""
    check = Check(table, name, rule)
    suite = Suite("comparison", {table: df}, [check], store=project.warehouse)
    report = project.record(suite.run())
    if report.outcomes[0].failures is None:
        raise ChecksFailed(f"{table}.{name} could not be evaluated; the log tells why.")
    return project.warehouse.read(suite.findings_view(check))
