"""Tests for data quality rules, including nulls, empty tables and groups present in only one table."""

from datetime import date, timedelta

import pytest
from pyspark.sql import functions as F

from macropanel import quality
from macropanel.runtime import small_frame
from tests.support.tables import assert_same_rows, parse_utc_timestamp


@pytest.fixture(scope="module")
def readings(spark):
    rows = [
        ("a", 1, "x"),
        ("a", 1, ""),
        ("a", None, " "),
        ("b", None, "\t"),
        ("b", None, None),
        (None, 3, "x"),
    ]
    return small_frame(
        spark, [*rows, (None, 5, None)], "site string, level int, note string"
    )


EXPECTED_FAILURE_COUNTS = [
    (quality.NotNull("level"), 3),
    (quality.ExpressionIsTrue("level < 5"), 1),
    (quality.ExpressionIsTrue("> 1 AND level < 5", column="level"), 3),
    (quality.AcceptedRange("level", 1, 5), 0),
    (quality.AcceptedRange("level", 1, 5, inclusive=False), 3),
    (quality.AcceptedRange("level", max_value=0), 4),
    (quality.AcceptedRange("level"), 0),
    (quality.NotEmptyString("note"), 2),
    (quality.NotEmptyString("note", trim=False), 1),
    (quality.ColumnsAgree("site", "note"), 4),
    (quality.Unique("level"), 1),
    (quality.UniqueCombination(["level"]), 2),
    (quality.UniqueCombination(["site", "level", "note"]), 0),
    (quality.AcceptedValues("level", [3]), 2),
    (quality.AcceptedValues("level", []), 3),
    (quality.NotAcceptedValues("level", [1, 2]), 1),
    (quality.NotConstant("level"), 0),
    (quality.NotConstant("level", group_by=["site"]), 1),
    (quality.AtLeastOne("level", group_by=["site"]), 1),
    (quality.NotNullProportion("level", at_least=0.6), 1),
    (
        quality.NotNullProportion("note", at_least=0.5, at_most=0.5, group_by=["site"]),
        1,
    ),
    (quality.SequentialValues("level", interval=2), 1),
    (quality.SequentialValues("level", group_by=["site"]), 2),
    (quality.SequentialValues("level", interval=2, few_values=True), 1),
    (quality.SequentialValues("level", group_by=["site"], few_values=True), 2),
]


@pytest.mark.parametrize(("rule", "failures"), EXPECTED_FAILURE_COUNTS, ids=repr)
def test_rules_count_failures_and_pass_on_empty_table(readings, rule, failures):
    assert rule.failures(readings) == failures
    assert rule.failures(readings.limit(0)) == 0


def test_at_least_one_fails_on_all_null_column_or_empty_table(readings):
    rule = quality.AtLeastOne("level")
    assert_same_rows(rule.findings(readings), [])
    assert_same_rows(rule.findings(readings.filter("site = 'b'")), [(2,)])
    assert_same_rows(rule.findings(readings.limit(0)), [(0,)])


def test_accepted_range_supports_column_bounds(readings):
    assert (
        quality.AcceptedRange("level", max_value=F.length("note")).failures(readings)
        == 2
    )


def test_not_null_proportion_bounds_are_inclusive(spark):
    df = spark.range(100).selectExpr("if(id < 7, id, NULL) AS value")
    assert (
        quality.NotNullProportion("value", at_least=0.07, at_most=0.07).failures(df)
        == 0
    )


@pytest.mark.parametrize(
    ("date_only", "stale"), [(False, {"hours", "days"}), (True, {"days"})]
)
def test_recency_compares_timestamps_or_dates(spark, date_only, stale):
    last_seen = {
        "edge": "2026-07-06T12:00",
        "hours": "2026-07-06T00:00",
        "days": "2026-07-05T23:59",
    }
    rows = [
        ("never", None),
        *((name, parse_utc_timestamp(seen_at)) for name, seen_at in last_seen.items()),
    ]
    rule = quality.Recency(
        "seen",
        "day",
        1,
        parse_utc_timestamp("2026-07-07T12:00"),
        date_only,
        group_by=["name"],
    )
    findings_df = rule.findings(small_frame(spark, rows, "name string, seen timestamp"))
    assert {row.name for row in findings_df.collect()} == stale


def test_recency_defaults_to_current_time(spark):
    df = small_frame(spark, [(date.today() - timedelta(days=10),)], "seen date")
    assert [
        quality.Recency("seen", "week", weeks).failures(df) for weeks in (1, 2)
    ] == [1, 0]


def test_sequential_values_supports_calendar_units(spark):
    months_df = small_frame(
        spark, [(date(2024, month, 1),) for month in (1, 2, 3, 5)], "month date"
    )
    findings_df = quality.SequentialValues("month", unit="month").findings(months_df)
    assert_same_rows(findings_df, [(date(2024, 5, 1), date(2024, 3, 1))])


@pytest.mark.parametrize(
    ("options", "failing_starts"),
    [
        ({"gaps": "allowed"}, {None, 30, 50}),
        ({"gaps": "not_allowed"}, {None, 10, 30, 35, 50}),
        ({"gaps": "required"}, {None, 0, 30, 50}),
        ({"zero_length_allowed": True}, {None, 30}),
    ],
)
def test_exclusive_ranges_under_each_policy(spark, options, failing_starts):
    ranges_df = small_frame(
        spark,
        [(None, -1), (0, 10), (10, 20), (30, 40), (35, 45), (50, 50)],
        "low int, high int",
    )
    findings_df = quality.ExclusiveRanges("low", "high", **options).findings(ranges_df)
    assert {row.lower_bound for row in findings_df.collect()} == failing_starts


def test_exclusive_ranges_rejects_unknown_gaps_policy():
    with pytest.raises(ValueError, match="Unknown gaps policy"):
        quality.ExclusiveRanges("low", "high", gaps="sometimes")


@pytest.mark.usefixtures("either_size")
def test_relationships_returns_orphan_rows_and_filters_child_and_parent(
    spark, readings
):
    sites_df = small_frame(
        spark,
        [("a", False), ("b", True), ("b", True), (None, True)],
        "code string, is_open boolean",
    )
    assert quality.Relationships("site", sites_df, "code").failures(readings) == 0
    rule = quality.Relationships(
        "site", sites_df, "code", child_where="level > 0", parent_where="is_open"
    )
    assert_same_rows(rule.findings(readings), [("a", 1, "x"), ("a", 1, "")])


def test_cardinality_equality_is_null_safe(spark, readings):
    other_df = small_frame(
        spark, [(code,) for code in (None, None, "a", "c")], "code string"
    )
    findings_df = quality.CardinalityEquality("site", other_df, "code").findings(
        readings
    )
    assert_same_rows(
        findings_df, [("a", "a", 3), ("b", "a", 1), ("a", "b", 2), ("b", "c", 1)]
    )


def test_equality_ignores_duplicates_and_column_order(readings):
    assert (
        quality.Equality(
            readings.union(readings).select("note", "level", "site")
        ).failures(readings)
        == 0
    )


def test_equality_counts_one_sided_differences_twice(readings):
    rule = quality.Equality(readings.filter("NOT level <=> 5"))
    assert_same_rows(rule.findings(readings), [("a_minus_b", None, 5, None)])
    assert rule.failures(readings) == 2


def test_equality_compares_only_selected_columns(readings):
    other_df = readings.withColumn("note", F.lit("changed"))
    assert (
        quality.Equality(other_df, compare_columns=["site", "level"]).failures(readings)
        == 0
    )
    assert (
        quality.Equality(other_df.drop("note"), exclude_columns=["NOTE"]).failures(
            readings
        )
        == 0
    )
    with pytest.raises(ValueError, match="Only one of the tables"):
        quality.Equality(other_df.drop("note")).findings(readings)
    with pytest.raises(ValueError, match="not both"):
        quality.Equality(other_df, compare_columns=["site"], exclude_columns=["note"])


def test_equality_precision_uses_decimal_rounding_not_tolerance(spark):
    pairs = [
        (2.00005, 2.0001),
        (0.0000499999999, 0.0001),
        (-0.00001, 0.0),
        (1e300, 1e300),
        (1.000049, 1.000051),
    ]
    df_a, df_b = (
        small_frame(spark, [(value,) for value in values], "value double")
        for values in zip(*pairs)
    )
    assert_same_rows(
        quality.Equality(df_b, precision=4).findings(df_a),
        [("a_minus_b", 1.0), ("b_minus_a", 1.0001)],
    )


@pytest.mark.parametrize(
    ("rule", "group_by", "lenient", "strict"),
    [
        (quality.EqualRowCount, [], 3, 3),
        (quality.EqualRowCount, ["site"], 2, 5),
        (quality.FewerRowsThan, [], 3, 3),
        (quality.FewerRowsThan, ["site"], 3, 5),
    ],
)
def test_row_count_rules_ignore_unmatched_groups_unless_strict(
    spark, readings, rule, group_by, lenient, strict
):
    other_df = small_frame(spark, [("a",), ("b",), ("b",), (None,)], "site string")
    assert rule(other_df, group_by).failures(readings) == lenient
    assert rule(other_df, group_by, strict=True).failures(readings) == strict
    assert rule(other_df.limit(0), group_by).failures(readings) == 0


def test_column_set_ignores_case_and_order(readings):
    findings_df = quality.ColumnSet(["Level", "SITE", "unit"]).findings(readings)
    assert_same_rows(findings_df, [("NOTE", "unexpected"), ("UNIT", "missing")])
