"""Tests for the pivot, unpivot, union, series and lookup operators on small DataFrames."""

from datetime import date, datetime

import pytest
from pyspark.sql import Column
from pyspark.sql import functions as F

from macropanel import operators
from macropanel.operators import lookups, series
from macropanel.runtime import small_frame
from tests.support.tables import assert_same_rows, parse_utc_timestamp, to_sorted_rows


@pytest.fixture
def loans(spark):
    rows = [
        ("N", "Grant", 5),
        ("N", "Grant", 5),
        ("N", "State's", 1),
        ("S", "grant", 7),
        (None, None, 9),
    ]
    return small_frame(spark, rows, "region string, kind string, amount int")


def test_pivot_counts_missing_combinations_as_zero(loans):
    wide_df = operators.pivot(
        loans, ["region"], "kind", ["Grant", "State's", "a.b"], prefix="n_", suffix="!"
    )
    assert wide_df.columns == ["region", "n_Grant!", "n_State's!", "n_a.b!"]
    assert_same_rows(wide_df, [("N", 2, 1, 0), ("S", 0, 0, 0), (None, 0, 0, 0)])


def test_pivot_supports_custom_aggregate_comparison_and_values(loans):
    options = {
        "aggregate": F.count_distinct,
        "compare": Column.ilike,
        "then_value": F.col("amount"),
    }
    assert_same_rows(
        operators.pivot(loans, [], "kind", ["gr%"], else_value=None, **options), [(2,)]
    )
    assert_same_rows(
        operators.pivot(loans, [], "kind", ["gr%"], else_value=0, **options), [(3,)]
    )


def test_pivot_merges_values_with_same_slug_into_one_column(loans):
    wide_df = operators.pivot(
        loans, [], "kind", ["Grant", "grant", "State's"], slug_names=True
    )
    assert wide_df.first().asDict() == {"grant": 3, "states": 1}


def test_dynamic_pivot_counts_nulls_and_can_be_written(loans, warehouse):
    wide_df = warehouse.replace(
        "kinds",
        operators.pivot(loans, [], "kind", operators.column_values(loans, "kind")),
    )
    assert wide_df.first().asDict() == {
        "Grant": 2,
        "null": 1,
        "State's": 1,
        "grant_2": 1,
    }


def test_unpivot_casts_mixed_types_and_keeps_nulls(spark):
    schema = "Id int, Gone int, `is.open` boolean, since date"
    df = small_frame(
        spark, [(1, 0, True, None), (2, 0, None, date(2020, 1, 31))], schema
    )
    long_df = operators.unpivot(
        df, keep=["ID"], remove=["gone"], field_name="prop", value_name="val"
    )
    assert long_df.columns == ["Id", "prop", "val"]
    expected = [
        (1, "is.open", "true"),
        (1, "since", None),
        (2, "is.open", None),
        (2, "since", "2020-01-31"),
    ]
    assert_same_rows(long_df, expected)


def test_to_wide_reverses_unpivot(spark):
    wide_df = small_frame(
        spark,
        [(1, 1.5, None), (2, None, None), (None, 0.0, 2.0)],
        "id int, a double, b double",
    )
    long_df = operators.unpivot(wide_df, keep=["id"], cast_to="double")
    assert_same_rows(
        operators.to_wide(long_df, ["id"], "field_name", "value", {"a": "a", "b": "b"}),
        wide_df,
    )


@pytest.fixture
def unlike_tables(spark):
    return {
        "old": small_frame(spark, [(1, "seven"), (1, "seven")], "id int, Code string"),
        "new": small_frame(spark, [(8, True, 2)], "code int, flag boolean, id bigint"),
    }


def test_stack_takes_column_order_case_and_type_from_first_occurrence(unlike_tables):
    stacked_df = operators.stack(unlike_tables)
    assert stacked_df.dtypes == [
        ("source_relation", "string"),
        ("id", "int"),
        ("Code", "string"),
        ("flag", "boolean"),
    ]
    assert_same_rows(
        stacked_df, [("old", 1, "seven", None)] * 2 + [("new", 2, "8", True)]
    )


def test_stack_filters_original_values_and_overrides_types(unlike_tables):
    stacked_df = operators.stack(
        unlike_tables,
        label=None,
        include=["FLAG"],
        types={"Flag": "string"},
        where="id > 1",
    )
    assert_same_rows(stacked_df, [("true",)])


@pytest.mark.parametrize(
    "lists",
    [
        {"include": ["id"], "exclude": ["flag"]},
        {"exclude": ["ID", "code", "flag"]},
        {"include": ["other"]},
    ],
)
def test_stack_rejects_conflicting_or_empty_column_selection(unlike_tables, lists):
    with pytest.raises(ValueError):
        operators.stack(unlike_tables, **lists)


def test_deduplicate_keeps_one_whole_row_per_key_including_null_keys(spark):
    rows = [
        (0.0, 1, "old"),
        (-0.0, 2, None),
        (None, None, "undated"),
        (None, 1, "dated"),
        (1.0, None, "only"),
    ]
    df = small_frame(spark, rows + rows, "key double, version int, note string")
    latest_df = operators.deduplicate(df, ["key"], [F.desc_nulls_last("version")])
    assert_same_rows(
        latest_df, [(0.0, 2, None), (None, 1, "dated"), (1.0, None, "only")]
    )


def test_merge_actions_uses_null_safe_equality(spark):
    target_df = small_frame(
        spark, [(None, None), (1, 1.0), (2, None), (3, 3.0)], "key int, value double"
    )
    source_df = small_frame(
        spark, [(None, None), (1, None), (3, 3.0), (4, None)], "key int, value double"
    )
    expected = [
        (None, "unchanged", None),
        (1, "update", None),
        (2, "delete", None),
        (3, "unchanged", 3.0),
    ]
    assert_same_rows(
        operators.merge_actions(target_df, source_df, ["key"]),
        [*expected, (4, "insert", None)],
    )


def test_all_except_ignores_case_and_can_exclude_all_columns(loans):
    selected_columns = operators.all_except(
        loans, ["KIND", "unknown"], prefix="a_", suffix="_z"
    )
    assert loans.select(*selected_columns).columns == ["a_region_z", "a_amount_z"]
    assert operators.all_except(loans, loans.columns) == []


def test_empty_to_null_converts_only_empty_strings(spark):
    df = small_frame(
        spark, [("", "", 0), (" ", "\t", 1)], "`a.b` string, c string, n int"
    )
    assert_same_rows(operators.empty_to_null(df), [(None, None, 0), (" ", "\t", 1)])
    assert_same_rows(
        operators.empty_to_null(df, ["C", "n"]), [("", None, 0), (" ", "\t", 1)]
    )


def test_slugify_columns_renames_columns_and_rejects_collisions(loans):
    assert operators.slugify_columns(loans.toDF("A b", "2nd", "c.d")).columns == [
        "a_b",
        "_2nd",
        "cd",
    ]
    with pytest.raises(ValueError, match="distinct slugs"):
        operators.slugify_columns(loans.toDF("a b", "A-B", "c"))


def test_group_by_leading_columns(loans):
    assert_same_rows(
        operators.group_by_leading(loans, 1).sum("amount"),
        [("N", 11), ("S", 7), (None, 9)],
    )
    with pytest.raises(ValueError):
        operators.group_by_leading(loans, 4)


def test_generate_series_starts_at_one_and_rejects_zero_length(spark):
    assert to_sorted_rows(operators.generate_series(spark, 3)) == [(1,), (2,), (3,)]
    with pytest.raises(ValueError):
        operators.generate_series(spark, 0)


def test_date_spine_offsets_from_start_and_excludes_end_period(spark):
    months_df = operators.date_spine(
        spark, "Month", date(2024, 1, 31), date(2024, 4, 30)
    )
    assert months_df.columns == ["date_month"]
    assert to_sorted_rows(months_df) == [
        (date(2024, 1, 31),),
        (date(2024, 2, 29),),
        (date(2024, 3, 31),),
    ]
    with pytest.raises(ValueError):
        operators.date_spine(spark, "month", date(2024, 1, 1), date(2024, 1, 31))


def test_hourly_date_spine_between_dates_ignores_dst(spark):
    hours_df = operators.date_spine(spark, "hour", date(2026, 3, 8), date(2026, 3, 9))
    assert to_sorted_rows(hours_df) == [
        (datetime(2026, 3, 8, hour),) for hour in range(24)
    ]


def test_date_spine_between_timestamps_uses_utc(spark):
    hours_df = operators.date_spine(
        spark,
        "hour",
        parse_utc_timestamp("2026-03-08T00:10"),
        parse_utc_timestamp("2026-03-08T12:50"),
    )
    assert to_sorted_rows(hours_df) == [
        (datetime(2026, 3, 8, hour, 10),) for hour in range(12)
    ]


def test_repeat_rows_across_chunk_boundaries(spark, monkeypatch):
    monkeypatch.setattr(series, "ROWS_PER_CHUNK", 3)
    counts = [None, -1, 0, 1, 3, 7]
    repeated_df = operators.repeat_rows(
        small_frame(spark, [(n,) for n in counts], "n int"), "n", "copy"
    )
    assert_same_rows(
        repeated_df, [(n, copy_index) for n in counts for copy_index in range(n or 0)]
    )


def test_column_values_are_ordered_filtered_and_limited(loans):
    assert operators.column_values(loans, "region") == ["N", None, "S"]
    assert operators.column_values(
        loans, "region", order_by=[F.max("amount").desc()], limit=2
    ) == [None, "S"]
    assert operators.column_values(loans, "kind", where="amount < 5") == ["State's"]


def test_column_values_falls_back_to_default(loans):
    assert operators.column_values(loans, "kind", where="false", default=["none"]) == [
        "none"
    ]
    assert operators.column_values("no_such_table", "kind", default=["none"]) == [
        "none"
    ]


def test_column_values_requires_limit_for_high_cardinality(loans, monkeypatch):
    monkeypatch.setattr(lookups, "MAX_LISTED_VALUES", 2)
    with pytest.raises(ValueError, match="pass a limit"):
        operators.column_values(loans, "region")


def test_single_value_uses_default_for_empty_input_but_not_for_null(loans):
    min_amount_kind = operators.single_value(loans, "kind", ["amount"], default="none")
    max_amount_kind = operators.single_value(
        loans, "kind", [F.desc("amount")], default="none"
    )
    default_kind = operators.single_value(
        loans.filter("amount > 9"), "kind", default="none"
    )
    assert loans.select(min_amount_kind, max_amount_kind, default_kind).first() == (
        "State's",
        None,
        "none",
    )
