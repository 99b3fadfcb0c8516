"""Tests for ranks, medians and lag/lead neighbours against brute force, on groups split into many slices."""

from bisect import bisect_left
from collections import Counter, defaultdict
from datetime import timedelta
from random import Random
from statistics import median

import pytest

from macropanel import operators
from macropanel.operators.search import with_insertion_points
from macropanel.operators.slices import assign_slices
from macropanel.runtime import materialize, small_frame
from tests.support.tables import assert_same_rows, parse_utc_timestamp, to_sorted_rows


@pytest.fixture(scope="module")
def rows():
    """Generate skewed rows: one large group with a hot value and many nulls, two medium groups and a long tail."""
    rng = Random(5)

    def make_row(row_id):
        group = rng.choice(
            ["huge", "huge", "huge", None, 'a"\\b', f"tail {rng.randrange(200)}"]
        )
        return (
            row_id,
            group,
            rng.choice(
                [2.5, 2.5, None, 0.0, -0.0, rng.randrange(9) / 2, rng.gauss(0, 1e9)]
            ),
        )

    return [*map(make_row, range(3000)), (3000, "lone", 1.0), (3001, "unfilled", None)]


@pytest.fixture(scope="module")
def table(spark, rows):
    return materialize(
        small_frame(spark, rows, "id int, `the group` string, `a.value` double")
    )


def _nulls_first_key(value):
    return (value is not None, value)


def _sorted_groups(rows):
    groups = defaultdict(list)
    for _, group, value in rows:
        groups[group].append(value)
    return {
        group: sorted(values, key=_nulls_first_key) for group, values in groups.items()
    }


def _reference_percent_ranks(rows):
    groups = _sorted_groups(rows)
    return [
        (
            (
                row_id,
                group,
                bisect_left(
                    groups[group], _nulls_first_key(value), key=_nulls_first_key
                )
                / max(len(groups[group]) - 1, 1),
            )
            if value is not None
            else (row_id, group, None)
        )
        for row_id, group, value in rows
    ]


@pytest.mark.usefixtures("either_size")
def test_rows_before_counts_strictly_smaller_rows(table, rows):
    groups = _sorted_groups(rows)
    expected = [
        (
            *row,
            bisect_left(groups[row[1]], _nulls_first_key(row[2]), key=_nulls_first_key),
            len(groups[row[1]]),
        )
        for row in rows
    ]
    assert_same_rows(
        operators.with_rows_before(table, ["the group"], ["a.value"]), expected
    )


@pytest.mark.usefixtures("large_data")
def test_global_rank_orders_by_multiple_columns(table, rows):
    sorted_rows = sorted(rows, key=lambda row: (_nulls_first_key(row[2]), row[0]))
    expected = [(*row, rank, len(rows)) for rank, row in enumerate(sorted_rows)]
    assert_same_rows(operators.with_rows_before(table, [], ["a.value", "id"]), expected)


@pytest.mark.usefixtures("either_size")
def test_medians_are_exact(table, rows):
    groups = _sorted_groups(row for row in rows if row[2] is not None)
    expected = [(group, median(values)) for group, values in groups.items()]
    assert_same_rows(operators.exact_median(table, ["the group"], "a.value"), expected)


def test_global_median_interpolates_between_two_hot_values(spark):
    df = spark.range(4000).selectExpr("double(id % 2) AS value")
    assert to_sorted_rows(operators.exact_median(df, [], "value")) == [(0.5,)]


@pytest.mark.usefixtures("either_size")
def test_percent_ranks_order_nulls_first(table, rows):
    ranked_df = operators.percent_ranks(
        table.selectExpr("*", "`a.value` AS copy"), ["the group"], ["a.value", "copy"]
    )
    assert_same_rows(
        ranked_df, [(*row, row[-1]) for row in _reference_percent_ranks(rows)]
    )


@pytest.mark.usefixtures("either_size")
def test_approx_percent_ranks_are_within_tolerance_and_monotonic(table, rows):
    approx_rows = to_sorted_rows(
        operators.approx_percent_ranks(table, ["the group"], ["a.value"])
    )
    assert [rank for *_, rank in approx_rows] == pytest.approx(
        [rank for *_, rank in _reference_percent_ranks(rows)], abs=0.006
    )

    value_rank_pairs = {
        (rows[row_id][2], rank)
        for row_id, group, rank in approx_rows
        if group == "huge" and rank is not None
    }
    values, ranks = zip(*sorted(value_rank_pairs))
    assert len(set(values)) == len(values)
    assert list(ranks) == sorted(ranks)


@pytest.mark.parametrize("side", ["previous", "next"])
def test_neighbours_cross_slice_boundaries_but_not_group_boundaries(table, rows, side):
    expected = []
    for group, values in _sorted_groups(rows).items():
        ordered = values if side == "previous" else values[::-1]
        expected += [
            (group, ordered[0], False, None),
            *((group, b, True, a) for a, b in zip(ordered, ordered[1:])),
        ]
    result_df = operators.with_neighbour(table, ["the group"], ["a.value"], side)
    assert_same_rows(
        result_df.selectExpr(
            "* EXCEPT (neighbour)", "neighbour IS NOT NULL", "neighbour.*"
        ),
        expected,
    )


def test_neighbour_timestamps_preserve_microsecond_precision(spark):
    timestamps = [
        parse_utc_timestamp("2026-11-01T03:00")
        + timedelta(seconds=30 * step, microseconds=step)
        for step in range(400)
    ]
    df = small_frame(
        spark, [(timestamp,) for timestamp in timestamps], "moment timestamp"
    )
    result_df = operators.with_neighbour(df, [], ["moment"], "previous")
    assert_same_rows(
        result_df.selectExpr("moment", "neighbour.moment AS before"),
        zip(timestamps, [None, *timestamps]),
    )


@pytest.mark.parametrize("sign", [1, -1])
def test_binary_search_matches_linear_scan(spark, sign):
    rows = [
        ([1, 1, 3, 4, 4, 4, 6, 8][::sign][:size], value)
        for size in range(9)
        for value in range(10)
    ]
    df = small_frame(spark, rows, "ordered array<int>, value int")
    result_rows = with_insertion_points(
        df, {"before": ("ordered", "value")}, 8, descending=sign < 0
    ).collect()
    assert [row.before for row in result_rows] == [
        sum(sign * x < sign * value for x in ordered) for ordered, value in rows
    ]


def test_skewed_group_is_split_into_bounded_slices(spark):
    df = spark.range(100_000).selectExpr(
        "if(id % 3 = 0, -1, id div 5) AS entity", "exp(id / 1000) AS value"
    )
    sliced_df = assign_slices(df, ["entity"], ["value"]).rows
    slice_sizes = Counter(to_sorted_rows(sliced_df.select("entity", "_slice")))
    assert max(slice_sizes.values()) < 100_000 / 16


@pytest.mark.usefixtures("large_data")
def test_ordering_operators_return_no_rows_for_empty_input(table):
    empty_df = table.filter("id < 0")
    assert operators.with_rows_before(empty_df, ["the group"], ["a.value"]).count() == 0
    assert operators.with_neighbour(empty_df, [], ["id"], "next").count() == 0


@pytest.mark.usefixtures("either_size")
def test_percent_ranks_preserve_rows_with_duplicate_ids(spark):
    df = small_frame(
        spark,
        [("a", 1.0), ("a", 2.0), ("a", 2.0), ("a", None), ("b", 3.0)],
        "id string, value double",
    )
    expected = [("a", 0.25), ("a", 0.5), ("a", 0.5), ("a", None), ("b", 1.0)]
    assert_same_rows(operators.percent_ranks(df, [], ["value"]), expected)
