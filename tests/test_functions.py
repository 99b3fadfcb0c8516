"""Tests for column expressions against hand-computed expected values."""

import hashlib
import math
from datetime import date, datetime

import pytest

from macropanel import functions
from macropanel.functions.names import quote, sql_string
from macropanel.runtime import small_frame
from tests.support.tables import parse_utc_timestamp


@pytest.fixture
def evaluate(spark):
    """Return a helper that evaluates a column expression on the given rows, preserving row order."""

    def evaluate_column(column, schema, rows):
        rows = [row if isinstance(row, tuple) else (row,) for row in rows]
        return (
            small_frame(spark, rows, schema)
            .select(column)
            .toArrow()
            .column(0)
            .to_pylist()
        )

    return evaluate_column


def test_safe_add_and_subtract_treat_null_as_zero(evaluate):
    rows = [(9, 2, 3), (None, 2, 3), (9, None, 3), (None, None, None)]
    assert evaluate(
        functions.safe_add(["a", "b", "c"]), "a int, b int, c int", rows
    ) == [14, 5, 12, 0]
    assert evaluate(
        functions.safe_subtract(["a", "b", "c"]), "a int, b int, c int", rows
    ) == [4, -5, 6, 0]


@pytest.mark.usefixtures("spark")
@pytest.mark.parametrize(
    "function", [functions.safe_add, functions.safe_subtract, functions.surrogate_key]
)
def test_column_list_rejects_bare_string_and_empty_list(function):
    with pytest.raises(TypeError):
        function("abc")
    with pytest.raises(ValueError):
        function([])


def test_safe_divide_returns_null_for_zero_divisor_or_null_operand(evaluate):
    rows = [(7.0, 2.0), (7.0, 0.0), (7.0, -0.0), (0.0, 0.0), (None, 2.0), (7.0, None)]
    assert evaluate(functions.safe_divide("a", "b"), "a double, b double", rows) == [
        3.5,
        *[None] * 5,
    ]


def test_safe_divide_returns_null_on_overflow(evaluate):
    rows = [(50.0, 1e-308), (-50.0, 1e-308), (1.0, 1e-308)]
    assert evaluate(functions.safe_divide("a", "b"), "a double, b double", rows) == [
        None,
        None,
        1 / 1e-308,
    ]


def test_counts_and_means_ignore_nulls(evaluate):
    schema = "a double, b double"
    rows = [(10.0, 40.0), (None, 40.0), (None, None)]
    assert evaluate(functions.count_present(["a", "b"]), schema, rows) == [2, 1, 0]
    assert evaluate(functions.mean_present(["a", "b"]), schema, rows) == [25, 40, None]
    assert evaluate(
        functions.weighted_mean_present({"a": 0.5, "b": 0.25}), schema, rows
    ) == [20, 40, None]


def test_width_bucket_includes_lower_bound_and_handles_out_of_range_values(evaluate):
    buckets = {
        -1e300: 0,
        9.99: 0,
        10.0: 1,
        15.0: 2,
        29.99: 4,
        30.0: 5,
        1e300: 5,
        None: None,
    }
    assert evaluate(
        functions.width_bucket("v", 10, 30, 4), "v double", buckets
    ) == list(buckets.values())


def test_surrogate_key_distinguishes_null_from_empty_unless_marker_is_empty(evaluate):
    def md5(*texts):
        return [hashlib.md5(text.encode()).hexdigest() for text in texts]

    schema = "code string, year int"
    rows = [("é", 2020), (None, 2020), ("", 2020)]
    default_key, legacy_key = (
        functions.surrogate_key(["code", "year"], *marker) for marker in ([], [""])
    )
    assert evaluate(default_key, schema, rows) == md5(
        "é-2020", "_surrogate_key_null_-2020", "-2020"
    )
    assert evaluate(legacy_key, schema, rows) == md5("é-2020", "-2020", "-2020")


def test_haversine_distance_handles_poles_antimeridian_and_units(evaluate):
    miles_per_degree = math.radians(3961)
    expected_miles = {
        (0.0, 0.0, 90.0, 33.0): 90 * miles_per_degree,
        (0.0, 179.0, 0.0, -179.0): 2 * miles_per_degree,
        (8.0, 20.0, -8.0, -160.0): 180 * miles_per_degree,
        (5.0, 5.0, 5.0, 5.0): 0,
        (None, 5.0, 5.0, 5.0): None,
    }
    schema = "a double, b double, c double, d double"
    coord_cols = ("a", "b", "c", "d")
    assert evaluate(
        functions.haversine_distance(*coord_cols), schema, expected_miles
    ) == pytest.approx(list(expected_miles.values()))
    assert evaluate(
        functions.haversine_distance(*coord_cols, "km"), schema, expected_miles
    )[0] == pytest.approx(90 * miles_per_degree * 1.60934)
    with pytest.raises(ValueError, match="Unknown unit"):
        functions.haversine_distance(*coord_cols, "furlong")


@pytest.mark.parametrize(
    ("url", "host", "path", "source"),
    [
        ("https://a.example:80/x/y?src=one&b=2#top", "a.example:80", "x/y", "one"),
        ("a.example/x#top", "a.example", "x#top", None),
        ("a.example", "a.example", "a.example", None),
        ("a.example?src=", "a.example", "", None),
        ("a.example?to=/x&xsrc=1src=2", "a.example", "x&xsrc=1src=2", "1"),
        ("android-app://org.example/x", "org.example", "/org.example/x", None),
        ("HTTP://a.example/", "HTTP:", "/a.example/", None),
        (None, None, None, None),
    ],
)
def test_url_parts(spark, url, host, path, source):
    parts = (
        functions.url_host("url"),
        functions.url_path("url"),
        functions.url_parameter("url", "src"),
    )
    assert small_frame(spark, [(url,)], "url string").select(*parts).first() == (
        host,
        path,
        source,
    )


def test_python_and_spark_slugs_match(evaluate):
    slugs = {
        None: "",
        "": "",
        "Debt - to GDP (%)": "debt_to_gdp_",
        "(7) Côtes\t_A": "_7_ctes_a",
        "İS": "is",
    }
    assert [functions.slugify(label) for label in slugs] == list(slugs.values())
    assert evaluate(functions.slug("label"), "label string", slugs) == list(
        slugs.values()
    )


@pytest.mark.parametrize(
    ("parse", "fit", "unfit"),
    [
        (
            functions.parse_number,
            {" -1.5e1 ": -15, "+.5": 0.5, "5.": 5},
            ["1d", "1,2", "1\n", "."],
        ),
        (functions.parse_number, {"1e308": 1e308}, ["NaN", "inf", "1e999"]),
        (
            functions.parse_whole_number,
            {"2024.0": 2024, " 2.024e3": 2024},
            ["2021.5", "2022Q3", "1e30", "1e999"],
        ),
        (functions.parse_integer, {" +7 ": 7, "-0": 0}, ["7.0", "1e3", "9" * 20, "٣"]),
        (functions.parse_boolean, {" TRUE ": True, "false": False}, ["t", "yes", "1"]),
        (
            functions.parse_date,
            {" 2024-02-29 ": date(2024, 2, 29)},
            ["2023-02-29", "2024-2-9", "2024", "0000-01-01"],
        ),
    ],
)
def test_parsers_return_null_for_invalid_input(evaluate, parse, fit, unfit):
    expected = fit | dict.fromkeys([*unfit, "", " ", None])
    assert evaluate(parse("text"), "text string", expected) == list(expected.values())


@pytest.mark.parametrize(
    ("unit", "start", "end", "crossed"),
    [
        ("year", "2023-12-31", "2024-01-01", 1),
        ("quarter", "2024-01-01", "2024-06-30", 1),
        ("month", "2024-01-31", "2024-03-01", 2),
        ("week", "1969-12-27", "1969-12-28", 1),
        ("week", "2024-01-07", "2024-01-13", 0),
        ("day", "2024-01-01T23:59", "2024-01-02T00:00", 1),
        ("hour", "2024-01-01T10:59", "2024-01-02T11:00", 25),
        ("minute", "2024-01-01T10:00:59", "2024-01-01T10:01:00", 1),
        ("second", "1969-12-31T23:59:59.9", "1970-01-01T00:00:00.1", 1),
        ("millisecond", "2024-01-01T00:00:00.0009", "2024-01-01T00:00:01.001", 1001),
    ],
)
def test_boundaries_crossed_counts_boundaries_not_elapsed_units(
    evaluate, unit, start, end, crossed
):
    start, end = map(datetime.fromisoformat, (start, end))
    boundary_count = functions.boundaries_crossed(unit, "a", "b")
    rows = [(start, end), (end, start), (start, None)]
    assert evaluate(boundary_count, "a timestamp_ntz, b timestamp_ntz", rows) == [
        crossed,
        -crossed,
        None,
    ]


def test_boundaries_crossed_rejects_unknown_unit():
    with pytest.raises(ValueError, match="Unknown unit"):
        functions.boundaries_crossed("fortnight", "a", "b")


def test_utc_date_and_hour_ignore_session_time_zone(evaluate):
    timestamps = [
        parse_utc_timestamp("2026-01-01T00:10"),
        parse_utc_timestamp("1969-12-31T23:59:59.5"),
    ]
    expected_hours = [
        parse_utc_timestamp("2026-01-01T00:00"),
        parse_utc_timestamp("1969-12-31T23:00"),
    ]
    assert evaluate(functions.utc_date("t"), "t timestamp", timestamps) == [
        date(2026, 1, 1),
        date(1969, 12, 31),
    ]
    assert (
        evaluate(functions.utc_hour("t"), "t timestamp", timestamps) == expected_hours
    )


def test_sql_identifiers_and_literals_escape_special_characters(spark):
    text = "it's a `b.c` \\n"
    assert spark.sql(
        f"SELECT {sql_string(text)} AS {quote(text)}"
    ).first().asDict() == {text: text}
