"""Tests for skewed joins and nearest-neighbour search against naive reference implementations."""

import math
import re
from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F

from macropanel import operators
from macropanel.operators import joins, nearest
from macropanel.runtime import overridden, small_frame
from tests.support.tables import assert_same_rows, get_query_plan


@pytest.fixture
def facts(spark):
    return spark.range(9000, numPartitions=16).selectExpr(
        "int(if(id % 3 = 0, 7, nullif(id % 500, 1))) AS key", "id"
    )


@pytest.fixture
def lookup(spark):
    rows = [(key, "first") for key in [None, *range(400)]] + [
        (7, "second"),
        (8, "second"),
        (999, "unused"),
    ]
    return small_frame(spark, rows, "key bigint, label string")


@pytest.mark.usefixtures("large_data")
@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_regular_join(facts, lookup, how):
    assert_same_rows(
        operators.join_skewed(facts, lookup, ["key"], how),
        facts.join(lookup, "key", how),
    )


@pytest.mark.usefixtures("large_data")
def test_salted_join_distributes_hot_key_across_tasks(spark, facts, lookup):
    with overridden(spark, {"spark.sql.adaptive.enabled": "false"}):
        joined_df = operators.join_skewed(facts, lookup, ["key"]).withColumn(
            "task", F.spark_partition_id()
        )
        tasks_per_key = dict(
            joined_df.groupBy("key").agg(F.count_distinct("task")).collect()
        )
    assert tasks_per_key[7] >= 4
    assert tasks_per_key[8] == 1


@pytest.mark.usefixtures("large_data")
def test_salted_join_distributes_hot_key_from_single_input_partition(
    spark, facts, lookup
):
    with overridden(spark, {"spark.sql.adaptive.enabled": "false"}):
        joined_df = operators.join_skewed(facts.repartition("key"), lookup, ["key"])
        num_tasks = (
            joined_df.withColumn("task", F.spark_partition_id())
            .filter("key = 7")
            .select("task")
            .distinct()
            .count()
        )
    assert num_tasks >= 4


def test_salted_join_rejects_full_outer_join(facts, lookup):
    with pytest.raises(ValueError, match="unmatched lookup rows"):
        operators.join_skewed(facts, lookup, ["key"], "full")


@pytest.mark.usefixtures("either_size")
@pytest.mark.parametrize("known", ["true", "key != 7"])
def test_key_filters_match_semi_and_anti_joins_on_non_null_keys(facts, lookup, known):
    lookup = lookup.filter(known)
    assert_same_rows(
        operators.with_known_key(facts, lookup, ["key"]),
        facts.join(lookup, "key", "semi"),
    )
    all_keys_df = facts.select("key").union(lookup.select("key"))
    assert_same_rows(
        operators.with_known_key(facts, lookup, ["key"], seen=all_keys_df),
        facts.join(lookup, "key", "semi"),
    )
    assert_same_rows(
        operators.with_unknown_key(facts, lookup, ["key"]),
        facts.dropna().join(lookup, "key", "anti"),
    )


@pytest.mark.usefixtures("large_data")
def test_unknown_key_filter_deduplicates_keys_before_shuffle(
    facts, lookup, monkeypatch
):
    materialized_dfs = []
    monkeypatch.setattr(
        joins,
        "materialize",
        lambda keys_df: materialized_dfs.append(keys_df) or keys_df,
    )
    operators.with_unknown_key(facts, lookup, ["key"])
    exchange_children = re.findall(
        r"Exchange .*\n\W*(\w+)", get_query_plan(materialized_dfs[0])
    )
    assert exchange_children == ["HashAggregate"]


def _haversine_km(lat1, lon1, lat2, lon2):
    delta_haversines = [
        math.sin(math.radians(delta) / 2) ** 2 for delta in (lat2 - lat1, lon2 - lon1)
    ]
    haversine = (
        delta_haversines[0]
        + math.cos(math.radians(lat1))
        * math.cos(math.radians(lat2))
        * delta_haversines[1]
    )
    return 2 * 3961 * math.asin(math.sqrt(min(haversine, 1))) * 1.60934


def _make_scattered_points():
    """Generate uniform points, clusters at three scales, grid ties, duplicates, and pole and antimeridian cases."""
    rng = Random(3)
    points = [(rng.uniform(-90, 90), rng.uniform(-180, 180)) for _ in range(150)]
    points += [
        (rng.gauss(0, sigma), rng.gauss(90, sigma))
        for sigma in (1, 1e-4, 1e-7)
        for _ in range(80)
    ]
    points += [
        (float(lat), float(lon)) for lat in range(-2, 3) for lon in range(-2, 3)
    ] + [(12.5, 7.25)] * 200
    points += [
        (90.0, 0.0),
        (90.0, 77.0),
        (-89.99, 0.0),
        (-89.99, 180.0),
        (5.0, 180.0),
        (5.0, -180.0),
        (5.1, -179.9),
    ]
    return rng.sample(points, len(points))


@pytest.mark.usefixtures("either_size")
@pytest.mark.parametrize(
    "places",
    [_make_scattered_points(), [(8.0, 20.0), (-8.0, -160.0)]],
    ids=["scattered", "antipodes"],
)
def test_nearest_neighbours_match_brute_force(spark, places):
    expected = []
    for key, point in enumerate(places):
        distances = (
            (other_key, _haversine_km(*point, *other_point))
            for other_key, other_point in enumerate(places)
            if other_key != key
        )
        expected.append(
            (key, *min(distances, key=lambda pair: (round(pair[1], 6), pair[0])))
        )
    points_df = small_frame(
        spark,
        [(key, *point) for key, point in enumerate(places)],
        "id int, y double, x double",
    )
    assert_same_rows(operators.nearest_neighbours(points_df, "id", "y", "x"), expected)


@pytest.mark.parametrize("layout", ["scattered", "in the order of their keys"])
def test_nearest_neighbours_avoid_all_pairs_comparison_in_dense_cluster(
    spark, monkeypatch, layout
):
    num_points, pair_counts = 6_000, []
    coords = (
        np.array([48.0, 11.0])
        + np.random.default_rng(0).random((num_points, 2)) * 1.3e-8
    )
    coords = np.sort(coords, axis=0) if layout != "scattered" else coords
    lat, lon = coords.T
    expected = []
    for key in range(num_points):
        east_offsets = np.cos(np.radians(48)) * np.radians(lon - lon[key])
        distances = np.round(
            np.hypot(np.radians(lat - lat[key]), east_offsets) * 3961 * 1.60934, 6
        )
        distances[key] = np.inf
        expected.append((key, int(np.argmin(distances))))

    def join_and_count_pairs(*args):
        joined_df = operators.join_skewed(*args)
        pair_counts.append(joined_df.count())
        return joined_df

    monkeypatch.setattr(nearest, "join_skewed", join_and_count_pairs)
    points_df = small_frame(
        spark,
        zip(range(num_points), lat.tolist(), lon.tolist()),
        "id int, y double, x double",
    )
    assert_same_rows(
        operators.nearest_neighbours(points_df, "id", "y", "x").drop("distance_km"),
        expected,
    )
    assert sum(pair_counts) < 300 * num_points


def test_single_point_has_no_neighbour(spark):
    point_df = small_frame(spark, [(1, 0.0, 0.0)], "id int, y double, x double")
    assert operators.nearest_neighbours(point_df, "id", "y", "x").count() == 0
