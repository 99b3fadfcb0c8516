"""Exact geospatial nearest-neighbour search without a cross join.

Points with the same coordinates are deduplicated into one location. Its predecessor and successor on a
Z-order curve through the globe's bounding cube give an upper bound on its nearest-neighbour distance, and
only grid cells within that radius are searched. Cell size scales with the radius: fine in dense areas, coarse
in sparse ones. The curve leaves each cube only once, so few locations with a large radius are close together.
Each cell is therefore searched by few locations, and the cost is proportional to points times grids in use.

This breaks down for dense clusters of distinct locations so close that their distances all tie. For these,
only each cell's smallest keys are checked, and a cell is subdivided only while it may contain a better key.
"""

from __future__ import annotations

from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from macropanel.functions.geo import (
    EARTH_RADIUS_MILES,
    UNITS_PER_MILE,
    haversine_distance,
)
from macropanel.operators.joins import join_skewed
from macropanel.operators.neighbours import with_neighbour
from macropanel.runtime import materialize

# Distances in kilometres are compared to this many decimal places; smaller differences are ties.
DECIMALS = 6

# Lengths below are chord lengths on the unit sphere. The 2 mm margin covers all ties.
_TIE_MARGIN = 3e-10
_AXES = ("x", "y", "z")
_BITS_PER_WORD = 20
_GRID_STEP = 4.0
_CELL = tuple(f"cell_{axis}" for axis in _AXES)
_SPOT = ("lat", "lon", "first", "second")

# Cell widths for searching dense clusters, from 3 mm down to the limit of coordinate precision.
_CROWD_CELLS = tuple(2.0**-bits for bits in range(31, 51))
_ROUNDING_ERROR = 2e-15


def nearest_neighbours(points: DataFrame, key: str, lat: str, lon: str) -> DataFrame:
    """For each point, return the key of the nearest other point as `neighbour`, with its `distance_km`.

    Keys must be unique and coordinates valid. Ties go to the smallest key. A point with no neighbour is omitted.
    """
    # Normalize longitude: all values are equivalent at the poles, and -180 equals 180 everywhere.
    normalized_lon = (
        F.when(F.abs(lat) == 90, 0.0)
        .when(F.col(lon) == 180, -180.0)
        .otherwise(F.col(lon))
    )
    normalized = materialize(
        points.select(
            F.col(key).alias("key"),
            F.col(lat).alias("lat"),
            normalized_lon.alias("lon"),
        )
    )
    locations = materialize(
        _with_search_radius(materialize(_build_locations(normalized)))
    )

    colocated_key = F.when(F.col("key") == F.col("first"), F.col("second")).otherwise(
        F.col("first")
    )
    best = F.least(
        F.when(colocated_key.isNotNull(), _candidate_struct(colocated_key, F.lit(0.0))),
        F.col("nearest"),
    )
    return (
        join_skewed(
            normalized,
            materialize(_find_nearest_other_location(locations)),
            ["lat", "lon"],
        )
        .select(
            F.col("key").alias(key),
            best["key"].alias("neighbour"),
            best["km"].alias("distance_km"),
        )
        .filter(F.col("neighbour").isNotNull())
    )


def _build_locations(points: DataFrame) -> DataFrame:
    """Return one row per location, with its two smallest keys, unit vector and Z-order index."""
    row_number = F.row_number().over(Window.partitionBy("lat", "lon").orderBy("key"))
    lat, lon = F.radians("lat"), F.radians("lon")
    return (
        points.withColumn("place", row_number)
        .filter("place <= 2")
        .groupBy("lat", "lon")
        .agg(
            F.min("key").alias("first"),
            F.max(F.when(F.col("place") == 2, F.col("key"))).alias("second"),
        )
        .withColumns(
            {
                "x": F.cos(lat) * F.cos(lon),
                "y": F.cos(lat) * F.sin(lon),
                "z": F.sin(lat),
            }
        )
        .withColumns({"coarse": _z_order(word=1), "fine": _z_order(word=2)})
    )


def _z_order(word: int) -> Column:
    """Interleave the first or second 20 bits of the three coordinates."""
    quantized = (
        F.floor((F.col(axis) + 2) / 4 * 2 ** (word * _BITS_PER_WORD))
        % 2**_BITS_PER_WORD
        for axis in _AXES
    )
    # Parsing binary digits as octal inserts two zero bits between consecutive bits.
    spread_bits = (F.conv(F.bin(value), 8, 10).cast("bigint") for value in quantized)
    return reduce(
        add, (F.shiftleft(value, shift) for shift, value in enumerate(spread_bits))
    )


def _with_search_radius(locations: DataFrame) -> DataFrame:
    """Add a `radius` guaranteed to contain the nearest location, and a matching grid `cell` width."""
    location_cols = locations.drop("coarse", "fine").columns
    adjacent_pairs = with_neighbour(
        locations, [], ["coarse", "fine", *location_cols], "next"
    )
    endpoints = F.array(
        F.struct(*location_cols),
        F.struct(*(f"neighbour.{name}" for name in location_cols)),
    )
    return (
        adjacent_pairs.select(
            F.inline(endpoints), _chord_distance("neighbour").alias("step")
        )
        .filter(F.col("first").isNotNull())
        .groupBy(*location_cols)
        .agg((F.zeroifnull(F.min("step")) + _TIE_MARGIN).alias("radius"))
        .withColumn(
            "cell", F.pow(_GRID_STEP, F.ceil(F.log(_GRID_STEP, F.col("radius") * 2)))
        )
    )


def _find_nearest_other_location(locations: DataFrame) -> DataFrame:
    """Return each location with its best candidate from a different location as `nearest`."""
    is_dense = F.col("radius") < 2 * _TIE_MARGIN
    nearest = _search_grids(locations.filter(~is_dense), locations)
    dense_locations = locations.filter(is_dense)
    return (
        nearest
        if dense_locations.isEmpty()
        else nearest.union(_search_dense_cells(dense_locations, locations))
    )


def _search_grids(queries: DataFrame, locations: DataFrame) -> DataFrame:
    """Compare each query location with all locations within its radius, using at most 18 grids."""
    cell_widths = queries.select(F.collect_set("cell")).scalar()
    candidates = locations.select(
        _neighbour_struct(), cell_widths.alias("grids")
    ).select("other", F.explode("grids").alias("cell"))
    indexed_candidates = candidates.withColumns(_neighbour_cell(F.col("cell")))
    return (
        join_skewed(
            indexed_candidates, _explode_overlapping_cells(queries), ["cell", *_CELL]
        )
        .filter(_chord_distance("other") <= F.col("radius"))
        .groupBy(*_SPOT)
        .agg(F.min(_neighbour_as_candidate()).alias("nearest"))
    )


def _search_dense_cells(queries: DataFrame, locations: DataFrame) -> DataFrame:
    """Run branch and bound over successively finer cells, bounding each by its minimum distance and smallest key."""
    max_width = F.lit(2 * _CROWD_CELLS[0])
    frontier = _explode_overlapping_cells(queries.withColumn("cell", max_width)).select(
        *_SPOT, *_AXES, *_CELL
    )
    candidates = locations.select(_neighbour_struct()).withColumns(
        _neighbour_cell(max_width)
    )
    nearby = materialize(
        join_skewed(
            candidates, frontier.select(*_CELL).distinct(), _CELL, "left_semi"
        ).select("other")
    )
    best = queries.select(*_SPOT, F.lit(None).alias("nearest"))
    for width in _CROWD_CELLS:
        subcell = F.struct(
            *(
                index.alias(name)
                for name, index in _neighbour_cell(F.lit(width)).items()
            )
        )
        ranked = nearby.withColumn("half", subcell).withColumn(
            "place",
            F.row_number().over(Window.partitionBy("half").orderBy("other.first")),
        )
        # Keep three keys: the smallest may be the query's own, and a third signals that the cell may have more.
        top_candidates = (
            ranked if width == _CROWD_CELLS[-1] else ranked.filter("place <= 3")
        )
        cell_results = materialize(
            join_skewed(
                frontier,
                top_candidates.withColumns(_neighbour_cell(F.lit(2 * width))),
                _CELL,
            )
            .groupBy(*_SPOT, *_AXES, "half")
            .agg(
                F.min(_neighbour_as_candidate()).alias("candidate"),
                F.max(F.when(F.col("place") == 3, F.col("other.first"))).alias(
                    "unseen_above"
                ),
            )
        )
        combined = best.union(cell_results.select(*_SPOT, "candidate"))
        best = materialize(
            combined.groupBy(*_SPOT).agg(F.min("nearest").alias("nearest"))
        )
        lower_bound = _candidate_struct(
            F.col("unseen_above"), _min_km_to_cell("half", width)
        )
        open_cells = cell_results.filter("unseen_above IS NOT NULL").join(
            best.select("first", "nearest"), "first"
        )
        frontier = materialize(
            open_cells.filter(lower_bound < F.col("nearest")).select(
                *_SPOT, *_AXES, "half.*"
            )
        )
        if frontier.isEmpty():
            break
    return best


def _explode_overlapping_cells(queries: DataFrame) -> DataFrame:
    for axis, name in zip(_AXES, _CELL):
        cell_index_sql = f"explode(sequence(floor(({axis} - radius) / cell), floor(({axis} + radius) / cell)))"
        queries = queries.withColumn(name, F.expr(cell_index_sql))
    return queries


def _neighbour_struct() -> Column:
    return F.struct("first", "lat", "lon", *_AXES).alias("other")


def _neighbour_cell(width: Column) -> dict[str, Column]:
    return {
        name: F.floor(F.col("other")[axis] / width) for axis, name in zip(_AXES, _CELL)
    }


def _neighbour_as_candidate() -> Column:
    km = haversine_distance("lat", "lon", F.col("other.lat"), F.col("other.lon"), "km")
    return F.when(
        F.col("other.first") != F.col("first"),
        _candidate_struct(F.col("other.first"), km),
    )


def _min_km_to_cell(cell_col: str, width: float) -> Column:
    offsets = (
        F.abs(F.col(axis) - (F.col(cell_col)[name] + 0.5) * width)
        for axis, name in zip(_AXES, _CELL)
    )
    chord = reduce(
        F.hypot, (F.greatest(offset - width / 2, F.lit(0.0)) for offset in offsets)
    )
    return (
        F.greatest(chord - _ROUNDING_ERROR, F.lit(0.0))
        * EARTH_RADIUS_MILES
        * UNITS_PER_MILE["km"]
    )


def _chord_distance(location_col: str) -> Column:
    deltas = [F.col(location_col)[axis] - F.col(axis) for axis in _AXES]
    return F.sqrt(reduce(add, (delta * delta for delta in deltas)))


def _candidate_struct(key: Column, km: Column) -> Column:
    """Build a struct that sorts candidates by rounded distance, then by key."""
    return F.struct(
        F.round(km, DECIMALS).alias("compared"), key.alias("key"), km.alias("km")
    )
