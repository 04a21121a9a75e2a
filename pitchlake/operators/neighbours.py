"""Exact k-nearest-neighbour search for low-dimensional data in near-linear time.

Points are first sorted along a Z-order curve, which roughly preserves spatial locality. The
distances to a point's neighbours on the curve give an upper bound on its search radius. Each
point then searches that radius with an equi-join on grid cells of a similar width, which keeps
the number of candidates small in both dense and sparse regions.
"""

import operator
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_max,
    ceil,
    char,
    col,
    collect_list,
    explode,
    floor,
    greatest,
    lit,
    log2,
    pmod,
    sequence,
    sort_array,
    sqrt,
    transform,
)

from pitchlake.functions.columns import array_literal
from pitchlake.operators.joins import join_summary, force_sort_merge_join
from pitchlake.operators.ordering import top_n_per_key, number_rows
from pitchlake.operators.staging import collect_distinct_values, materialize, spread

# Cells at level n are 2**n wide. Data outside this range of scales is slower but still exact.
_COARSEST_LEVEL = 12
_FINEST_LEVEL = -48


def nearest_neighbours(
    points: DataFrame,
    group_col: str,
    key_col: str,
    coordinate_cols: Sequence[str],
    k: int,
) -> DataFrame:
    """Find each point's ``k`` nearest other points within its group by Euclidean distance.

    The result has ``group_col``, ``key_col``, ``place`` (1-based rank), ``neighbour`` (its key)
    and ``distance``. Ties are broken by key. Coordinates must be finite.
    """
    axes = range(len(coordinate_cols))
    points = materialize(
        points.select(group_col, key_col, array(*coordinate_cols)).toDF(
            "group", "key", "site"
        )
    )
    # Search for k + 1 points per site (distinct coordinates), as the query point matches itself.
    # No search can need more than that from one site, so the rest are pruned as candidates.
    search_k = k + 1
    candidates = (
        top_n_per_key(points, ["group", "site"], ["key"], search_k)
        .transform(spread)
        .select("group", "key", "site", _z_order(axes).alias("curve"))
        .transform(number_rows, ["group", "curve", "site", "key"], "position")
    )

    radii = materialize(_compute_search_radii(candidates, axes, search_k))
    matches = _join_within_radius(radii, candidates, axes)
    site_neighbours = top_n_per_key(
        matches, ["group", "site"], ["distance", "neighbour"], search_k
    ).drop("place")
    neighbours = join_summary(points, site_neighbours, ["group", "site"]).filter(
        "key != neighbour"
    )
    return (
        top_n_per_key(neighbours, ["group", "key"], ["distance", "neighbour"], k)
        .select("group", "key", "place", "neighbour", "distance")
        .withColumnsRenamed({"group": group_col, "key": key_col})
    )


def _euclidean_distance(axes: range) -> Column:
    deltas = (col("site")[axis] - col("other_site")[axis] for axis in axes)
    return sqrt(reduce(operator.add, (delta * delta for delta in deltas)))


def _grid_cell(coordinate: Column, level: Column) -> Column:
    return floor(coordinate / F.pow(2.0, level))


def _z_order(axes: range) -> Column:
    """Encode ``site`` as a Z-order string key, one character per level from coarse to fine."""

    def encode_level(level: Column) -> Column:
        bits = (
            pmod(_grid_cell(col("site")[axis], level), 2) * 2**axis for axis in axes
        )
        return char(reduce(operator.add, bits) + ord("a"))

    levels = sequence(lit(_COARSEST_LEVEL), lit(_FINEST_LEVEL))
    return array_join(transform(levels, encode_level), "")


def _compute_search_radii(
    candidates: DataFrame, axes: range, search_k: int
) -> DataFrame:
    """Compute a ``radius`` covering ``search_k`` candidates per site, and its grid ``level``."""
    max_offset = 2 * search_k
    nearby_positions = sequence(
        col("position") - max_offset, col("position") + max_offset
    )
    other_sites = candidates.selectExpr("group", "position", "site AS other_site")
    distances = sort_array(collect_list(_euclidean_distance(axes)))
    # Pad the radius so floating-point error cannot exclude a point on the boundary.
    radius = array_max(F.slice(distances, 1, search_k)) * (1 + 1e-9)
    return (
        candidates.groupBy("group", "site")
        .agg(F.min("position").alias("position"))
        .transform(spread)
        .withColumn("position", explode(nearby_positions))
        .join(force_sort_merge_join(other_sites), ["group", "position"])
        .groupBy("group", "site")
        .agg(radius.alias("radius"))
        .withColumn("level", greatest(ceil(log2("radius")), lit(_FINEST_LEVEL)))
    )


def _join_within_radius(
    radii: DataFrame, candidates: DataFrame, axes: range
) -> DataFrame:
    """Join each site to the candidates within its radius, probing at most three cells per axis."""
    level, radius = col("level"), col("radius")
    levels = array_literal(collect_distinct_values(radii, "level"), "bigint")
    grids = spread(
        candidates.selectExpr("group", "key AS neighbour", "site AS other_site")
    )
    grids = grids.withColumn("level", explode(levels))
    probes = spread(radii)
    for axis in axes:
        centre = col("site")[axis]
        cells = sequence(
            _grid_cell(centre - radius, level), _grid_cell(centre + radius, level)
        )
        probes = probes.withColumn(f"cell_{axis}", explode(cells))
        grids = grids.withColumn(
            f"cell_{axis}", _grid_cell(col("other_site")[axis], level)
        )
    return (
        probes.join(
            force_sort_merge_join(grids),
            ["group", "level", *(f"cell_{axis}" for axis in axes)],
        )
        .withColumn("distance", _euclidean_distance(axes))
        .filter(col("distance") <= radius)
        .select("group", "site", "neighbour", "distance")
    )
