"""Exact nearest-neighbour search and proximity clustering without all-pairs comparisons.

Points have an ``id`` and the coordinates ``x``, ``y`` and ``z``; distances are Euclidean.
Points are assigned to cubic grid cells. A sparse cell is searched directly. A dense cell is
subdivided, and child cells that cannot contain the nearest neighbour are pruned.

A *location* is a distinct position. A *probe* is a query position paired with a cell to search.
"""

import itertools
import math
import operator
from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    expr,
    floor,
    greatest,
    least,
    lit,
    min_by,
    rint,
    sqrt,
    struct,
)

from sojourn.functions.geo import AXES
from sojourn.operators.graphs import find_connected_groups
from sojourn.operators.unions import union_all
from sojourn.sources.scratch import materialize

# A cell with more locations than this is considered dense.
CROWD = 64
# A dense cell is split into this many parts along each axis.
SPLIT_FACTOR = 4
# Distances that agree to this many decimals are equal; the rest is floating-point noise.
DECIMALS = 9
TOLERANCE = 10.0**-DECIMALS

CELL = [f"cell_{axis}" for axis in AXES]
ORIGIN = {axis: f"from_{axis}" for axis in AXES}


def find_nearest_within(
    points: DataFrame, sources: DataFrame, radius: float
) -> DataFrame:
    """Find the nearest source for each point that has one within ``radius``.

    Returns ``id``, ``source_id`` and ``distance``. Ties are broken by the lowest source id.
    """
    radius += TOLERANCE
    cell_width = 2 * (radius + TOLERANCE)
    probes = _explode_to_surrounding_cells(
        points, [col(axis) for axis in AXES], cell_width, CELL
    )
    probes = probes.withColumnsRenamed({"id": "probe"} | ORIGIN)
    nearest = _search_cells(
        probes, ["probe"], _deduplicate_points(sources), cell_width, radius
    )
    return nearest.withColumnRenamed("probe", "id")


def cluster_by_proximity(points: DataFrame, radius: float) -> DataFrame:
    """Cluster points that are transitively connected by distances of at most ``radius``.

    Returns each ``id`` with ``group_id``, the smallest id of its cluster, and ``group_size``.
    Cells are sized so that all points in a cell are within ``radius`` of each other, so it is
    enough to find which cells are linked.
    """
    radius += TOLERANCE
    cell_width = radius / math.sqrt(len(AXES))
    locations = _deduplicate_points(points)
    cells = materialize(_summarize_cells(_assign_cells(locations, cell_width)))
    pairs = materialize(_find_neighbour_cells(cells, cell_width, radius))

    links = pairs.filter("linked").select("a", "b")
    candidate_pairs = pairs.filter(~col("linked")).select("a", "b")
    cell_nodes = cells.select(*CELL, col("first.id").alias("node"))
    if not candidate_pairs.isEmpty():
        # A candidate pair is linked if any location in one cell has a neighbour in the other.
        origins = (
            _assign_cells(locations, cell_width)
            .join(cell_nodes, CELL)
            .selectExpr("node AS a", *AXES)
        )
        probes = origins.join(
            candidate_pairs.join(cell_nodes.withColumnRenamed("node", "b"), "b"), "a"
        )
        matches = _search_cells(
            probes.withColumnsRenamed(ORIGIN),
            ["a", "b"],
            locations,
            cell_width,
            radius,
            cells,
        )
        links = links.unionByName(matches.select("a", "b"))

    members = _assign_cells(points, cell_width).join(cell_nodes, CELL)
    groups = find_connected_groups(
        members.select(col("id").alias("member"), "node"), links
    )
    return groups.withColumnRenamed("member", "id")


def _search_cells(
    probes: DataFrame,
    key: Sequence[str],
    locations: DataFrame,
    cell_width: float,
    radius: float,
    cells: DataFrame | None = None,
) -> DataFrame:
    """Find the nearest location per ``key``; each probe is a position and a cell to search."""
    probe_cols = [*key, *ORIGIN.values(), "reach"]
    probes = probes.withColumn("reach", lit(radius)).select(*probe_cols, *CELL)
    locations = _assign_cells(locations, cell_width)
    is_dense = col("size") > CROWD

    candidates = []
    while True:
        if cell_width < TOLERANCE:
            # Locations in a cell this small count as equidistant, so keep only the lowest id.
            locations = _summarize_cells(locations).select(*CELL, "first.*")
        cells = materialize(_summarize_cells(locations)) if cells is None else cells
        dense_cells = cells.filter(is_dense).select(CELL)
        if dense_cells.isEmpty():
            return _nearest(union_all([*candidates, probes.join(locations, CELL)]), key)

        active_probes = materialize(_prune_probes(probes, probe_cols, cells))
        candidates.append(
            active_probes.filter(~is_dense).drop("size").join(locations, CELL)
        )
        cell_width /= SPLIT_FACTOR
        locations = materialize(
            _assign_cells(locations.join(dense_cells, CELL), cell_width)
        )
        probes = _explode_to_child_cells(
            active_probes.filter(is_dense), locations
        ).select(*probe_cols, *CELL)
        cells = None


def _prune_probes(
    probes: DataFrame, probe_cols: Sequence[str], cells: DataFrame
) -> DataFrame:
    """Keep the probes whose cell may contain the nearest neighbour, and add that cell's ``size``.

    The distance to any location is an upper bound, so ``reach`` shrinks to the nearest of the
    cells' ``first`` locations, and cells whose bounding box lies beyond it are pruned.
    """
    origin = _origin()
    within_radius = _box_distance(
        origin, origin, _corner("low"), _corner("high")
    ) <= col("reach")
    upper_bound = F.min(_distance(origin, _corner("first"))).over(
        Window.partitionBy(*probe_cols)
    )
    return (
        probes.join(cells, CELL)
        .filter(within_radius)
        .withColumn("reach", least("reach", upper_bound + TOLERANCE))
        .filter(within_radius)
        .select(*probe_cols, *CELL, "size")
    )


def _nearest(candidates: DataFrame, key: Sequence[str]) -> DataFrame:
    """Select the nearest location within ``reach`` per ``key`` from probe-location pairs."""
    distance = _distance(_origin(), [col(axis) for axis in AXES])
    nearest = F.min(
        struct(rint(distance / TOLERANCE), "id", distance.alias("distance"))
    )
    return (
        candidates.filter(distance <= col("reach"))
        .groupBy(*key)
        .agg(nearest.alias("best"))
        .select(*key, col("best.id").alias("source_id"), "best.distance")
    )


def _find_neighbour_cells(
    cells: DataFrame, cell_width: float, radius: float
) -> DataFrame:
    """Find cell pairs ``a``, ``b`` (by lowest point id) whose points may be within ``radius``.

    Such cells are at most two apart on each axis, so they are joined on blocks four cells wide.
    A pair is marked ``linked`` if its two ``first`` points are within ``radius`` of each other.
    """
    block_cols = [f"block_{axis}" for axis in AXES]
    centre = [(col(index) + 0.5) * cell_width for index in CELL]
    summary = struct("first", "low", "high")
    left = _explode_to_surrounding_cells(
        cells, centre, 4 * cell_width, block_cols
    ).select(*block_cols, summary.alias("a"))
    right = cells.select(
        *(
            floor(coord / (4 * cell_width)).alias(name)
            for name, coord in zip(block_cols, centre)
        ),
        summary.alias("b"),
    )
    min_distance = _box_distance(
        *(_corner(name) for name in ("a.low", "a.high", "b.low", "b.high"))
    )
    return (
        left.join(right, block_cols)
        .filter((col("a.first.id") < col("b.first.id")) & (min_distance <= radius))
        .select(
            (_distance(_corner("a.first"), _corner("b.first")) <= radius).alias(
                "linked"
            ),
            col("a.first.id").alias("a"),
            col("b.first.id").alias("b"),
        )
    )


def _deduplicate_points(points: DataFrame) -> DataFrame:
    return points.groupBy(*AXES).agg(F.min("id").alias("id"))


def _summarize_cells(locations: DataFrame) -> DataFrame:
    """Compute each cell's location count, bounding box and location with the lowest id."""
    return locations.groupBy(CELL).agg(
        count("*").alias("size"),
        struct(*(F.min(axis).alias(axis) for axis in AXES)).alias("low"),
        struct(*(F.max(axis).alias(axis) for axis in AXES)).alias("high"),
        struct(
            F.min("id").alias("id"), *(min_by(axis, "id").alias(axis) for axis in AXES)
        ).alias("first"),
    )


def _assign_cells(points: DataFrame, cell_width: float) -> DataFrame:
    return points.withColumns(
        {i: floor(col(axis) / cell_width) for i, axis in zip(CELL, AXES)}
    )


def _explode_to_surrounding_cells(
    rows: DataFrame,
    point: Sequence[Column],
    cell_width: float,
    cell_cols: Sequence[str],
) -> DataFrame:
    """Replicate each row to the eight cells within half a cell width of its point."""
    offsets_sql = ", ".join(
        f"array{offset}" for offset in itertools.product((0, 1), repeat=len(AXES))
    )
    return (
        rows.withColumn("_steps", explode(expr(f"array({offsets_sql})")))
        .withColumns(
            {
                name: floor(coord / cell_width - 0.5) + col("_steps")[axis]
                for axis, (name, coord) in enumerate(zip(cell_cols, point))
            }
        )
        .drop("_steps")
    )


def _explode_to_child_cells(probes: DataFrame, locations: DataFrame) -> DataFrame:
    """Replicate each probe to its non-empty child cells. ``locations`` must use the child grid."""
    parent_cols = {index: f"parent_{index}" for index in CELL}
    children = locations.select(CELL).distinct()
    children = children.withColumns(
        {name: floor(col(i) / SPLIT_FACTOR) for i, name in parent_cols.items()}
    )
    return probes.withColumnsRenamed(parent_cols).join(
        children, list(parent_cols.values())
    )


def _origin() -> list[Column]:
    return [col(name) for name in ORIGIN.values()]


def _corner(struct_col: str) -> list[Column]:
    return [col(f"{struct_col}.{axis}") for axis in AXES]


def _length(vector: Iterable[Column]) -> Column:
    return sqrt(reduce(operator.add, (coord * coord for coord in vector)))


def _distance(point_a: Sequence[Column], point_b: Sequence[Column]) -> Column:
    return _length(a - b for a, b in zip(point_a, point_b))


def _box_distance(*corners: Sequence[Column]) -> Column:
    """Return the minimum distance between two bounding boxes, given as low and high corners."""
    return _length(
        greatest(low - other_high, other_low - high, lit(0.0))
        for low, high, other_low, other_high in zip(*corners)
    )
