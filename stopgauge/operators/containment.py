"""Point-in-polygon and proximity joins between points and areas.

Areas are exploded into rings so that a distant exclave does not inflate a bounding box. Long rings are
split into horizontal strips so that a point is tested against about a hundred edges instead of thousands.
The strips are joined to the points on a grid, and the per-ring results are then aggregated by area.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_max,
    array_min,
    bool_or,
    col,
    collect_set,
    expr,
    lit,
    size,
    when,
)

from stopgauge.frames import COPIES_COLUMN, count_duplicates, with_column_no_pushdown
from stopgauge.functions.outlines import signed_area_sql
from stopgauge.functions.paths import (
    ON_BORDER,
    OUTSIDE,
    locate_point_in_ring,
    squared_distance_to_edge,
)
from stopgauge.operators.grid import BOX, BoxGrid

EDGES_PER_STRIP = 128


def ring_paths(areas: DataFrame) -> DataFrame:
    """Explode ``outline`` into one row per ring, with its ``part``, ``is_hole`` and path (``xs``, ``ys``).

    ``winding`` is 1 if the area lies to the left of the path and -1 if it lies to the right.
    """
    return (
        areas.selectExpr(
            "* EXCEPT (outline)", "posexplode_outer(outline) AS (part, rings)"
        )
        .selectExpr("* EXCEPT (rings)", "posexplode(rings) AS (ring_index, ring)")
        .selectExpr(
            "* EXCEPT (ring_index, ring)",
            "ring_index > 0 AS is_hole",
            f"sign({signed_area_sql('ring')}) * if(ring_index > 0, -1, 1) AS winding",
            "ring.x AS xs",
            "ring.y AS ys",
        )
    )


def path_edges(
    paths: DataFrame, output_col: str, xs: str = "xs", ys: str = "ys"
) -> DataFrame:
    """Explode each path into one row per edge, adding ``output_col`` as ``struct<x1, y1, x2, y2>``."""
    edge = f"named_struct('x1', {xs}[i - 1], 'y1', {ys}[i - 1], 'x2', {xs}[i], 'y2', {ys}[i])"
    indexed = paths.selectExpr("*", f"explode(sequence(1, size({xs}) - 1)) AS i")
    return indexed.selectExpr("* EXCEPT (i)", f"{edge} AS {output_col}")


def ring_strips(areas: DataFrame) -> DataFrame:
    """Split ``ring_paths`` into horizontal strips, each with an index (``strip``) and a bounding box.

    A strip's path keeps the edges that intersect the strip. Where vertices are skipped, the connecting
    edge lies entirely above or below the strip, like the edges it replaces.
    """
    # Each strip scans all edges of its ring, so very long rings use fewer, wider strips.
    strip_count = f"int(ceil(least(size(ys) / {EDGES_PER_STRIP}, sqrt(size(ys)))))"

    def boundary_y_sql(strip: str) -> str:
        interpolated = f"bottom + (top / strips - bottom / strips) * ({strip})"
        return f"CASE {strip} WHEN 0 THEN bottom WHEN strips THEN top ELSE least({interpolated}, top) END"

    strips = (
        ring_paths(areas)
        .selectExpr(
            "*",
            "array_min(ys) AS bottom",
            "array_max(ys) AS top",
            f"{strip_count} AS strips",
        )
        .selectExpr("*", "explode(sequence(0, strips - 1)) AS strip")
        .selectExpr(
            "*",
            f"{boundary_y_sql('strip')} AS south",
            f"{boundary_y_sql('strip + 1')} AS north",
        )
    )
    local_ys = "get(ys, i - 1), ys[i], get(ys, i + 1)"
    indices = f"filter(sequence(0, size(ys) - 1), i -> greatest({local_ys}) >= south AND least({local_ys}) <= north)"
    return (
        with_column_no_pushdown(
            strips, "kept", expr(f"if(strips = 1, NULL, {indices})")
        )
        .withColumns(
            {
                v: expr(f"coalesce(transform(kept, i -> {v}[i]), {v})")
                for v in ("xs", "ys")
            }
        )
        .drop("bottom", "top", "strips", "kept")
        .selectExpr("*", "array_min(xs) AS west", "array_max(xs) AS east")
    )


@dataclass(frozen=True)
class AreaIndex:
    """Spatial index of areas for ``locate``. ``in_pieces`` is true if any area has more than one strip."""

    grid: BoxGrid
    columns: tuple[str, ...]
    in_pieces: bool = True

    @classmethod
    def of(cls, areas: DataFrame, unit_m: float = 1.0) -> AreaIndex:
        """Build an index from rows with an ``outline`` and an optional duplicate count, ``copies``.

        The remaining columns are area attributes and must uniquely identify each area.
        ``unit_m`` is the approximate number of metres per coordinate unit and only affects performance.
        """
        columns = tuple(
            name for name in areas.columns if name not in ("outline", COPIES_COLUMN)
        )
        copies = col(COPIES_COLUMN) if COPIES_COLUMN in areas.columns else lit(1)
        strips = ring_strips(
            areas.select(*columns, copies.alias("area_copies"), "outline")
        )
        grid = BoxGrid.of(strips.drop("winding"), unit_m)
        return cls(
            grid,
            columns,
            not grid.boxes.filter("part > 0 OR is_hole OR strip > 0").isEmpty(),
        )

    def locate(self, points: DataFrame) -> DataFrame:
        """Join each distinct point row (``x``, ``y``) to every area that strictly contains it.

        A point can match any part of an area, excluding holes and borders. ``copies`` is the number of
        input row pairs that each output row represents.
        """
        point_columns = [name for name in points.columns if name != COPIES_COLUMN]
        candidates = self.grid.join_points(count_duplicates(points, *point_columns))
        matches = (
            with_column_no_pushdown(candidates, "side", locate_point_in_ring())
            .filter(col("side") != OUTSIDE)
            .withColumn(COPIES_COLUMN, col(COPIES_COLUMN) * col("area_copies"))
        )
        if not self.in_pieces:
            # No aggregation is needed, so avoid shuffling the pairs, which can be numerous where areas overlap.
            return matches.filter(col("side") != ON_BORDER).select(
                *point_columns, *self.columns, COPIES_COLUMN
            )
        exterior_parts, hole_parts = (
            collect_set(when(col("is_hole") == is_hole, col("part")))
            for is_hole in (False, True)
        )
        in_any_part = size(array_except(exterior_parts, hole_parts)) > 0
        on_border = bool_or(col("side") == ON_BORDER)
        return (
            matches.groupBy(*point_columns, *self.columns, COPIES_COLUMN)
            .agg((in_any_part & ~on_border).alias("contained"))
            .filter("contained")
            .drop("contained")
        )


def find_points_near_border(
    points: DataFrame, areas: DataFrame, distance: float
) -> DataFrame:
    """Join points (``x``, ``y``) to the areas whose border is within ``distance`` of them.

    Hole boundaries also count as borders. The result may contain duplicate pairs.
    """
    subpaths = (
        ring_paths(areas)
        .drop("part", "is_hole", "winding")
        .selectExpr(
            "*", f"explode(sequence(1, size(xs) - 1, {EDGES_PER_STRIP})) AS start"
        )
        .withColumns(
            {v: F.slice(v, "start", EDGES_PER_STRIP + 1) for v in ("xs", "ys")}
        )
        .drop("start")
    )
    lower_bounds = [array_min(v) - distance for v in ("xs", "ys")]
    upper_bounds = [array_max(v) + distance for v in ("xs", "ys")]
    candidates = BoxGrid.of(
        subpaths.withColumns(dict(zip(BOX, lower_bounds + upper_bounds)))
    ).join_points(points)
    # Most nearby paths are in range along their whole length, so checking their first edge is enough.
    start_in_range = (
        f"pow(xs[0] - x, 2) + pow(ys[0] - y, 2) < {float(distance) ** 2!r}D"
    )
    candidates = candidates.withColumns(
        {v: expr(f"if({start_in_range}, slice({v}, 1, 2), {v})") for v in ("xs", "ys")}
    )
    matches = path_edges(candidates, "edge").filter(
        squared_distance_to_edge("edge") <= distance**2
    )
    return matches.drop(*BOX, "xs", "ys", "edge")
