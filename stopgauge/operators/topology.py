"""Spatial relationships between zones: shared borders and overlaps."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr

from stopgauge.functions.paths import interpolate_x_at_y
from stopgauge.operators.containment import path_edges, ring_paths, ring_strips
from stopgauge.operators.grid import BoxGrid
from stopgauge.operators.zones import decode_distinct_outlines

MIN_OVERLAP_M2 = 1.0

_PAIR_KEY = ("buurtcode_a", "buurtcode_b")


def zone_neighbours(zones: DataFrame) -> DataFrame:
    """Return pairs of adjacent zones with the count and total length of their shared segments.

    Adjacent zones share the vertices of their common border, so this is an equi-join on segments.
    Rows with the same code are treated as one zone.
    """
    endpoint_cols = ["x1", "y1", "x2", "y2"]
    is_ordered = "(x1 < x2 OR (x1 = x2 AND y1 < y2))"
    ordered_endpoints = [
        f"if({is_ordered}, {name}, {endpoint_cols[i - 2]}) AS {name}"
        for i, name in enumerate(endpoint_cols)
    ]
    outlines = decode_distinct_outlines(zones.dropna(subset="buurtcode"), "buurtcode")
    segments = (
        path_edges(ring_paths(outlines), "edge")
        .select("buurtcode", "edge.*")
        .filter("x1 != x2 OR y1 != y2")
        .selectExpr("buurtcode", *ordered_endpoints)
        .distinct()
    )
    left, right = (segments.withColumnRenamed("buurtcode", name) for name in _PAIR_KEY)
    return (
        left.join(right.hint("merge"), endpoint_cols)
        .filter("buurtcode_a < buurtcode_b")
        .groupBy(*_PAIR_KEY)
        .agg(
            count("*").alias("shared_segments"),
            expr("sum(hypot(x2 - x1, y2 - y1))").alias("border_m"),
        )
    )


def overlapping_zones(zones: DataFrame, min_area: float = MIN_OVERLAP_M2) -> DataFrame:
    """Return pairs of zones that overlap by more than ``min_area``, with their intersection area.

    No polygon clipping is needed. On any horizontal scanline, the intersection of two polygons has
    length ``-1/2 * sum(s * t * |u - v|)`` over their crossings ``u`` and ``v``, where the signs ``s``
    and ``t`` indicate whether the line enters or exits. Integrating over y gives one term per pair of
    edges with overlapping y-ranges. Shared borders cancel out and need no special handling.
    """
    outlines = decode_distinct_outlines(zones.dropna(subset="buurtcode"), "buurtcode")
    strip_pairs = (
        BoxGrid.of(ring_strips(outlines.select("buurtcode", "shape", "outline")))
        .touching_pairs()
        .filter(
            "a.buurtcode < b.buurtcode OR (a.buurtcode > b.buurtcode AND a.cell_size < b.cell_size)"
        )
        .selectExpr(
            "least(a.buurtcode, b.buurtcode) AS buurtcode_a",
            "greatest(a.buurtcode, b.buurtcode) AS buurtcode_b",
            "if(a.buurtcode < b.buurtcode, a.shape || b.shape, b.shape || a.shape) AS shapes",
            "a.winding * b.winding AS winding",
            "greatest(a.south, b.south) AS south",
            "least(a.north, b.north) AS north",
            "a",
            "b",
        )
    )
    edge_pairs = _edges_in_y_range(_edges_in_y_range(strip_pairs, "a", "e"), "b", "f")
    dx_south, dx_north = (
        interpolate_x_at_y("e", y) - interpolate_x_at_y("f", y)
        for y in ("south", "north")
    )
    mean_abs_dx = """if(below * above >= 0, abs(below + above),
        (below * below + above * above) / abs(below - above)) / 2"""
    area_term = f"-winding * sign(e.y2 - e.y1) * sign(f.y2 - f.y1) * (north - south) * {mean_abs_dx} / 2"
    return (
        edge_pairs.withColumns({"below": dx_south, "above": dx_north})
        .groupBy(*_PAIR_KEY, "shapes")
        .agg(expr(f"sum({area_term}) AS overlap_m2"))
        .filter(col("overlap_m2") > min_area)
        .groupBy(*_PAIR_KEY)
        .agg(F.max("overlap_m2").alias("overlap_m2"))
    )


def _edges_in_y_range(df: DataFrame, strip_col: str, edge_col: str) -> DataFrame:
    """Explode a strip into edges, clamp ``south`` and ``north`` to each edge and drop empty ranges."""
    clamped_bounds = {
        "south": expr(f"greatest(south, least({edge_col}.y1, {edge_col}.y2))"),
        "north": expr(f"least(north, greatest({edge_col}.y1, {edge_col}.y2))"),
    }
    edges = path_edges(df, edge_col, f"{strip_col}.xs", f"{strip_col}.ys")
    return edges.withColumns(clamped_bounds).filter("south < north")
