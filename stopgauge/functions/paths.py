"""Spatial predicates on a *path*: a vertex sequence stored in the array columns ``xs`` and ``ys``.

Edge ``i`` runs from vertex ``i - 1`` to vertex ``i``. The query point is in the columns ``x`` and ``y``.
Flat arrays of doubles are several times cheaper to copy and shuffle than arrays of structs.
"""

from pyspark.sql import Column
from pyspark.sql.functions import expr

INSIDE, ON_BORDER, OUTSIDE = -1, 0, 1

# Multiplier that splits a double into high and low parts whose products are exact (Dekker, 1971).
_SPLITTER = f"{2**27 + 1}D"

# The direction vector of edge ``i``, and the vector from its start to the query point.
_RUN = "(xs[i] - xs[i - 1])"
_RISE = "(ys[i] - ys[i - 1])"
_DX, _DY = "(x - xs[i - 1])", "(y - ys[i - 1])"


def _rounding_error_sql(a: str, b: str) -> str:
    """Return SQL for the rounding error of ``a * b``: the exact product minus the rounded one."""
    a_high, b_high = (
        f"({_SPLITTER} * {v} - ({_SPLITTER} * {v} - {v}))" for v in (a, b)
    )
    a_low = f"({a} - {a_high})"
    b_low = f"({b} - {b_high})"
    return (
        f"({a_high} * {b_high} - {a} * {b} + {a_high} * {b_low} + {a_low} * {b_high}"
        f" + {a_low} * {b_low})"
    )


def _orientation_sql() -> str:
    """Return SQL for the point's orientation to edge ``i``: 1 if left, -1 if right, 0 if collinear.

    Unequal rounded products have the same order as the exact ones, and ties are broken by their
    rounding errors. The result is therefore exact whenever the coordinate differences are, which
    holds for coordinates within a factor of two of each other.
    """
    differences = (
        f"named_struct('run', {_RUN}, 'rise', {_RISE}, 'dx', {_DX}, 'dy', {_DY})"
    )
    tiebreaker = f"{_rounding_error_sql('d.run', 'd.dy')} - {_rounding_error_sql('d.rise', 'd.dx')}"
    cross_product = (
        f"if(d.run * d.dy = d.rise * d.dx, {tiebreaker}, d.run * d.dy - d.rise * d.dx)"
    )
    return (
        f"transform(array({differences}), d -> int(sign(nanvl({cross_product}, 0D))))"
    )


def locate_point_in_ring() -> Column:
    """Classify the point as ``INSIDE``, ``ON_BORDER`` or ``OUTSIDE`` a ring by ray casting.

    The path must have exactly the ring's edges at the point's y coordinate; elsewhere it may differ.
    Each edge crossed by an eastward ray flips the sign, and an edge containing the point zeroes it.
    """
    return expr(f"""aggregate(sequence(1, size(ys) - 1), {OUTSIDE}, (side, i) -> CASE
        WHEN if(ys[i] > y, ys[i - 1] > y, ys[i] < y AND ys[i - 1] < y) THEN side
        WHEN xs[i] < x AND xs[i - 1] < x THEN side
        WHEN xs[i] > x AND xs[i - 1] > x THEN if(ys[i] > y OR ys[i - 1] > y, -side, side)
        ELSE side * transform({_orientation_sql()}, turn ->
            CASE WHEN ys[i] > y THEN -turn WHEN ys[i - 1] > y THEN turn ELSE abs(turn) END)[0]
    END)""")


def squared_distance_to_edge(edge: str) -> Column:
    """Return the squared distance from the point to an edge, given as ``struct<x1, y1, x2, y2>``."""
    run = f"({edge}.x2 - {edge}.x1)"
    rise = f"({edge}.y2 - {edge}.y1)"
    dx, dy = f"(x - {edge}.x1)", f"(y - {edge}.y1)"
    squared_length = f"({run} * {run} + {rise} * {rise})"
    dot_product = f"({dx} * {run} + {dy} * {rise})"
    cross_product = f"({dy} * {run} - {dx} * {rise})"
    return expr(f"""CASE
        WHEN {dot_product} <= 0 THEN pow({dx}, 2) + pow({dy}, 2)
        WHEN {dot_product} >= {squared_length} THEN pow(x - {edge}.x2, 2) + pow(y - {edge}.y2, 2)
        ELSE pow({cross_product}, 2) / {squared_length}
    END""")


def interpolate_x_at_y(edge: str, y: str) -> Column:
    """Interpolate the x coordinate at ``y`` on a non-horizontal edge (``struct<x1, y1, x2, y2>``)."""
    return expr(
        f"{edge}.x1 + ({edge}.x2 - {edge}.x1) * try_divide({y} - {edge}.y1, {edge}.y2 - {edge}.y1)"
    )
