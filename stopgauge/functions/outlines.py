"""Constructors and measurements for multipolygons stored as nested arrays.

A geometry is an array of polygons (parts), a polygon an array of rings and a ring a closed array of
``struct<x, y>`` vertices. A polygon's first ring is its exterior; the others are holes. A null
geometry is unparseable, and one without polygons is empty.

Functions ending in ``_sql`` take and return SQL text, so that they can be nested inside lambdas.
"""

from pyspark.sql import Column
from pyspark.sql.functions import array, array_size, expr, struct
from pyspark.sql.types import ArrayType, DoubleType, StructField, StructType

VERTEX_TYPE = StructType(
    [StructField("x", DoubleType()), StructField("y", DoubleType())]
)
MULTIPOLYGON_TYPE = ArrayType(ArrayType(ArrayType(VERTEX_TYPE)))

MIN_RING_VERTICES = 4


def point(*, x: Column, y: Column) -> Column:
    """Build a vertex struct. For geographic coordinates, x is the longitude."""
    return struct(x.alias("x"), y.alias("y"))


def square(*, x: Column, y: Column, half_width: float) -> Column:
    """Build a square geometry around a centre, anticlockwise from its south-west corner."""
    corners = [(-1, -1), (1, -1), (1, 1), (-1, 1), (-1, -1)]
    ring = [point(x=x + dx * half_width, y=y + dy * half_width) for dx, dy in corners]
    return array(array(array(*ring)))


def geometry_counts(geometry: str) -> list[Column]:
    """Return ``part_count``, ``hole_count`` and ``vertex_count`` columns, counting closing vertices."""
    return [
        array_size(geometry).alias("part_count"),
        expr(
            f"aggregate({geometry}, 0, (n, part) -> n + size(part) - 1) AS hole_count"
        ),
        expr(
            f"aggregate(flatten({geometry}), 0, (n, ring) -> n + size(ring)) AS vertex_count"
        ),
    ]


def _shoelace_terms_sql(ring: str) -> str:
    """Return SQL for twice the signed area of each triangle (first, previous, current vertex).

    Using the ring's first vertex as the origin keeps the products small, which preserves precision.
    """
    return f"""transform({ring}, (v, i) -> if(i = 0, 0D,
        ({ring}[i - 1].x - {ring}[0].x) * (v.y - {ring}[0].y)
        - ({ring}[i - 1].y - {ring}[0].y) * (v.x - {ring}[0].x)))"""


def _array_sum_sql(values: str) -> str:
    return f"aggregate({values}, 0D, (total, term) -> total + term)"


def signed_area_sql(ring: str) -> str:
    """Return SQL for a ring's signed area: positive if anticlockwise, negative if clockwise."""
    return f"{_array_sum_sql(_shoelace_terms_sql(ring))} / 2"


def area_and_centroid(geometry: str) -> Column:
    """Compute the area (exteriors minus holes) and centroid as ``struct<area, x, y>``.

    Rings may have either winding order. The centroid is null when the area is 0.
    """

    def moment_sql(axis: str) -> str:
        coord_sum = (
            f"(ring[0].{axis} + ring[greatest(i - 1, 0)].{axis} + ring[i].{axis})"
        )
        return f"{_array_sum_sql(f'transform(triangles, (doubled, i) -> doubled * {coord_sum})')} / 6"

    ring_moments = f"""flatten(transform({geometry}, part -> transform(part, (ring, position) ->
        transform(array({_shoelace_terms_sql("ring")}), triangles -> named_struct(
            'role', if(position = 0, 1, -1),
            'area', {_array_sum_sql("triangles")} / 2,
            'x', {moment_sql("x")},
            'y', {moment_sql("y")}))[0])))"""
    return expr(f"""aggregate(
        {ring_moments},
        named_struct('area', 0D, 'x', 0D, 'y', 0D),
        (mass, r) -> named_struct(
            'area', mass.area + r.role * abs(r.area),
            'x', mass.x + r.role * sign(r.area) * r.x,
            'y', mass.y + r.role * sign(r.area) * r.y),
        mass -> named_struct(
            'area', mass.area,
            'x', try_divide(mass.x, mass.area),
            'y', try_divide(mass.y, mass.area)))""")
