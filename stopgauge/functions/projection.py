"""Project WGS84 coordinates to the Dutch national grid (EPSG:28992) with Spark SQL expressions.

The method follows IOGP Guidance Note 7-2: geographic to geocentric coordinates, a
seven-parameter datum shift, back to geographic coordinates on the Bessel ellipsoid, then the
oblique stereographic projection. Longitude and latitude are always passed by keyword, because
swapping them raises no error and silently matches no zone.
"""

import math

from pyspark.sql import Column
from pyspark.sql.functions import expr

GRID_SRID = 28992

# Semi-major axis in metres and inverse flattening of the two ellipsoids.
WGS84 = (6378137.0, 298.257223563)
BESSEL_1841 = (6377397.155, 299.1528128)

# The shift from the grid's datum to WGS84, in the coordinate-frame convention.
TRANSLATION_M = (565.4171, 50.3319, 465.5524)
ROTATION_RAD = (1.9342e-6, -1.6677e-6, 9.1019e-6)
SCALE_CHANGE = 4.0725e-6

# The projection's origin, scale factor at the origin, and false easting and northing.
ORIGIN_LATITUDE = math.radians(52 + 9 / 60 + 22.178 / 3600)
ORIGIN_LONGITUDE = math.radians(5 + 23 / 60 + 15.5 / 3600)
ORIGIN_SCALE = 0.9999079
FALSE_ORIGIN = (155000.0, 463000.0)

# Each step computes named values from those of the previous step, ``p``. Inlined as one expression,
# the formula would repeat its subexpressions thousands of times.
_PROJECTION_STEPS = (
    {
        "sin_lat": "sin(radians(p.lat))",
        "cos_lat": "cos(radians(p.lat))",
        "lon": "radians(p.lon)",
        "radius": "{wgs_a} / sqrt(1 - {wgs_e2} * pow(sin(radians(p.lat)), 2))",
    },
    {
        "x": "p.radius * p.cos_lat * cos(p.lon) - {tx}",
        "y": "p.radius * p.cos_lat * sin(p.lon) - {ty}",
        "z": "p.radius * (1 - {wgs_e2}) * p.sin_lat - {tz}",
    },
    {
        "x": "(p.x - {rz} * p.y + {ry} * p.z) / {scale}",
        "y": "({rz} * p.x + p.y - {rx} * p.z) / {scale}",
        "z": "({rx} * p.y - {ry} * p.x + p.z) / {scale}",
    },
    {
        "sin_lat": "sin(atan2(p.z, (1 - {e2}) * sqrt(p.x * p.x + p.y * p.y)))",
        "east": "{n} * (atan2(p.y, p.x) - {lon0})",
    },
    {
        "isometric": "{n} * (atanh(p.sin_lat) - {e} * atanh({e} * p.sin_lat)) + {shift}",
        "east": "p.east",
    },
    {
        "x": "cos(p.east) / cosh(p.isometric)",
        "y": "sin(p.east) / cosh(p.isometric)",
        "z": "tanh(p.isometric)",
    },
    {
        "across": "p.y",
        "up": "p.z * {cos_chi0} - p.x * {sin_chi0}",
        "stretch": "try_divide({diameter}, 1 + p.z * {sin_chi0} + p.x * {cos_chi0})",
    },
    {
        "x": "{x0} + p.stretch * p.across",
        "y": "{y0} + p.stretch * p.up",
    },
)


def _eccentricity_squared(inverse_flattening: float) -> float:
    return (2 - 1 / inverse_flattening) / inverse_flattening


def _sql_constants() -> dict[str, str]:
    """Return the constants used in ``_PROJECTION_STEPS`` as SQL double literals."""
    e2 = _eccentricity_squared(BESSEL_1841[1])
    e = math.sqrt(e2)
    sin_lat0 = math.sin(ORIGIN_LATITUDE)
    n = math.sqrt(1 + e2 * math.cos(ORIGIN_LATITUDE) ** 4 / (1 - e2))
    sin_chi0 = sin_lat0 / n
    radius = BESSEL_1841[0] * math.sqrt(1 - e2) / (1 - e2 * sin_lat0**2)
    constants = {
        "wgs_a": WGS84[0],
        "wgs_e2": _eccentricity_squared(WGS84[1]),
        **dict(zip(("tx", "ty", "tz"), TRANSLATION_M)),
        **dict(zip(("rx", "ry", "rz"), ROTATION_RAD)),
        **dict(zip(("x0", "y0"), FALSE_ORIGIN)),
        "scale": 1 + SCALE_CHANGE,
        "e": e,
        "e2": e2,
        "n": n,
        "lon0": ORIGIN_LONGITUDE,
        "shift": math.atanh(sin_chi0)
        - n * (math.atanh(sin_lat0) - e * math.atanh(e * sin_lat0)),
        "sin_chi0": sin_chi0,
        "cos_chi0": math.sqrt(1 - sin_chi0**2),
        "diameter": 2 * radius * ORIGIN_SCALE,
    }
    return {name: f"({value!r}D)" for name, value in constants.items()}


def projection_steps(*, lon: str, lat: str) -> list[dict[str, str]]:
    """Return the named SQL expressions for each step of projecting ``lon``, ``lat`` to ``x``, ``y``.

    Each step references the previous step's output as ``p``.
    The results are null if a coordinate is null or out of range.
    """
    constants = _sql_constants()
    range_check = {
        "lon": f"if(abs({lon}) <= 180, {lon}, NULL)",
        "lat": f"if(abs({lat}) <= 90, {lat}, NULL)",
    }
    steps = [
        {name: sql.format(**constants) for name, sql in step.items()}
        for step in _PROJECTION_STEPS
    ]
    return [range_check, *steps]


def project_geometry(geometry: str) -> Column:
    """Project each vertex of a WGS84 geometry (x is longitude) to the national grid."""
    ring_sql = "ring"
    for step in projection_steps(lon="p.x", lat="p.y"):
        fields = ", ".join(f"'{name}', {sql}" for name, sql in step.items())
        ring_sql = f"transform({ring_sql}, p -> named_struct({fields}))"
    return expr(f"transform({geometry}, part -> transform(part, ring -> {ring_sql}))")
