"""Bounding boxes and great-circle distances for latitude/longitude coordinates."""

import math
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import asin, expr, sqrt

EARTH_RADIUS_M = 6_371_000.0
METRES_PER_DEGREE = math.radians(EARTH_RADIUS_M)


@dataclass(frozen=True)
class BoundingBox:
    """A bounding box in degrees, with inclusive bounds."""

    min_lat: float
    max_lat: float
    min_lon: float
    max_lon: float

    def __post_init__(self) -> None:
        if self.min_lat > self.max_lat or self.min_lon > self.max_lon:
            raise ValueError(f"{self} has a minimum above its maximum")

    def contains(self, *, lat: Column, lon: Column) -> Column:
        """Return whether the point lies in the box; never true if a coordinate is null."""
        return lat.between(self.min_lat, self.max_lat) & lon.between(
            self.min_lon, self.max_lon
        )


# Stop coordinates outside this box are treated as invalid.
NETHERLANDS = BoundingBox(min_lat=50.7, max_lat=53.6, min_lon=3.3, max_lon=7.3)

# Default extent of the regional report.
NOORD_HOLLAND = BoundingBox(min_lat=52.20, max_lat=52.85, min_lon=4.35, max_lon=5.35)


def great_circle_m(a: str, b: str) -> Column:
    """Return the haversine distance in metres between ``struct<lat, lon>`` columns, null if either is."""
    haversine = (
        f"pow(sin(radians({b}.lat - {a}.lat) / 2), 2)"
        f" + cos(radians({a}.lat)) * cos(radians({b}.lat))"
        f" * pow(sin(radians({b}.lon - {a}.lon) / 2), 2)"
    )
    return asin(sqrt(expr(haversine))) * (2 * EARTH_RADIUS_M)
