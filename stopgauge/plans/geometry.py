"""Jobs that store geometry in a canonical format: WKB in grid coordinates."""

from pyspark.sql import DataFrame

from stopgauge.functions.wkb import from_wkb, to_wkb
from stopgauge.operators.zones import filter_valid_areas, with_grid_geometry
from stopgauge.sources.namespace import Namespace

PROJECTED_AREAS = "projected_study_areas"
ENCODED_ZONES = "encoded_buurten"


def store_projected_areas(areas: DataFrame, target: Namespace) -> DataFrame:
    """Publish the valid WKT areas with a ``geometry`` column in grid coordinates, and return the table."""
    target.replace(PROJECTED_AREAS, with_grid_geometry(filter_valid_areas(areas)))
    return target[PROJECTED_AREAS]


def store_encoded_zones(zones: DataFrame, target: Namespace) -> DataFrame:
    """Publish the zones with each geometry encoded as a little-endian MultiPolygon, or null if unreadable."""
    geometry = to_wkb(from_wkb("geometry"), always_multi=True)
    target.replace(ENCODED_ZONES, zones.withColumn("geometry", geometry))
    return target[ENCODED_ZONES]
