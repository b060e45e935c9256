"""Queries on coordinates, outlines and the spatial relationships of stops and zones."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import octet_length, sha2

from stopgauge.frames import repartition_for_parallelism
from stopgauge.operators import topology, zones
from stopgauge.plans import geometry
from stopgauge.plans.model import STOPS, ZONES, ServiceModel
from stopgauge.sources.namespace import Namespace
from stopgauge.sources.tables import ParquetFolder


def project_stops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project each boarding stop's coordinates onto the national grid."""
    projected = zones.project_stops(ServiceModel.of_folder(spark, data_dir)[STOPS])
    return projected.select("stop_id", "stop_longitude", "stop_latitude", "x", "y")


def parse_area_outlines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each study area's WKT outline, and return its validity and, if valid, its size and bounds."""
    areas = repartition_for_parallelism(
        ParquetFolder(spark, data_dir)["study_areas"].drop("area_name")
    )
    return zones.describe_areas(zones.parse_areas(areas))


def project_area_outlines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the study areas as WKB on the national grid, and return every vertex of the stored geometries."""
    areas = repartition_for_parallelism(ParquetFolder(spark, data_dir)["study_areas"])
    projected_areas = geometry.store_projected_areas(
        areas, Namespace.scratch(spark, "geometry")
    )
    return zones.explode_outline_vertices(
        zones.with_outline(projected_areas.select("area_id", "geometry"))
    )


def encode_zone_geometry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store each zone as a little-endian MultiPolygon, and return its byte size and SHA-256 digest."""
    raw_zones = ParquetFolder(spark, data_dir)["buurten"]
    return geometry.store_encoded_zones(
        raw_zones, Namespace.scratch(spark, "geometry")
    ).select(
        "buurtcode",
        octet_length("geometry").alias("wkb_bytes"),
        sha2("geometry", 256).alias("wkb_sha256"),
    )


def zone_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return adjacent neighbourhoods and the length of their shared border in metres."""
    return topology.zone_neighbours(ServiceModel.of_folder(spark, data_dir)[ZONES])


def overlapping_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return overlapping neighbourhoods, where a stop in the overlap would be double-counted."""
    return topology.overlapping_zones(ServiceModel.of_folder(spark, data_dir)[ZONES])
