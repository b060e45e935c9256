"""Staging queries that cast and clean the raw tables. Values that fail to cast are reported and set to null.

All findings are published to ``target``, which defaults to the persistent namespace ``findings_RELATION``
in the session's warehouse directory.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from stopgauge.frames import repartition_for_parallelism
from stopgauge.operators import staging
from stopgauge.operators.zones import measure_zones
from stopgauge.plans import quality
from stopgauge.plans.findings import (
    UNREADABLE_GEOMETRIES,
    record_findings,
    record_staging_findings,
)
from stopgauge.plans.model import (
    CALENDAR,
    CALLS,
    ROUTES,
    STOPS,
    TRIPS,
    ZONES,
    ServiceModel,
)
from stopgauge.sources.namespace import Namespace
from stopgauge.sources.scratch import materialize
from stopgauge.sources.tables import ParquetFolder


def _get_findings_namespace(spark: SparkSession, relation: str) -> Namespace:
    return Namespace.in_warehouse(spark, f"findings_{relation}")


def _stage_and_record_findings(
    spark: SparkSession, data_dir: str, relation: str, target: Namespace | None
) -> DataFrame:
    model = ServiceModel.of_folder(spark, data_dir)
    record_staging_findings(
        model, target or _get_findings_namespace(spark, relation), [relation]
    )
    return model[relation]


def clean_stops(
    spark: SparkSession, data_dir: str, target: Namespace | None = None
) -> DataFrame:
    """Return boarding stops with numeric coordinates."""
    return _stage_and_record_findings(spark, data_dir, STOPS, target)


def clean_stop_times(
    spark: SparkSession, data_dir: str, target: Namespace | None = None
) -> DataFrame:
    """Return timed calls with departure times in seconds, without wrapping at midnight."""
    return _stage_and_record_findings(spark, data_dir, CALLS, target)


def clean_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return trips with their route, service and headsign."""
    return ServiceModel.of_folder(spark, data_dir)[TRIPS]


def classify_routes(
    spark: SparkSession, data_dir: str, target: Namespace | None = None
) -> DataFrame:
    """Classify each route as rail, bus or other."""
    return _stage_and_record_findings(spark, data_dir, ROUTES, target)


def service_frequency(
    spark: SparkSession, data_dir: str, target: Namespace | None = None
) -> DataFrame:
    """Return the number of days per week that each service runs."""
    return _stage_and_record_findings(spark, data_dir, CALENDAR, target)


def active_service_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the dates on which each service is listed as running."""
    return staging.active_service_dates(
        ParquetFolder(spark, data_dir)["calendar_dates"]
    )


def clean_zones(
    spark: SparkSession, data_dir: str, target: Namespace | None = None
) -> DataFrame:
    """Return valid neighbourhoods with the size, area and centroid of their geometries."""
    zones_df = repartition_for_parallelism(
        ServiceModel.of_folder(spark, data_dir)[ZONES]
    )
    measured_df = materialize(measure_zones(zones_df), "zones")
    unreadable_df = measured_df.filter(col("part_count").isNull()).select("buurtcode")
    record_findings(
        target or _get_findings_namespace(spark, ZONES),
        UNREADABLE_GEOMETRIES,
        unreadable_df,
    )
    return measured_df


def malformed_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return raw values that staging cannot cast, to help detect upstream format changes."""
    return quality.malformed_values(ServiceModel.of_folder(spark, data_dir))
