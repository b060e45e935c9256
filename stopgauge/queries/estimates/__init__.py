"""Queries that use approximate sketches or machine learning models."""

import logging

from pyspark.sql import DataFrame, SparkSession

from stopgauge.operators import learning, sketches
from stopgauge.plans.model import CALLS, STOPS, TRIPS, ZONES, ServiceModel
from stopgauge.queries.zones import departures_per_1000_residents, zone_hourly_profile
from stopgauge.sources.schemas import FEED_TABLES
from stopgauge.sources.tables import ParquetFolder

log = logging.getLogger(__name__)


def approx_trips_by_area(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct trips serving each neighbourhood, district and municipality."""
    model = ServiceModel.of_folder(spark, data_dir)
    return sketches.approx_trips_by_area(model[CALLS], model.matches)


def approx_operating_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the start, median and end time of service at each stop, ignoring outliers."""
    return sketches.approx_operating_hours(
        ServiceModel.of_folder(spark, data_dir)[CALLS]
    )


def expected_zone_service(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each neighbourhood's service level with the level expected for its population and area."""
    zones = ServiceModel.of_folder(spark, data_dir)[ZONES]
    return learning.expected_zone_service(
        departures_per_1000_residents(spark, data_dir), zones
    )


def cluster_zone_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the neighbourhoods into four service types by their hourly departure profiles."""
    return learning.cluster_zone_profiles(zone_hourly_profile(spark, data_dir))
