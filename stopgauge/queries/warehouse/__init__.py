"""Derived warehouse tables and the jobs that build the warehouse."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stopgauge.operators import service
from stopgauge.plans import quarantine
from stopgauge.plans.model import (
    ASSIGNMENTS,
    CALENDAR,
    CALLS,
    FACTS,
    RELATIONS,
    ROUTES,
    STOP_SERVICE,
    TRIPS,
    ZONE_SERVICE,
    ServiceModel,
)
from stopgauge.sources.namespace import Namespace
from stopgauge.sources.tables import ParquetFolder


def scheduled_departures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every timed call with its route, route category and weekly rate."""
    model = ServiceModel.of_folder(spark, data_dir)
    return service.scheduled_departures(
        model[CALLS], model[TRIPS], model[CALENDAR], model[ROUTES]
    )


def departure_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return departures per service day and per week, grouped by stop, service and route category."""
    return ServiceModel.of_folder(spark, data_dir)[FACTS]


def service_by_stop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return weekly departures for each boarding stop."""
    return ServiceModel.of_folder(spark, data_dir)[STOP_SERVICE]


def assign_stops_to_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each boarding stop to every neighbourhood that contains it."""
    return ServiceModel.of_folder(spark, data_dir)[ASSIGNMENTS]


def service_by_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate stops and weekly departures for each neighbourhood with at least one stop."""
    return ServiceModel.of_folder(spark, data_dir)[ZONE_SERVICE]


def build_with_quarantine(
    spark: SparkSession, data_dir: str, target: Namespace | None = None
) -> DataFrame:
    """Quarantine invalid rows, build from the rest, and report each relation's row count and exclusions.

    Pass a ``target`` to persist the tables and findings after the Spark application ends.
    """
    raw_tables = ParquetFolder(spark, data_dir, extra_columns=True)
    return quarantine.build_with_quarantine(
        raw_tables, target or Namespace.scratch(spark, "warehouse")
    )
