"""Data quality checks on the warehouse, and reconciliation against the legacy report."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from stopgauge.frames import union_all
from stopgauge.operators import audit, zones
from stopgauge.operators.service import WEEKLY_DEPARTURES_COLUMN
from stopgauge.plans import quality
from stopgauge.plans.model import (
    CALENDAR,
    CALLS,
    DERIVED,
    FACTS,
    ROUTES,
    STOP_SERVICE,
    STOPS,
    TRIPS,
    ZONE_SERVICE,
    ZONES,
    ServiceModel,
)
from stopgauge.sources.namespace import Namespace
from stopgauge.sources.tables import ParquetFolder

# The column that identifies a failing row in each relation.
ROW_ID_COLUMNS = {
    STOPS: "stop_id",
    CALLS: "trip_id",
    CALENDAR: "service_id",
    ZONES: "buurtcode",
    FACTS: "stop_id",
    ZONE_SERVICE: "buurtcode",
}


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the failure count for each declared check."""
    return quality.build_quality_report(
        ServiceModel.of_folder(spark, data_dir).materialize(*DERIVED)
    )


def check_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return timed calls with a null trip or stop ID, one row per null column."""
    model = ServiceModel.of_folder(spark, data_dir)
    return union_all(
        check.violations(model).select(lit(check.column).alias("column_name"), "*")
        for check in quality.get_checks_by_type(quality.NotNull)
        if check.relation == CALLS
    )


def check_unique(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return duplicate keys in columns that are declared unique."""
    model = ServiceModel.of_folder(spark, data_dir)
    return union_all(
        check.violations(model).select(lit(check.relation).alias("relation"), "*")
        for check in quality.get_checks_by_type(quality.Unique)
    )


def check_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return values outside their declared range, with their row IDs."""
    model = ServiceModel.of_folder(spark, data_dir)
    return union_all(
        check.violations(model).select(
            *check.labels(),
            col(ROW_ID_COLUMNS[check.relation]).alias("row_id"),
            col(check.column).cast("double").alias("value"),
        )
        for check in quality.get_checks_by_type(quality.AcceptedRange)
    ).drop("check_name")


def check_relationships(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return foreign keys with no matching trip, service, route or boarding stop."""
    model = ServiceModel.of_folder(spark, data_dir)
    return union_all(
        check.violations(model).select(*check.labels(), "*")
        for check in quality.TIMETABLE_REFERENCES
    ).drop("check_name")


def unassigned_stops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return stops that match no neighbourhood, with the reason and the departures excluded as a result."""
    model = ServiceModel.of_folder(spark, data_dir)
    return zones.find_unassigned_stops(model.weekly_by_stop_row, model.raw["buurten"])


def weekly_rate_bias(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each stop's weekly departure rate with its true average over the whole timetable."""
    model = ServiceModel.of_folder(spark, data_dir)
    return audit.weekly_rate_bias(model.departures, model.raw["calendar_dates"])


def route_count_bias(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of routes per stop that the stop report fails to count."""
    return audit.route_count_bias(ServiceModel.of_folder(spark, data_dir).departures)


def call_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the raw calls that reach the neighbourhood report and those dropped at each step."""
    model = ServiceModel.of_folder(spark, data_dir)
    staged_dfs = [model[name] for name in (TRIPS, CALENDAR, ROUTES, STOPS)]
    return audit.call_funnel(model.raw["stop_times"], *staged_dfs, model.matches)
