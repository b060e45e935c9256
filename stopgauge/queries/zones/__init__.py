"""Reports on neighbourhoods, their parent areas and planner-defined study areas."""

from pyspark.sql import DataFrame, SparkSession

from stopgauge.frames import prepare_skew_join, repartition_for_parallelism
from stopgauge.operators import zone_reports
from stopgauge.operators.staging import clean_zones
from stopgauge.operators.zones import (
    index_zones,
    match_stops_to_zones,
    stop_codes,
    filter_valid_areas,
)
from stopgauge.plans.model import (
    CALENDAR,
    CALLS,
    STOPS,
    TRIPS,
    ZONE_SERVICE,
    ZONES,
    ServiceModel,
)
from stopgauge.sources.geopackage import LayerScan


def service_by_area_level(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up residents, stops and departures to district, municipality and country level."""
    model = ServiceModel.of_folder(spark, data_dir)
    return zone_reports.service_by_area_level(model[ZONES], model[ZONE_SERVICE])


def departures_per_1000_residents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return weekly departures per 1,000 residents for each neighbourhood, including those with no stops."""
    model = ServiceModel.of_folder(spark, data_dir)
    return zone_reports.departures_per_1000_residents(model[ZONES], model[ZONE_SERVICE])


def service_inequality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how unevenly service is distributed across each municipality's residents."""
    return zone_reports.service_inequality(
        departures_per_1000_residents(spark, data_dir)
    )


def unserved_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group adjacent neighbourhoods with no service into regions and report their population."""
    zones_df = ServiceModel.of_folder(spark, data_dir)[ZONES]
    return zone_reports.find_unserved_regions(
        zones_df, departures_per_1000_residents(spark, data_dir)
    )


def top_stops_by_municipality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five best-served stops in each municipality."""
    model = ServiceModel.of_folder(spark, data_dir)
    municipality_stops_df = stop_codes(model.matches, "gemeentecode")
    return zone_reports.top_stops(municipality_stops_df, model.weekly, "gemeentecode")


def zone_mode_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each neighbourhood's departures by mode (rail, bus, other) and the routes that serve it."""
    model = ServiceModel.of_folder(spark, data_dir)
    return zone_reports.zone_mode_split(model.departures, model.stop_codes)


def zone_hourly_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distribution of each neighbourhood's departures by hour of day."""
    model = ServiceModel.of_folder(spark, data_dir)
    return zone_reports.zone_hourly_profile(model.departures, model.stop_codes)


def zone_trips_per_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the weekly vehicle journeys serving each neighbourhood, regardless of how often they stop in it."""
    model = ServiceModel.of_folder(spark, data_dir)
    journeys_df = zone_reports.journeys_per_trip(model.rated_trips)
    return zone_reports.zone_trips_per_week(model[CALLS], journeys_df, model.stop_codes)


def service_by_study_area(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate stops and weekly departures within each planner-defined study area."""
    model = ServiceModel.of_folder(spark, data_dir)
    areas_df = filter_valid_areas(repartition_for_parallelism(model.raw["study_areas"]))
    return zone_reports.service_by_study_area(areas_df, model[STOPS], model.weekly)


def boundary_crosswalk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a crosswalk of stops and departures from the previous to the current neighbourhood boundaries."""
    model = ServiceModel.of_folder(spark, data_dir)
    previous_zones_df = LayerScan(model.raw["boundary_files"]).features
    previous_matches_df = match_stops_to_zones(
        model[STOPS], index_zones(clean_zones(previous_zones_df))
    )
    return zone_reports.build_boundary_crosswalk(
        model[STOPS], model.weekly, stop_codes(previous_matches_df), model.stop_codes
    )
