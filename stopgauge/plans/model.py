"""The ten warehouse relations and how each is derived from the raw tables."""

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from stopgauge.frames import Scope, prepare_skew_join
from stopgauge.operators import service, staging, zones
from stopgauge.operators.containment import AreaIndex
from stopgauge.session import map_concurrently
from stopgauge.sources.scratch import materialize
from stopgauge.sources.tables import ParquetFolder, TableSource

STOPS = "stg_stops"
CALLS = "stg_stop_times"
TRIPS = "stg_trips"
ROUTES = "stg_routes"
CALENDAR = "stg_calendar"
ZONES = "stg_buurten"
ASSIGNMENTS = "int_stop_buurt"
FACTS = "fct_departures"
STOP_SERVICE = "mart_service_level_by_stop"
ZONE_SERVICE = "mart_service_level_by_buurt"

STAGED = {
    STOPS: staging.STOPS,
    CALLS: staging.STOP_TIMES,
    TRIPS: staging.TRIPS,
    ROUTES: staging.ROUTES,
    CALENDAR: staging.CALENDAR,
    ZONES: staging.ZONES,
}

# Each derived table and its upstream dependencies, in topological order.
DERIVED = {
    ASSIGNMENTS: (STOPS, ZONES),
    FACTS: (CALLS, TRIPS, CALENDAR, ROUTES),
    STOP_SERVICE: (FACTS, STOPS),
    ZONE_SERVICE: (STOP_SERVICE, ASSIGNMENTS),
}

RELATIONS = (*STAGED, *DERIVED)

_BUILD_STAGES = ((ASSIGNMENTS, FACTS), (STOP_SERVICE,), (ZONE_SERVICE,))


def get_relation_and_dependants(relation: str) -> list[str]:
    """Return the relation and all its direct and transitive dependants."""
    if relation not in RELATIONS:
        raise ValueError(f"{relation!r} is none of {', '.join(RELATIONS)}")
    affected = [relation]
    for name, dependencies in DERIVED.items():
        if any(dependency in affected for dependency in dependencies):
            affected.append(name)
    return affected


def plan_build_stages(names: list[str]) -> list[list[str]]:
    """Group the derived tables in ``names`` into ordered stages whose tables can be built concurrently."""
    stages = [[name for name in stage if name in names] for stage in _BUILD_STAGES]
    return [stage for stage in stages if stage]


class ServiceModel:
    """The relations over one set of raw tables, looked up by name and planned lazily on first access.

    With a ``scope``, the raw tables hold multiple timetables and each is modelled independently.
    """

    def __init__(self, raw: TableSource, scope: Scope = ()) -> None:
        self.raw = raw
        self.scope = scope
        self._relations: dict[str, DataFrame] = {}
        self._given: set[str] = set()

    @classmethod
    def of_folder(cls, spark: SparkSession, folder: str) -> "ServiceModel":
        """Create a model from the raw Parquet tables in a folder."""
        return cls(ParquetFolder(spark, folder))

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._relations:
            self._relations[name] = self._plan(name)
        return self._relations[name]

    def __setitem__(self, name: str, df: DataFrame) -> None:
        """Override a relation, e.g. with a materialized copy. Relations already planned are unaffected."""
        self._relations[name] = df
        self._given.add(name)

    def materialize(self, *names: str) -> "ServiceModel":
        """Materialize the given derived tables to avoid recomputing them for each check or report."""

        def materialize_relation(name: str) -> None:
            self[name] = materialize(self[name], name)

        for stage in plan_build_stages(list(names)):
            map_concurrently(self[STOPS].sparkSession, materialize_relation, stage)
        return self

    @cached_property
    def rated_trips(self) -> DataFrame:
        """Trips with their route category and weekly frequency."""
        return service.rated_trips(
            self[TRIPS], self[CALENDAR], self[ROUTES], self.scope
        )

    @cached_property
    def departures(self) -> DataFrame:
        """Stop times that have a departure time, enriched with trip attributes."""
        return service.counted_departures(self[CALLS], self.rated_trips, self.scope)

    @cached_property
    def weekly(self) -> DataFrame:
        """Weekly departures per stop ID."""
        return service.weekly_departures(self.departures)

    @cached_property
    def weekly_by_stop_row(self) -> DataFrame:
        """Stop rows with their weekly departures. Avoids computing route counts, which are not needed here."""
        if self._given & {FACTS, STOP_SERVICE}:
            return self[STOP_SERVICE]
        return (
            self[STOPS]
            .join(prepare_skew_join(self.weekly), "stop_id", "left")
            .fillna(0, [service.WEEKLY_DEPARTURES_COLUMN])
        )

    @cached_property
    def zone_index(self) -> AreaIndex:
        """Spatial index of the zones for point-in-polygon lookups."""
        return zones.index_zones(self[ZONES])

    @cached_property
    def matches(self) -> DataFrame:
        """Stop-to-zone matches. Duplicates are collapsed into a count unless the assignments are already stored."""
        if ASSIGNMENTS in self._given:
            return self[ASSIGNMENTS]
        return zones.match_stops_to_zones(self[STOPS], self.zone_index)

    @cached_property
    def stop_codes(self) -> DataFrame:
        """Distinct pairs of stop ID and containing zone code."""
        return zones.stop_codes(self.matches)

    def _plan(self, name: str) -> DataFrame:
        if name == ASSIGNMENTS:
            return zones.assign_stops_to_zones(self[STOPS], self.zone_index)
        if name == FACTS:
            return service.departure_facts(self.departures, self.scope)
        if name == STOP_SERVICE:
            return service.service_by_stop(self[FACTS], self[STOPS], self.scope)
        if name == ZONE_SERVICE:
            aggregate = (
                service.service_by_zone_from_stored
                if ASSIGNMENTS in self._given
                else service.service_by_zone
            )
            return aggregate(self.weekly_by_stop_row, self.matches)
        return STAGED[name].apply(self.raw[STAGED[name].source], self.scope)
