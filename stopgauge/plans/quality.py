"""Data quality checks for the warehouse, and the reports that evaluate them."""

from collections.abc import Iterable
from dataclasses import dataclass
from itertools import groupby
from typing import ClassVar, TypeVar

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count_if, inline, lit, struct, zeroifnull

from stopgauge.frames import union_all
from stopgauge.functions.parsing import SECONDS_PER_HOUR
from stopgauge.functions.sphere import NETHERLANDS
from stopgauge.operators import checks
from stopgauge.operators.service import WEEKLY_DEPARTURES_COLUMN
from stopgauge.plans.model import (
    ASSIGNMENTS,
    CALENDAR,
    CALLS,
    FACTS,
    ROUTES,
    STAGED,
    STOP_SERVICE,
    STOPS,
    TRIPS,
    ZONE_SERVICE,
    ZONES,
    ServiceModel,
)
from stopgauge.sources.schemas import POPULATION

# Night services run past 24:00:00, but none past 30:00:00.
LATEST_DEPARTURE_S = 30 * SECONDS_PER_HOUR

# Expected upper bound for the resident, stop or departure count in a single row.
MAX_PLAUSIBLE_COUNT = 100_000

CHECK_KEY = ("relation", "column_name", "check_name")


@dataclass(frozen=True)
class Check:
    """A data quality constraint on one column of a relation."""

    name: ClassVar[str]
    relation: str
    column: str

    def violations(self, model: ServiceModel) -> DataFrame:
        raise NotImplementedError

    def failures(self) -> Column:
        """Return the number of failures that each row of ``violations`` represents."""
        return lit(1)

    def labels(self) -> list[Column]:
        values = (self.relation, self.column, self.name)
        return [lit(value).alias(label) for label, value in zip(CHECK_KEY, values)]


@dataclass(frozen=True)
class RowCheck(Check):
    """A row-level check. Several of these can be evaluated in a single scan."""

    def offends(self) -> Column:
        raise NotImplementedError


@dataclass(frozen=True)
class NotNull(RowCheck):
    name = "not_null"

    def violations(self, model: ServiceModel) -> DataFrame:
        return checks.check_not_null(model[self.relation], self.column)

    def offends(self) -> Column:
        return col(self.column).isNull()


@dataclass(frozen=True)
class AcceptedRange(RowCheck):
    name = "accepted_range"
    low: float
    high: float

    def violations(self, model: ServiceModel) -> DataFrame:
        return checks.check_range(
            model[self.relation], self.column, self.low, self.high
        )

    def offends(self) -> Column:
        return checks.is_out_of_range(self.column, self.low, self.high)


@dataclass(frozen=True)
class Unique(Check):
    name = "unique"

    def violations(self, model: ServiceModel) -> DataFrame:
        return checks.check_unique(model[self.relation], self.column, model.scope)


@dataclass(frozen=True)
class Relationship(Check):
    name = "relationships"
    parent: str

    def violations(self, model: ServiceModel) -> DataFrame:
        child = model[self.relation]
        parent = model[self.parent]
        return checks.check_relationships(
            child, self.column, parent, self.column, model.scope
        )

    def failures(self) -> Column:
        return col("child_rows")


@dataclass(frozen=True)
class TotalsMatch(Check):
    name = "rollup_reconciles"
    parent: str

    def violations(self, model: ServiceModel) -> DataFrame:
        child = model[self.relation]
        parent = model[self.parent]
        return checks.check_rollup(
            child, self.column, parent, self.column, scope=model.scope
        )


CHECKS = (
    NotNull(STOPS, "stop_id"),
    Unique(STOPS, "stop_id"),
    NotNull(STOPS, "stop_latitude"),
    AcceptedRange(STOPS, "stop_latitude", NETHERLANDS.min_lat, NETHERLANDS.max_lat),
    NotNull(STOPS, "stop_longitude"),
    AcceptedRange(STOPS, "stop_longitude", NETHERLANDS.min_lon, NETHERLANDS.max_lon),
    NotNull(CALLS, "trip_id"),
    Relationship(CALLS, "trip_id", parent=TRIPS),
    NotNull(CALLS, "stop_id"),
    AcceptedRange(CALLS, "departure_seconds", 0, LATEST_DEPARTURE_S),
    NotNull(TRIPS, "trip_id"),
    Unique(TRIPS, "trip_id"),
    NotNull(TRIPS, "service_id"),
    Relationship(TRIPS, "service_id", parent=CALENDAR),
    NotNull(CALENDAR, "service_id"),
    Unique(CALENDAR, "service_id"),
    AcceptedRange(CALENDAR, "days_per_week", 0, 7),
    NotNull(ZONES, "buurtcode"),
    Unique(ZONES, "buurtcode"),
    AcceptedRange(ZONES, POPULATION, 0, MAX_PLAUSIBLE_COUNT),
    NotNull(ASSIGNMENTS, "stop_id"),
    Unique(ASSIGNMENTS, "stop_id"),
    Relationship(ASSIGNMENTS, "stop_id", parent=STOPS),
    NotNull(ASSIGNMENTS, "buurtcode"),
    NotNull(FACTS, "stop_id"),
    NotNull(FACTS, WEEKLY_DEPARTURES_COLUMN),
    AcceptedRange(FACTS, WEEKLY_DEPARTURES_COLUMN, 0, MAX_PLAUSIBLE_COUNT),
    NotNull(STOP_SERVICE, "stop_id"),
    Unique(STOP_SERVICE, "stop_id"),
    NotNull(STOP_SERVICE, WEEKLY_DEPARTURES_COLUMN),
    TotalsMatch(STOP_SERVICE, WEEKLY_DEPARTURES_COLUMN, parent=FACTS),
    NotNull(ZONE_SERVICE, "buurtcode"),
    NotNull(ZONE_SERVICE, "stops_in_buurt"),
    AcceptedRange(ZONE_SERVICE, "stops_in_buurt", 0, MAX_PLAUSIBLE_COUNT),
    NotNull(ZONE_SERVICE, WEEKLY_DEPARTURES_COLUMN),
    # Detects a spatial join that drops stops or matches none at all.
    TotalsMatch(ZONE_SERVICE, WEEKLY_DEPARTURES_COLUMN, parent=STOP_SERVICE),
)

# Foreign keys within a timetable. Violations of the last two do not fail a build, but they silently
# drop departures.
TIMETABLE_REFERENCES = (
    Relationship(CALLS, "trip_id", parent=TRIPS),
    Relationship(TRIPS, "service_id", parent=CALENDAR),
    Relationship(TRIPS, "route_id", parent=ROUTES),
    Relationship(CALLS, "stop_id", parent=STOPS),
)

Kind = TypeVar("Kind", bound=Check)


def get_checks_by_type(check_type: type[Kind]) -> list[Kind]:
    """Return the declared checks of the given type."""
    return [check for check in CHECKS if isinstance(check, check_type)]


def build_quality_report(
    model: ServiceModel, checks_to_run: Iterable[Check] = CHECKS
) -> DataFrame:
    """Return one row per check with its ``failures`` count and ``passed`` flag.

    Derived tables are read repeatedly, so they should be materialized first. For a scoped model there is
    a row for every check that fails within a scope; passing checks may be omitted.
    """
    sorted_checks = sorted(checks_to_run, key=lambda check: check.relation)
    row_checks = [check for check in sorted_checks if isinstance(check, RowCheck)]
    failure_counts = [
        _count_failing_rows(model, relation, list(group))
        for relation, group in groupby(row_checks, key=lambda check: check.relation)
    ]
    failure_counts += [
        check.violations(model)
        .groupBy(*model.scope)
        .agg(*check.labels(), zeroifnull(F.sum(check.failures())).alias("failures"))
        for check in sorted_checks
        if not isinstance(check, RowCheck)
    ]
    return union_all(failure_counts).withColumn("passed", col("failures") == 0)


def _count_failing_rows(
    model: ServiceModel, relation: str, row_checks: list[RowCheck]
) -> DataFrame:
    failure_counts = [
        struct(*check.labels(), count_if(check.offends()).alias("failures"))
        for check in row_checks
    ]
    return (
        model[relation]
        .groupBy(*model.scope)
        .agg(array(*failure_counts).alias("counts"))
        .select(*model.scope, inline("counts"))
    )


def malformed_values(
    model: ServiceModel, relations: Iterable[str] = STAGED
) -> DataFrame:
    """Return the raw strings that staging could not parse, per ``relation``, column and value."""
    return union_all(
        STAGED[name]
        .malformed(model.raw[STAGED[name].source], model.scope)
        .select(lit(name).alias("relation"), "*")
        for name in relations
        if STAGED[name].typed
    )
