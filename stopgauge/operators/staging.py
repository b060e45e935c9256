"""Type casting and cleaning for the raw tables.

Each staging relation is defined by a single spec, which produces the DataFrame, the SQL of the
persistent view and the list of values that failed to parse. Duplicate rows and IDs are always
retained; the data quality checks are responsible for detecting them.
"""

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, expr, when

from stopgauge.errors import MissingColumnError
from stopgauge.frames import Scope
from stopgauge.functions.parsing import (
    TextParser,
    parse_compact_date,
    parse_double,
    parse_service_seconds,
    parse_int,
)
from stopgauge.functions.projection import GRID_SRID
from stopgauge.sources.schemas import (
    FEED_COLUMNS,
    POPULATION,
    UNSTAGED_COLUMNS,
    ZONE_COLUMNS,
)

# GTFS codes: the location type for boarding stops, the two calendar exception types, and the
# route types that have their own category.
BOARDING_LOCATION = "0"
SERVICE_ADDED, SERVICE_REMOVED = "1", "2"
RAIL_TYPE, BUS_TYPE = 2, 3

ROUTE_CATEGORIES = ("rail", "bus", "other")


@dataclass(frozen=True)
class StagingSpec:
    """Specification of the transformation from a raw table to a staging relation."""

    source: str
    columns: tuple[str, ...]
    keep: str = "true"
    group_by: tuple[str, ...] = ()
    typed: Mapping[str, TextParser] = field(default_factory=dict)

    def require_columns(self, raw_df: DataFrame) -> None:
        """Raise ``MissingColumnError`` if the raw table lacks a column required for staging."""
        expected_cols = FEED_COLUMNS.get(
            self.source, (*ZONE_COLUMNS, POPULATION, "geometry")
        )
        present_cols = {*map(str.lower, raw_df.columns), *UNSTAGED_COLUMNS}
        if missing_cols := [name for name in expected_cols if name not in present_cols]:
            raise MissingColumnError(
                f"table {self.source} has no column {', '.join(missing_cols)}"
            )

    def apply(self, raw_df: DataFrame, scope: Scope = ()) -> DataFrame:
        self.require_columns(raw_df)
        filtered_df = raw_df.filter(self.keep)
        if self.group_by:
            return filtered_df.groupBy(*scope, *self.group_by).agg(
                *map(expr, self.columns)
            )
        return filtered_df.selectExpr(*scope, *self.columns)

    def view_sql(self, table: str) -> str:
        """Return the equivalent SQL query against the catalog table ``table``."""
        columns = ", ".join((*self.group_by, *self.columns))
        group_by_clause = (
            f" GROUP BY {', '.join(self.group_by)}" if self.group_by else ""
        )
        return f"SELECT {columns} FROM {table} WHERE {self.keep}{group_by_clause}"

    def malformed(self, raw_df: DataFrame, scope: Scope = ()) -> DataFrame:
        """Return each unparseable ``raw_value`` with its ``column_name`` and ``occurrences``."""
        malformed_exprs = [
            when(parser.is_malformed(column), col(column)).alias(column)
            for column, parser in self.typed.items()
        ]
        return (
            raw_df.filter(self.keep)
            .select(*scope, *malformed_exprs)
            .unpivot(list(scope), list(self.typed), "column_name", "raw_value")
            .filter(col("raw_value").isNotNull())
            .groupBy(*scope, "column_name", "raw_value")
            .agg(count("*").alias("occurrences"))
        )


STOPS = StagingSpec(
    source="stops",
    keep=f"location_type IS NULL OR location_type IN ('', '{BOARDING_LOCATION}')",
    columns=(
        "stop_id",
        "stop_name",
        f"{parse_double.sql('stop_lat')} AS stop_latitude",
        f"{parse_double.sql('stop_lon')} AS stop_longitude",
        f"'{BOARDING_LOCATION}' AS location_type",
        "nullif(parent_station, '') AS parent_station_id",
    ),
    typed={"stop_lat": parse_double, "stop_lon": parse_double},
)

STOP_TIMES = StagingSpec(
    source="stop_times",
    keep="departure_time != ''",
    columns=(
        "trip_id",
        "stop_id",
        f"{parse_int.sql('stop_sequence')} AS stop_sequence",
        "departure_time AS departure_time_raw",
        f"{parse_service_seconds.sql('departure_time')} AS departure_seconds",
    ),
    typed={"departure_time": parse_service_seconds, "stop_sequence": parse_int},
)

TRIPS = StagingSpec(
    source="trips",
    columns=(
        "trip_id",
        "route_id",
        "service_id",
        "nullif(trip_headsign, '') AS trip_headsign",
    ),
)

ROUTES = StagingSpec(
    source="routes",
    columns=(
        "route_id",
        "route_short_name",
        "route_long_name",
        f"decode({parse_int.sql('route_type')}, {RAIL_TYPE}, 'rail', {BUS_TYPE}, 'bus', 'other')"
        " AS route_category",
    ),
    typed={"route_type": parse_int},
)

_FIRST_DATE, _LAST_DATE = (
    f"{agg_func}({parse_compact_date.sql('date')})" for agg_func in ("min", "max")
)
_WEEKS = f"greatest(datediff({_LAST_DATE}, {_FIRST_DATE}) / 7D, 1D)"

CALENDAR = StagingSpec(
    source="calendar_dates",
    keep=f"exception_type = '{SERVICE_ADDED}'",
    group_by=("service_id",),
    columns=(
        "count(*) AS total_service_days",
        f"{_FIRST_DATE} AS service_start_date",
        f"{_LAST_DATE} AS service_end_date",
        # Avoid round(x, 2): it rounds the decimal representation of x, so 27 dates in 40 days give
        # 4.73 instead of the published 4.72.
        f"round(count(*) / {_WEEKS} * 100) / 100 AS days_per_week",
    ),
    typed={"date": parse_compact_date},
)

ZONES = StagingSpec(
    source="buurten",
    keep=f"{POPULATION} >= 0",
    columns=(*ZONE_COLUMNS, POPULATION, f"{GRID_SRID} AS srid", "geometry"),
)


def clean_stops(stops: DataFrame, scope: Scope = ()) -> DataFrame:
    """Return boarding stops with numeric coordinates.

    Stations and entrances are excluded to avoid double counting.
    """
    return STOPS.apply(stops, scope)


def clean_stop_times(stop_times: DataFrame, scope: Scope = ()) -> DataFrame:
    """Keep stop times that have a departure time and parse it to seconds into the service day."""
    return STOP_TIMES.apply(stop_times, scope)


def clean_trips(trips: DataFrame, scope: Scope = ()) -> DataFrame:
    """Select each trip's route, service and headsign, converting empty headsigns to null."""
    return TRIPS.apply(trips, scope)


def classify_routes(routes: DataFrame, scope: Scope = ()) -> DataFrame:
    """Classify each route as rail, bus or other. Missing or malformed types map to other."""
    return ROUTES.apply(routes, scope)


def service_frequency(calendar_dates: DataFrame, scope: Scope = ()) -> DataFrame:
    """Compute each service's date count, first and last date, and ``days_per_week``.

    The rate is the date count divided by the weeks between the service's first and last date, with
    a minimum of one week. Removals are ignored and duplicate dates are counted, so it can exceed 7;
    ``weekly_rate_bias`` measures the effect on the reported figures.
    """
    return CALENDAR.apply(calendar_dates, scope)


def clean_zones(zones: DataFrame) -> DataFrame:
    """Keep valid neighbourhoods and add ``srid``. Water zones (negative population) are dropped."""
    return ZONES.apply(zones)


def active_service_dates(calendar_dates: DataFrame) -> DataFrame:
    """Return ``service_id`` and ``service_date`` (null if unparseable) for each added service day."""
    added_dates = calendar_dates.filter(CALENDAR.keep)
    return added_dates.select(
        "service_id", parse_compact_date("date").alias("service_date")
    )
