"""Service level aggregations: scheduled weekly departures per stop, zone or group.

A timetable lists each trip once, regardless of how many days it runs. Each stop time with a
departure time is therefore weighted by the days per week of its trip's service.

Stop times are by far the largest table. Trips, routes and the calendar are joined first so that stop
times go through a single join, and every sum over them is pre-aggregated before the shuffle.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, isnull, xxhash64

from stopgauge.frames import (
    COPIES_COLUMN,
    Scope,
    count_duplicates,
    join_null_safe,
    prepare_skew_join,
    with_column_no_pushdown,
)
from stopgauge.functions.measures import exact_sum, from_hundredths, to_hundredths
from stopgauge.functions.parsing import parse_service_seconds
from stopgauge.sources.schemas import ZONE_COLUMNS

WEEKLY_DEPARTURES_COLUMN = "departures_per_week"
FACT_KEY = ("stop_id", "service_id", "route_category")
FACT_COLUMNS = (
    *FACT_KEY,
    "days_per_week",
    "departures_per_service_day",
    "distinct_routes",
    WEEKLY_DEPARTURES_COLUMN,
)

_TRIP_COLUMNS = ("service_id", "route_id", "route_category", "days_per_week")


def join_trips(
    stop_times: DataFrame,
    trip_attributes: DataFrame,
    scope: Scope = (),
    how: str = "inner",
) -> DataFrame:
    """Join stop times to a trip-level table with a shuffle hash join, which avoids sorting them.

    Stop times compress so well that, without the hint, Spark's file-size estimate would lead it to
    broadcast millions of rows.
    """
    return stop_times.join(
        trip_attributes.hint("shuffle_hash"), [*scope, "trip_id"], how
    )


def _departure_columns() -> list[Column | str]:
    # Re-parse the time after the join so that rows dropped by the join are never parsed.
    seconds = parse_service_seconds("departure_time_raw").alias("departure_seconds")
    return ["trip_id", "stop_id", *_TRIP_COLUMNS, seconds]


def scheduled_departures(
    stop_times: DataFrame,
    trips: DataFrame,
    calendar: DataFrame,
    routes: DataFrame,
    scope: Scope = (),
) -> DataFrame:
    """Enrich each stop time with its trip's service, route, route category and days per week.

    The inner joins drop unmatched stop times, and duplicate trips and routes fan out the rows. The
    stops table is not joined, so stop times at stations and unknown stops are retained.
    """
    enriched_trips = trips.join(routes, [*scope, "route_id"]).join(
        prepare_skew_join(calendar), [*scope, "service_id"]
    )
    return join_trips(stop_times, enriched_trips, scope).select(
        *scope, *_departure_columns()
    )


def rated_trips(
    trips: DataFrame, calendar: DataFrame, routes: DataFrame, scope: Scope = ()
) -> DataFrame:
    """Enrich trips with route and calendar data, counting duplicate trips and routes in ``copies``."""
    trips = count_duplicates(
        trips, *scope, "trip_id", "route_id", "service_id", alias="trip_copies"
    )
    routes = count_duplicates(
        routes, *scope, "route_id", "route_category", alias="route_copies"
    )
    copies = col("trip_copies") * col("route_copies")
    return (
        trips.join(routes, [*scope, "route_id"])
        .join(prepare_skew_join(calendar), [*scope, "service_id"])
        .select(*scope, "trip_id", *_TRIP_COLUMNS, copies.alias(COPIES_COLUMN))
    )


def counted_departures(
    stop_times: DataFrame, enriched_trips: DataFrame, scope: Scope = ()
) -> DataFrame:
    """Return ``scheduled_departures`` for aggregation, with a ``copies`` weight instead of fan-out."""
    return join_trips(stop_times, enriched_trips, scope).select(
        *scope, *_departure_columns(), COPIES_COLUMN
    )


def filter_valid_departures(departures: DataFrame) -> DataFrame:
    """Keep departures that have a ``stop_id`` and a parseable time."""
    parsed = with_column_no_pushdown(
        departures, "departure_seconds", col("departure_seconds")
    )
    return parsed.dropna(subset=["stop_id", "departure_seconds"])


def departures_by_route(departures: DataFrame, scope: Scope = ()) -> DataFrame:
    """Count departures per fact key and route, the finest grain at which facts are additive."""
    return count_duplicates(departures, *scope, *FACT_KEY, "days_per_week", "route_id")


def departure_facts(departures: DataFrame, scope: Scope = ()) -> DataFrame:
    """Aggregate departures per service day and per week by stop, service and route category."""
    return (
        departures_by_route(departures, scope)
        .groupBy(*scope, *FACT_KEY, "days_per_week")
        .agg(*fact_measures())
    )


def fact_measures() -> list[Column]:
    """Return the aggregate expressions that compute fact measures from ``departures_by_route``."""
    return [
        F.sum(COPIES_COLUMN).alias("departures_per_service_day"),
        count("*").alias("distinct_routes"),
        exact_sum("days_per_week", times=COPIES_COLUMN).alias(WEEKLY_DEPARTURES_COLUMN),
    ]


def weekly_departures(departures: DataFrame) -> DataFrame:
    """``departures_per_week`` for every ``stop_id`` that has a departure, once per id."""
    return departures.groupBy("stop_id").agg(
        exact_sum("days_per_week", times=COPIES_COLUMN).alias(WEEKLY_DEPARTURES_COLUMN)
    )


def service_by_stop(facts: DataFrame, stops: DataFrame, scope: Scope = ()) -> DataFrame:
    """Return every boarding stop with its weekly departures, or 0 if it is unserved.

    ``routes_serving_stop`` is the maximum route count of any one service and category, not the
    distinct route count; use ``service_by_station`` for that. Rows with a duplicate stop ID each
    get the full totals.
    """
    totals = facts.groupBy(*scope, "stop_id").agg(
        exact_sum(WEEKLY_DEPARTURES_COLUMN).alias(WEEKLY_DEPARTURES_COLUMN),
        F.max("distinct_routes").alias("routes_serving_stop"),
    )
    return (
        stops.select(*scope, "stop_id", "stop_name", "stop_latitude", "stop_longitude")
        .join(prepare_skew_join(totals), [*scope, "stop_id"], "left")
        .fillna(0, [WEEKLY_DEPARTURES_COLUMN, "routes_serving_stop"])
    )


def service_by_zone(stop_service: DataFrame, assignments: DataFrame) -> DataFrame:
    """Compute the distinct stop count and weekly departures of each zone that contains a stop.

    The totals match a many-to-many join on ``stop_id``, so a stop listed twice contributes its
    departures four times. Both sides are pre-aggregated to avoid the actual fan-out.
    """
    return _zone_totals(stop_service, assignments, ZONE_COLUMNS)


def service_by_zone_from_stored(
    stop_service: DataFrame, assignments: DataFrame
) -> DataFrame:
    """Compute ``service_by_zone`` from assignments that are cheap to scan twice.

    Overlapping zones produce many assignments per stop, so zone names are left out of the shuffle.
    A hash distinguishes zones that share a code, and the names are joined back after aggregation.
    """
    join_keys = ("buurtcode", "variant")
    hash_inputs = (expr for name in ZONE_COLUMNS for expr in (col(name), isnull(name)))
    keyed_assignments = assignments.withColumn("variant", xxhash64(*hash_inputs))
    zone_names = (
        keyed_assignments.select(*ZONE_COLUMNS, "variant").distinct().hint("merge")
    )
    return join_null_safe(
        zone_names,
        _zone_totals(stop_service, keyed_assignments, join_keys),
        join_keys,
        "inner",
    ).drop("variant")


def service_by_zone_over_feeds(
    stop_service: DataFrame, assignments: DataFrame, stop_feeds: DataFrame
) -> DataFrame:
    """Compute ``service_by_zone`` plus ``feed_count``. ``stop_feeds`` maps stop IDs to ``feed_id``."""
    feed_count = count_distinct("feed_id").alias("feed_count")
    return _zone_totals(
        stop_service,
        assignments.join(stop_feeds, "stop_id"),
        ZONE_COLUMNS,
        ("feed_id",),
        feed_count,
    )


def _zone_totals(
    stop_service: DataFrame,
    assignments: DataFrame,
    zone_cols: Scope,
    extra_cols: Scope = (),
    *extra_aggs: Column
) -> DataFrame:
    stop_totals = stop_service.groupBy("stop_id").agg(
        F.sum(to_hundredths(WEEKLY_DEPARTURES_COLUMN)).alias("hundredths")
    )
    weighted_hundredths = col("hundredths").cast("decimal(19, 0)") * col(COPIES_COLUMN)
    # Force a sort-merge join: both sides have a row per stop and compress so well that Spark would
    # otherwise broadcast a million rows.
    return (
        count_duplicates(assignments, "stop_id", *extra_cols, *zone_cols)
        .join(stop_totals.hint("merge"), "stop_id")
        .groupBy(*zone_cols)
        .agg(
            count("*").alias("stops_in_buurt"),
            from_hundredths(F.sum(weighted_hundredths)).alias(WEEKLY_DEPARTURES_COLUMN),
            *extra_aggs
        )
    )


def service_by_group(
    group_stops: DataFrame, stop_departures: DataFrame, *group_cols: str
) -> DataFrame:
    """Compute ``stop_count`` and weekly departures per group from distinct (group, stop ID) pairs."""
    return (
        group_stops.join(stop_departures, "stop_id", "left")
        .groupBy(*group_cols)
        .agg(
            count("stop_id").alias("stop_count"),
            exact_sum(WEEKLY_DEPARTURES_COLUMN).alias(WEEKLY_DEPARTURES_COLUMN),
        )
        .fillna(0, [WEEKLY_DEPARTURES_COLUMN])
    )
