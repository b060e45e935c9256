"""Data quality audits that measure dropped records and bias in the reported metrics."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    count_distinct,
    datediff,
    expr,
    try_divide,
    when,
    zeroifnull,
)

from stopgauge.frames import COPIES_COLUMN, count_duplicates, prepare_skew_join
from stopgauge.functions.measures import exact_sum
from stopgauge.functions.parsing import parse_compact_date, is_missing
from stopgauge.operators.service import departures_by_route, join_trips
from stopgauge.operators.staging import SERVICE_ADDED, SERVICE_REMOVED


def call_funnel(
    stop_times: DataFrame,
    trips: DataFrame,
    calendar: DataFrame,
    routes: DataFrame,
    stops: DataFrame,
    assignments: DataFrame,
) -> DataFrame:
    """Count raw stop calls by ``fate``, the step that drops them from the zone report, if any.

    The report uses only inner joins, so this is the only combined view of the dropped rows. Each raw
    call is counted once, even if its trip, route or stop is duplicated.
    """

    def build_flag_lookup(df: DataFrame, join_key: str, flag: str) -> DataFrame:
        return prepare_skew_join(df.selectExpr(join_key, f"true AS {flag}").distinct())

    trip_flags = (
        trips.join(
            build_flag_lookup(calendar, "service_id", "runs"), "service_id", "left"
        )
        .join(build_flag_lookup(routes, "route_id", "routed"), "route_id", "left")
        .groupBy("trip_id")
        .agg(
            expr("count(runs) > 0 AS runs"),
            expr("count_if(runs AND routed) > 0 AS routed"),
        )
    )
    early_drop_reason = (
        when(is_missing("departure_time"), "untimed")
        .when(col("runs").isNull(), "unknown_trip")
        .when(~col("runs"), "service_never_runs")
        .when(~col("routed"), "unknown_route")
    )
    stop_outcome = (
        when(col("boards").isNull(), "no_boarding_stop")
        .when(col("assigned").isNull(), "in_no_zone")
        .otherwise("reported")
    )
    return (
        join_trips(stop_times, prepare_skew_join(trip_flags), how="left")
        .groupBy("stop_id", early_drop_reason.alias("fate"))
        .count()
        .join(build_flag_lookup(stops, "stop_id", "boards"), "stop_id", "left")
        .join(build_flag_lookup(assignments, "stop_id", "assigned"), "stop_id", "left")
        .groupBy(coalesce("fate", stop_outcome).alias("fate"))
        .agg(F.sum("count").alias("calls"), count("stop_id").alias("stops"))
    )


def route_count_bias(departures: DataFrame) -> DataFrame:
    """Compare each stop's reported route count with its actual number of distinct routes.

    The report takes the maximum count within any one service and category, so it misses, for example,
    a train route at a stop also served by buses, or a weekend-only route.
    """
    by_route = departures_by_route(departures.dropna(subset="stop_id"))
    reported = (
        by_route.groupBy("stop_id", "service_id", "route_category")
        .count()
        .groupBy("stop_id")
        .agg(F.max("count").alias("routes_serving_stop"))
    )
    actual = by_route.groupBy("stop_id").agg(
        count_distinct("route_id").alias("distinct_routes")
    )
    missed_routes = col("distinct_routes") - col("routes_serving_stop")
    return reported.join(actual, "stop_id").withColumn("missed_routes", missed_routes)


def weekly_rate_bias(departures: DataFrame, calendar_dates: DataFrame) -> DataFrame:
    """Compare each stop's reported weekly departures with the actual average over the full feed period.

    The reported rate averages a service over its own date range and ignores removals, which overstates
    short-lived services. The actual rate counts the distinct dates that were added and not removed.
    """
    exception_type = col("exception_type")
    services = (
        calendar_dates.groupBy("service_id", parse_compact_date("date").alias("day"))
        .agg(
            (
                bool_or(exception_type == SERVICE_ADDED)
                & ~bool_or(exception_type == SERVICE_REMOVED)
            ).alias("runs")
        )
        .filter("runs AND service_id IS NOT NULL")
        .groupBy("service_id")
        .agg(
            count("day").alias("days"),
            F.min("day").alias("first"),
            F.max("day").alias("last"),
        )
    )
    period_days = services.select(datediff(F.max("last"), F.min("first")) + 1).scalar()
    return (
        count_duplicates(
            departures.dropna(subset="stop_id"),
            "stop_id",
            "service_id",
            "days_per_week",
        )
        .join(prepare_skew_join(services), "service_id", "left")
        .groupBy("stop_id")
        .agg(
            exact_sum("days_per_week", times=COPIES_COLUMN).alias("reported_per_week"),
            F.sum(col(COPIES_COLUMN) * zeroifnull("days")).alias("dated_departures"),
        )
        .withColumn(
            "true_per_week", zeroifnull(7 * col("dated_departures") / period_days)
        )
        .withColumn("ratio", try_divide("reported_per_week", "true_per_week"))
    )
