"""Network analysis of the timetable: connectivity, centrality and reachability.

The searches iterate until convergence. Every iteration is materialized to the shared scratch folder,
which truncates the lineage, so query plans stay small and a lost executor costs at most one iteration.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, expr, greatest, lit

from stopgauge.operators.calls import (
    OrderedCalls,
    pattern_calls,
    stop_patterns,
    trip_legs,
)
from stopgauge.operators.graph import (
    connected_components,
    page_rank,
    with_component_totals,
)
from stopgauge.sources.scratch import (
    materialize,
    materialize_lookup,
    materialize_with_metrics,
    release,
)


def origin_stop(stop_times: DataFrame, stop_id: str | None = None) -> DataFrame:
    """Return a one-row DataFrame with ``stop_id``, defaulting to the stop with the most raw calls."""
    if stop_id is not None:
        return stop_times.sparkSession.range(1).select(lit(stop_id).alias("stop_id"))
    counts = stop_times.dropna(subset="stop_id").groupBy("stop_id").count()
    return counts.orderBy(desc("count"), "stop_id").limit(1).select("stop_id")


def network_components(calls: OrderedCalls) -> DataFrame:
    """Return each stop's connected component, identified by its smallest stop id, and the component's size."""
    edges = materialize(
        calls.with_previous(calls.rows, "stop_id")
        .selectExpr("previous.stop_id AS src", "stop_id AS dst")
        .distinct(),
        "links",
    )
    components = connected_components(edges.selectExpr("dst AS node").distinct(), edges)
    return with_component_totals(components, component_size=count("*")).selectExpr(
        "node AS stop_id", "component AS component_id", "component_size"
    )


def stop_importance(calls: OrderedCalls) -> DataFrame:
    """Compute each stop's PageRank, weighting edges by their number of trip legs."""
    legs = trip_legs(calls).selectExpr("from_stop_id AS src", "to_stop_id AS dst")
    return page_rank(legs.filter("src != dst")).withColumnRenamed("node", "stop_id")


def fewest_rides(calls: OrderedCalls, origins: DataFrame) -> DataFrame:
    """Return the minimum number of ``rides`` from the ``origins`` to each reachable stop.

    Times are ignored, so the breadth-first search runs on stop patterns. Each iteration boards every
    pattern at its first newly reached stop and marks all subsequent stops as reached.
    """
    patterns = stop_patterns(calls).select("pattern", "stretch", "stops").distinct()
    pattern_stops = materialize(pattern_calls(patterns), "patterns")
    reached = materialize(origins.select("stop_id", lit(0).alias("rides")), "reached")
    rides = 0
    while True:
        boardings = (
            pattern_stops.join(
                reached.filter(col("rides") == rides), "stop_id", "left_semi"
            )
            .groupBy("pattern")
            .agg(F.min("position").alias("boarded_at"))
        )
        rides += 1
        downstream_stops = pattern_stops.join(boardings, "pattern").filter(
            "position > boarded_at"
        )
        previous_reached = reached
        reached, metrics = materialize_with_metrics(
            reached.unionByName(
                downstream_stops.select("stop_id", lit(rides).alias("rides"))
            )
            .groupBy("stop_id")
            .agg(F.min("rides").alias("rides")),
            "reached",
            most=F.max("rides"),
        )
        release(previous_reached)
        if metrics["most"] != rides:
            return reached


def earliest_arrival(
    calls: OrderedCalls, origins: DataFrame, start_seconds: int
) -> DataFrame:
    """Return the earliest ``arrival_seconds`` at each stop, starting from ``origins`` at ``start_seconds``.

    A passenger can board any departure at or after their own arrival, and alight at any later call that
    does not arrive before that departure. Each iteration adds one ride. It starts from the stops whose
    arrival time just improved, and shuffles only the trips that can be boarded as a result.

    A departure is boarded only once, and an arrival is redundant once its stop is reached by that time. Both
    are pruned from the timetable, so later iterations process only calls that can still improve a result.
    """
    timetable = calls.rows.filter(greatest("arrival", "departure") >= start_seconds)
    # ``best_before`` holds a stop's ``best`` time from the previous iteration.
    initial_arrivals = origins.selectExpr(
        "stop_id", f"{int(start_seconds)} AS best", "int(NULL) AS best_before"
    )
    arrivals = materialize(initial_arrivals.distinct(), "arrivals")
    to_release = []
    while True:
        frontier = materialize_lookup(
            arrivals.filter("best IS DISTINCT FROM best_before").drop("best_before"),
            "frontier",
        )
        flagged = timetable.join(frontier, "stop_id", "left").selectExpr(
            "* EXCEPT (arrival, departure, best)",
            "if(arrival >= best, NULL, arrival) AS arrival",
            "if(departure >= best, NULL, departure) AS departure",
            "if(departure >= best, departure, NULL) AS caught",
        )
        flagged = materialize(
            flagged.dropna(how="all", subset=["arrival", "departure", "caught"]),
            "timetable",
        )
        timetable = flagged.drop("caught").dropna(
            how="all", subset=["arrival", "departure"]
        )
        boardings = materialize_lookup(
            flagged.dropna(subset="caught").select("trip_id").distinct(), "boardings"
        )
        trip_calls = flagged.dropna(how="all", subset=["arrival", "caught"]).join(
            boardings, "trip_id", "left_semi"
        )
        candidate_arrivals = (
            calls.along_trip.min_before(trip_calls, "boarded", col("caught"))
            .filter("arrival >= boarded")
            .selectExpr("stop_id", "arrival AS best", "int(NULL) AS best_before")
        )
        previous_arrivals = arrivals
        arrivals, metrics = materialize_with_metrics(
            candidate_arrivals.unionByName(
                arrivals.withColumn("best_before", col("best"))
            )
            .groupBy("stop_id")
            .agg(
                F.min("best").alias("best"), F.min("best_before").alias("best_before")
            ),
            "arrivals",
            changed=expr("count_if(best IS DISTINCT FROM best_before)"),
        )
        release(previous_arrivals, frontier, boardings, *to_release)
        to_release = [flagged]
        if not metrics["changed"]:
            return arrivals.selectExpr("stop_id", "best AS arrival_seconds")
