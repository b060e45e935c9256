"""Streaming jobs that aggregate and validate calls (GTFS ``stop_times`` rows)."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_distinct, lit, when
from pyspark.sql.streaming import StreamingQuery

from stopgauge.functions.parsing import is_missing, parse_service_seconds, parse_int
from stopgauge.operators import service
from stopgauge.operators.staging import clean_stop_times
from stopgauge.plans.live_facts import IncrementalFacts
from stopgauge.plans.model import FACTS, ServiceModel
from stopgauge.plans.quality import LATEST_DEPARTURE_S
from stopgauge.session import map_concurrently
from stopgauge.sources.keyed_table import MAX_BATCHES
from stopgauge.sources.namespace import Namespace
from stopgauge.sources.scratch import (
    materialize,
    materialize_with_count,
    materialize_lookup,
    release,
)
from stopgauge.sources.tables import TableSource
from stopgauge.streaming.inbox import Inbox

STAGED_CALLS = "staged_calls"
QUARANTINED_CALLS = "quarantined_calls"

ACCEPTED = "accepted"


def stream_departure_facts(
    inbox: Inbox, raw: TableSource, target: Namespace, max_batches: int = MAX_BATCHES
) -> StreamingQuery:
    """Update ``fct_departures`` incrementally as calls arrive, reading the other feed tables from ``raw``.

    A typical micro-batch shuffles only its own trips and the affected facts; see ``IncrementalFacts``.
    The trip semi-join is skipped when a batch has at least as many calls as there are trips, because
    it would cost more than it saves.
    """
    rated_trips, trip_count = materialize_with_count(
        ServiceModel(raw).rated_trips, "trips"
    )
    facts = IncrementalFacts(target, max_batches)

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        trips, materialized_dfs = rated_trips, []
        if batch_df.count() < trip_count:
            trip_ids = materialize_lookup(
                batch_df.select("trip_id").distinct(), "trips"
            )
            trips = rated_trips.join(trip_ids, "trip_id", "left_semi")
            materialized_dfs = [trip_ids]
        facts.add(
            service.counted_departures(clean_stop_times(batch_df), trips), batch_id
        )
        facts.publish()
        release(*materialized_dfs)

    # Spark does not prune columns across foreachBatch, so null out those that no fact depends on first.
    unused_columns = dict.fromkeys(
        ["arrival_time", "stop_sequence"], lit(None).cast("string")
    )
    return inbox.start(
        FACTS,
        inbox.read(target.spark, "stop_times").withColumns(unused_columns),
        target,
        write_batch,
    )


def validate_calls(calls: DataFrame, trip_ids: DataFrame) -> DataFrame:
    """Add an ``outcome`` column with each raw call's first failed check, or ``accepted``.

    ``trip_ids`` must be distinct.
    """
    outcome = (
        when(is_missing("departure_time"), "untimed")
        .when(col("trip_id").isNull() | col("stop_id").isNull(), "null_id")
        .when(
            col("seconds").isNull() | parse_int.is_malformed("stop_sequence"),
            "malformed",
        )
        .when(col("seconds") > LATEST_DEPARTURE_S, "out_of_range")
        .when(col("is_known").isNull(), "unknown_trip")
        .otherwise(ACCEPTED)
    )
    return (
        calls.withColumn("seconds", parse_service_seconds("departure_time"))
        .join(trip_ids.withColumn("is_known", lit(True)), "trip_id", "left")
        .select(*calls.columns, outcome.alias("outcome"))
    )


def stream_call_validation(
    inbox: Inbox, trips: DataFrame, target: Namespace
) -> StreamingQuery:
    """Parse and append valid calls to ``staged_calls``, and quarantine invalid calls in their raw form."""
    trip_ids = materialize(trips.select("trip_id").distinct(), "trips")

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        is_accepted = col("outcome") == ACCEPTED
        tables = {
            STAGED_CALLS: clean_stop_times(batch_df.filter(is_accepted)),
            QUARANTINED_CALLS: batch_df.filter(~is_accepted),
        }
        map_concurrently(
            target.spark,
            lambda name: target.append(name, tables[name], batch_id),
            tables,
        )

    validated_calls = validate_calls(inbox.read(target.spark, "stop_times"), trip_ids)
    return inbox.start(STAGED_CALLS, validated_calls, target, write_batch)


def summarize_validation(target: Namespace) -> DataFrame:
    """Count calls and distinct trips per outcome across all batches validated so far."""
    return (
        target[STAGED_CALLS]
        .select("trip_id", lit(ACCEPTED).alias("outcome"))
        .unionByName(target[QUARANTINED_CALLS].select("trip_id", "outcome"))
        .groupBy("outcome")
        .agg(
            count("*").alias("calls"), count_distinct("trip_id").alias("distinct_trips")
        )
    )
