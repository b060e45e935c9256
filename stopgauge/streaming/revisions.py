"""Stateful streaming jobs for trip revisions.

Revisions can arrive days late or more than once, and each must be counted exactly once. These streams
therefore set no watermark and retain every revision ID in state. The state is partitioned by ID and
stored in RocksDB, so it is not limited by executor memory. ``state_partitions`` sets the partition
count, which defaults to the session's shuffle partitions and is fixed when a stream first starts.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_if, expr
from pyspark.sql.streaming import StreamingQuery

from stopgauge.operators.revisions import (
    DELETE,
    UPSERT,
    is_valid_revision,
    latest_revision,
)
from stopgauge.session import temporary_settings
from stopgauge.sources.keyed_table import KeyedTable
from stopgauge.sources.namespace import Namespace
from stopgauge.streaming.inbox import Inbox

TRIP_STATE = "trip_state"
REVISION_ACTIVITY = "revision_activity"

LATENESS_THRESHOLD = "INTERVAL 1 HOUR"

STATE_STORE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def trip_state(revisions: DataFrame) -> DataFrame:
    """Return the latest valid revision and revision count per trip, for batch or streaming input.

    Deleted trips are kept as tombstones, so an older upsert that arrives late cannot restore them.
    """
    return (
        revisions.filter(is_valid_revision())
        .dropDuplicates(["revision_id"])
        .groupBy("trip_id")
        .agg(latest_revision().alias("winner"), count("*").alias("revisions"))
        .select(
            "trip_id",
            "winner.revision_id",
            "winner.published_at",
            "winner.route_id",
            "winner.service_id",
            "winner.trip_headsign",
            (col("winner.change_type") == DELETE).alias("is_deleted"),
            "revisions",
        )
    )


def revision_activity(revisions: DataFrame) -> DataFrame:
    """Count revisions per publication date by change type and lateness, for batch or streaming input."""
    is_late = expr(f"received_at > published_at + {LATENESS_THRESHOLD}")
    return (
        revisions.dropDuplicates(["revision_id"])
        .groupBy(col("published_at").cast("date").alias("published_date"))
        .agg(
            count("*").alias("revisions"),
            count_if(col("change_type") == UPSERT).alias("upserts"),
            count_if(col("change_type") == DELETE).alias("deletes"),
            count_if(is_late).alias("late_revisions"),
        )
    )


def stream_trip_state(
    inbox: Inbox, target: Namespace, state_partitions: int | None = None
) -> StreamingQuery:
    """Upsert into the ``trip_state`` table as revisions arrive."""
    states = trip_state(inbox.read(target.spark, "trip_revisions"))
    return _start_upsert_stream(
        inbox, states, KeyedTable(target, TRIP_STATE, ("trip_id",)), state_partitions
    )


def stream_revision_activity(
    inbox: Inbox, target: Namespace, state_partitions: int | None = None
) -> StreamingQuery:
    """Upsert daily counts into the ``revision_activity`` table as revisions arrive."""
    daily_counts = revision_activity(inbox.read(target.spark, "trip_revisions"))
    return _start_upsert_stream(
        inbox,
        daily_counts,
        KeyedTable(target, REVISION_ACTIVITY, ("published_date",)),
        state_partitions,
    )


def _start_upsert_stream(
    inbox: Inbox, stream_df: DataFrame, table: KeyedTable, state_partitions: int | None
) -> StreamingQuery:
    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        if table.has_batch(batch_id):
            # Spark commits state only for consumed rows, so a replayed batch must still be evaluated.
            batch_df.write.format("noop").mode("append").save()
        table.replace_keys(batch_df, batch_id=batch_id)

    partition_settings = (
        {"spark.sql.shuffle.partitions": str(state_partitions)}
        if state_partitions
        else {}
    )
    with temporary_settings(
        stream_df.sparkSession, {**partition_settings, **STATE_STORE_SETTINGS}
    ):
        return inbox.start(table.name, stream_df, table.namespace, upsert_batch)
