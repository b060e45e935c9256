"""Streaming assignment of stops to zones."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from stopgauge.operators.staging import clean_stops, clean_zones
from stopgauge.operators.zones import assign_or_flag_stops, index_zones
from stopgauge.sources.namespace import Namespace
from stopgauge.streaming.inbox import Inbox

STOP_ASSIGNMENTS = "stop_assignments"


def stream_stop_assignment(
    inbox: Inbox, raw_zones: DataFrame, target: Namespace
) -> StreamingQuery:
    """Append each incoming boarding stop to ``stop_assignments``, with its zones or flagged as unmatched.

    Zone geometries are decoded and indexed once, when the stream starts.
    """
    zone_index = index_zones(clean_zones(raw_zones))

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        target.append(
            STOP_ASSIGNMENTS, assign_or_flag_stops(batch_df, zone_index), batch_id
        )

    return inbox.start(
        STOP_ASSIGNMENTS,
        clean_stops(inbox.read(target.spark, "stops")),
        target,
        write_batch,
    )
