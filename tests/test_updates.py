"""Tests for batch and streaming table updates: late-arriving data, duplicates and failure recovery."""

from contextlib import contextmanager
from functools import partial

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from stopgauge.operators.feed_versions import newest_deliveries
from stopgauge.plans import feeds
from stopgauge.plans.live_facts import IncrementalFacts
from stopgauge.plans.model import FACTS, STOP_SERVICE, ServiceModel
from stopgauge.sources.namespace import Namespace
from stopgauge.streaming import calls as call_streams
from stopgauge.streaming import revisions as revision_streams
from stopgauge.streaming.feeds import stream_feed_service
from stopgauge.streaming.inbox import Inbox
from stopgauge.streaming.stops import STOP_ASSIGNMENTS, stream_stop_assignment
from tests import builders
from tests.builders import (
    delivery,
    frame,
    make_frames,
    march_datetime,
    make_calendar_rows,
    make_valid_feed,
    make_trip_calls,
)
from tests.compare import assert_same_rows


def make_single_trip_feed(stop_ids: str) -> dict:
    """Build a feed with one weekly trip, using each character of `stop_ids` as a stop ID."""
    return {
        "stops": [(stop_id, stop_id, "52", "5") for stop_id in stop_ids],
        "routes": [("R", None, None, "3")],
        "trips": [("T", "R", "S")],
        "stop_times": make_trip_calls("T", stop_ids),
        "calendar_dates": make_calendar_rows("S", [0]),
    }


def make_revision(
    revision_id: int,
    trip_id: str | None,
    change_type: str | None,
    day: int,
    *values,
    hours_late=0
):
    padded_values = [*values, None, None, None, None][:4]
    return (
        revision_id,
        trip_id,
        *padded_values,
        change_type,
        march_datetime(day),
        march_datetime(day, hours_late),
    )


def test_only_newer_complete_versions_replace_a_feed(spark, target):
    facts = feeds.CurrentFeeds(target, FACTS)

    def apply_archives(*archives):
        facts.apply(frame(spark, "feed_archives", archives))
        return facts.rows.read().select("feed_id", "archive_id", "stop_id")

    initial_batch = [
        delivery(1, "a", 5, make_single_trip_feed("XY")),
        delivery(2, "b", 5, make_single_trip_feed("X")),
    ]
    expected = [("a", 1, "X"), ("a", 1, "Y"), ("b", 2, "X")]
    assert_same_rows(apply_archives(*initial_batch), expected)
    late_archive = delivery(3, "a", 4, make_single_trip_feed("Z"))
    incomplete_archive = delivery(4, "b", 9, {"stops": []})
    assert_same_rows(
        apply_archives(*initial_batch, late_archive, incomplete_archive), expected
    )
    assert target["feed_fct_departures_changes"].filter("batch_id = 1").isEmpty()
    assert_same_rows(
        apply_archives(delivery(5, "a", 5, make_single_trip_feed(""))), [("b", 2, "X")]
    )
    assert_same_rows(
        facts.versions.read().select("feed_id", "archive_id"), [("a", 5), ("b", 2)]
    )
    assert_same_rows(facts.incomplete.read().select("archive_id"), [(4,)])
    batch_with_incomplete_latest = [
        delivery(6, "b", 6, make_single_trip_feed("Y")),
        delivery(7, "b", 7, make_single_trip_feed("Z")),
        incomplete_archive,
    ]
    assert_same_rows(apply_archives(*batch_with_incomplete_latest), [("b", 7, "Z")])


def test_superseded_archives_store_a_status_but_no_rows(spark):
    archives = [delivery(n, "a", n, make_single_trip_feed("XY")) for n in (1, 2, 3)] + [
        delivery(4, "a", 4, {"stops": [("Z",)]})
    ]
    with feeds.open_chosen(
        frame(spark, "feed_archives", archives), newest_deliveries
    ) as (unpacked, _):
        assert_same_rows(unpacked["stops"].select("archive_id"), [(3,), (3,)])
        assert unpacked.members.select("archive_id").distinct().count() == 4


def test_late_version_splits_route_history_validity_interval(spark, target):
    def merge_archives(*archives):
        return feeds.merge_route_history(
            frame(spark, "feed_archives", archives), target
        )

    initial_history_df = merge_archives(
        delivery(1, "a", 1, make_single_trip_feed("XY")),
        delivery(2, "a", 9, make_single_trip_feed("YZ")),
    )
    assert_same_rows(
        initial_history_df, [("a", "R", march_datetime(1), None, 2.0, True)]
    )
    expected = [
        ("a", "R", march_datetime(1), march_datetime(5), 2.0, False),
        ("a", "R", march_datetime(9), None, 2.0, True),
    ]
    assert_same_rows(
        merge_archives(delivery(3, "a", 5, make_single_trip_feed(""))), expected
    )
    assert_same_rows(
        merge_archives(delivery(3, "a", 5, make_single_trip_feed(""))), expected
    )


def test_only_accepted_archives_are_published(spark, target):
    archives = [
        delivery(1, "sound", 1, make_single_trip_feed("XY")),
        delivery(2, "repeated stop", 1, make_single_trip_feed("XX")),
        delivery(3, "headers only", 1, dict.fromkeys(make_single_trip_feed(""), [])),
        (4, "no zip", march_datetime(1), march_datetime(1), b"?"),
    ]
    validation_df = feeds.accept_feed_versions(
        frame(spark, "feed_archives", archives), target
    )
    expected = [(1, 0, 0, 0, 0, 2, 2.0, True), (2, 3, 0, 0, 0, 4, 4.0, False)]
    assert_same_rows(
        validation_df.drop("feed_id"), [*expected, (3, 0, 0, 0, 0, None, None, False)]
    )
    assert_same_rows(
        target[feeds.ACCEPTED_STOP_SERVICE].select("archive_id"), [(1,), (1,)]
    )
    rejection_reasons = dict(
        target[feeds.REJECTED_ARCHIVES].select("archive_id", "reason").collect()
    )
    assert "stg_stops stop_id unique" in rejection_reasons[2]
    assert "total is missing" in rejection_reasons[3]
    assert "bad_archive" in rejection_reasons[4]


@contextmanager
def dying_after_a_write(catalog_steps: int = 2, table: str | None = None):
    """Inject a failure after a batch is written and `catalog_steps` catalog updates have completed.

    The first step registers the batch in the catalog, and the second drops the batches it replaces.
    """
    original_set_partitions = Namespace._set_partitions

    def set_partitions_then_fail(
        namespace: Namespace, name: str, batches: dict
    ) -> None:
        if table not in (None, name):
            return original_set_partitions(namespace, name, batches)
        existing_batches = dict.fromkeys(namespace.batch_ids(name))
        original_set_partitions(
            namespace,
            name,
            [existing_batches, existing_batches | batches, batches][catalog_steps],
        )
        raise InterruptedError

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(Namespace, "_set_partitions", set_partitions_then_fail)
        yield


@pytest.fixture
def stream_with_a_stop(tmp_path, target):
    """Return a runner that streams two files, injects a failure on the second, and restarts from storage."""

    def run(
        start_stream,
        table: str,
        first_batch: list,
        second_batch: list,
        catalog_steps: int = 2,
    ) -> Namespace:
        inbox = Inbox(str(tmp_path))
        pq.write_table(
            builders.make_arrow_table(table, first_batch), tmp_path / "first.parquet"
        )
        start_stream(inbox, target).awaitTermination()
        pq.write_table(
            builders.make_arrow_table(table, second_batch), tmp_path / "second.parquet"
        )
        with dying_after_a_write(catalog_steps), pytest.raises(StreamingQueryException):
            start_stream(inbox, target).awaitTermination()
        recovered = Namespace(target.spark, target.name, target.folder.uri)
        start_stream(inbox, recovered).awaitTermination()
        return recovered

    return run


@pytest.mark.parametrize(
    "catalog_steps", [0, 1], ids=["after the write", "after adding the partition"]
)
def test_failure_during_compaction_does_not_double_count(
    spark, stream_with_a_stop, catalog_steps
):
    calls = make_valid_feed()["stop_times"]
    raw_tables = make_frames(spark, make_valid_feed())
    recovered = stream_with_a_stop(
        lambda inbox, target: call_streams.stream_departure_facts(
            inbox, raw_tables, target, max_batches=1
        ),
        *("stop_times", calls[:300], calls[300:], catalog_steps),
    )
    for df in (recovered[FACTS], recovered[IncrementalFacts(recovered).table.changes]):
        assert_same_rows(
            df.groupBy().sum("departures_per_service_day", "departures_per_week"),
            [(436, 1440.96)],
        )


@pytest.mark.parametrize("max_batches", [1, 5], ids=["compacted", "appended"])
def test_streamed_facts_equal_batch_facts(spark, stream_with_a_stop, max_batches):
    calls = make_valid_feed()["stop_times"]
    raw_tables = make_frames(
        spark, make_valid_feed() | {"stop_times": calls + calls[300:330]}
    )
    recovered = stream_with_a_stop(
        lambda inbox, target: call_streams.stream_departure_facts(
            inbox, raw_tables, target, max_batches
        ),
        "stop_times",
        calls[:330],
        calls[300:],
    )
    assert_same_rows(recovered[FACTS], ServiceModel(raw_tables)[FACTS])


def test_trip_id_lookup_is_materialized_only_for_small_batches(
    spark, stream_with_a_stop, monkeypatch
):
    feed = make_single_trip_feed("AB") | {
        "trips": [(trip_id, "R", "S") for trip_id in "TUV"]
    }
    large_batch = make_trip_calls("T", "ABC") + make_trip_calls("U", "AB")
    small_batch = make_trip_calls("V", "A")
    raw_tables = make_frames(spark, feed | {"stop_times": large_batch + small_batch})
    lookup_trip_ids = set()
    original_materialize = call_streams.materialize_lookup

    def spy_materialize_lookup(trip_ids_df, label):
        lookup_trip_ids.update(row.trip_id for row in trip_ids_df.collect())
        return original_materialize(trip_ids_df, label)

    monkeypatch.setattr(call_streams, "materialize_lookup", spy_materialize_lookup)
    recovered = stream_with_a_stop(
        lambda inbox, target: call_streams.stream_departure_facts(
            inbox, raw_tables, target
        ),
        "stop_times",
        large_batch,
        small_batch,
    )
    assert_same_rows(recovered[FACTS], ServiceModel(raw_tables)[FACTS])
    assert lookup_trip_ids == {"V"}


def test_streamed_calls_are_classified_once_by_first_matching_rule(
    spark, stream_with_a_stop
):
    # The invalid calls are synthetic test data.
    calls_by_outcome = {
        "accepted": ("T", None, "30:00:00", "A", ""),
        "untimed": (None, "8:00:00", "", "A", "x"),
        "null_id": ("T", None, "soon", None, "1"),
        "malformed": ("other", None, "31:00:00", "A", "3a"),
        "out_of_range": ("other", None, "30:00:01", "A", "1"),
        "unknown_trip": ("other", None, "8:00:00", "A", "1"),
    }
    trips_df = frame(spark, "trips", [("T",), ("T",)])
    recovered = stream_with_a_stop(
        lambda inbox, target: call_streams.stream_call_validation(
            inbox, trips_df, target
        ),
        "stop_times",
        list(calls_by_outcome.values()),
        list(calls_by_outcome.values()),
    )
    expected = [(outcome, 2, int(outcome != "untimed")) for outcome in calls_by_outcome]
    assert_same_rows(call_streams.summarize_validation(recovered), expected)


def test_streamed_stops_are_assigned_exactly_once(spark, stream_with_a_stop):
    zone_polygon = builders.polygon(builders.box(121000, 488000, 122000, 489000))
    zones_df = frame(spark, "buurten", [builders.make_zone("Z", zone_polygon)])
    stop_in_zone = ("A", None, "52.38", "4.9")
    recovered = stream_with_a_stop(
        lambda inbox, target: stream_stop_assignment(inbox, zones_df, target),
        "stops",
        [stop_in_zone, (*stop_in_zone, "1")],
        [stop_in_zone, ("B", None, "52", "4")],
    )
    assignments_df = recovered[STOP_ASSIGNMENTS].select(
        "stop_id", "buurtcode", "matched"
    )
    assert_same_rows(
        assignments_df, [("A", "Z", True), ("A", "Z", True), ("B", None, False)]
    )


def test_newer_streamed_version_replaces_entire_feed(stream_with_a_stop):
    first_batch = [
        delivery(1, "a", 5, make_single_trip_feed("XY")),
        delivery(2, "b", 5, make_single_trip_feed("X")),
    ]
    second_batch = [
        delivery(3, "a", 6, make_single_trip_feed("Z")),
        delivery(4, "b", 4, make_single_trip_feed("Z")),
    ]
    recovered = stream_with_a_stop(
        stream_feed_service, "feed_archives", first_batch, second_batch
    )
    report_df = feeds.CurrentFeeds(recovered, STOP_SERVICE).rows.read()
    assert_same_rows(report_df.select("archive_id", "stop_id"), [(3, "Z"), (2, "X")])


DELETION = make_revision(2, "T", "delete", 20)
LATE_ARRIVALS = [
    DELETION,
    make_revision(3, "T", "upsert", 1, "R", hours_late=2),
    make_revision(4, None, None, 1, hours_late=1),
]


def test_late_upsert_does_not_restore_deleted_trip(stream_with_a_stop):
    start_stream = partial(revision_streams.stream_trip_state, state_partitions=3)
    recovered = stream_with_a_stop(
        start_stream, "trip_revisions", [DELETION] * 2, LATE_ARRIVALS
    )
    expected = [("T", 2, march_datetime(20), None, None, None, True, 2)]
    assert_same_rows(recovered[revision_streams.TRIP_STATE], expected)
    assert len(recovered.folder.glob("_checkpoints/*/state/0/[0-9]*")) == 3


def test_late_revisions_are_counted_once_by_event_date(stream_with_a_stop):
    start_stream = revision_streams.stream_revision_activity
    recovered = stream_with_a_stop(
        start_stream, "trip_revisions", [DELETION] * 2, LATE_ARRIVALS
    )
    expected = [
        (march_datetime(1).date(), 2, 1, 0, 1),
        (march_datetime(20).date(), 1, 0, 1, 0),
    ]
    assert_same_rows(recovered[revision_streams.REVISION_ACTIVITY], expected)
