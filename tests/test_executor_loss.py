"""Multi-pass jobs return the same result when an executor's shuffle output is lost mid-run."""

import threading
from contextlib import contextmanager

import pytest

from stopgauge.queries import deliveries
from tests.compare import assert_same_rows, to_sorted_tuples


@contextmanager
def losing_shuffle_output(spark, times: int = 3, every_seconds: float = 0.7):
    """Simulate executor loss by periodically unregistering all shuffle output."""
    tracker = spark.sparkContext._jsc.sc().env().mapOutputTracker()
    stop_event = threading.Event()
    host = spark.sparkContext._jsc.sc().env().blockManager().blockManagerId().host()

    def remove_shuffle_output() -> None:
        for _ in range(times):
            if not stop_event.wait(every_seconds):
                tracker.removeOutputsOnHost(host)

    thread = threading.Thread(target=remove_shuffle_output)
    thread.start()
    try:
        yield
    finally:
        stop_event.set()
        thread.join()


@pytest.mark.parametrize(
    "query",
    [
        deliveries.incremental_departure_facts,
    ],
)
def test_result_is_unchanged_after_executor_loss(spark, data_root, query):
    folder = str(data_root / "sf0.001")
    expected = to_sorted_tuples(query(spark, folder))
    with losing_shuffle_output(spark):
        result = query(spark, folder)
    for cached_rdd in list(spark.sparkContext._jsc.getPersistentRDDs().values()):
        cached_rdd.unpersist(True)
    assert_same_rows(result, expected)
