"""Streaming ingestion of feed archives."""

from pyspark.sql.streaming import StreamingQuery

from stopgauge.plans.feeds import CurrentFeeds
from stopgauge.plans.model import STOP_SERVICE
from stopgauge.sources.namespace import Namespace
from stopgauge.streaming.inbox import Inbox


def stream_feed_service(inbox: Inbox, target: Namespace) -> StreamingQuery:
    """Update each operator's stop report to its latest complete feed version; see ``CurrentFeeds``."""
    reports = CurrentFeeds(target, STOP_SERVICE)
    archives = inbox.read(target.spark, "feed_archives")
    return inbox.start(reports.rows.name, archives, target, reports.apply)
