"""Queries that process new feed versions and individual trip revisions delivered by operators."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, to_date, trunc

from stopgauge.plans import feeds, revisions
from stopgauge.plans.model import DERIVED, FACTS, STAGED
from stopgauge.sources.namespace import Namespace
from stopgauge.sources.tables import ParquetFolder


def accept_feed_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate and reconcile every delivered version, publish those that pass, and return the verdicts."""
    archives = ParquetFolder(spark, data_dir)["feed_archives"]
    return feeds.accept_feed_versions(archives, Namespace.scratch(spark, "feeds"))


def incremental_departure_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the facts for each feed's latest version, loaded incrementally in monthly batches."""
    facts = feeds.CurrentFeeds(Namespace.scratch(spark, "feeds"), FACTS)
    archives = ParquetFolder(spark, data_dir)["feed_archives"]
    for batch in list(feeds.iter_monthly_batches(archives)) or [archives]:
        facts.apply(batch)
    return facts.rows.read()


def route_service_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each route's weekly service level history, merging the latest month into the earlier months."""
    archives = ParquetFolder(spark, data_dir)["feed_archives"]
    target = Namespace.scratch(spark, "feeds")
    latest_month = archives.select(
        trunc(to_date(F.max("received_at")), "month")
    ).first()[0]
    is_latest_month = col("received_at") >= lit(latest_month)
    feeds.merge_route_history(archives.filter(~is_latest_month), target)
    return feeds.merge_route_history(archives.filter(is_latest_month), target)


def feed_stop_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stops that change between consecutive versions of each feed."""
    return feeds.detect_feed_stop_changes(
        ParquetFolder(spark, data_dir)["feed_archives"]
    )


def merge_operator_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge each operator's latest version into one timetable, and return its neighbourhood report."""
    tables = ParquetFolder(spark, data_dir)
    target = Namespace.scratch(spark, "merged")
    return feeds.merge_operator_feeds(
        tables["feed_archives"], tables["buurten"], target
    )
