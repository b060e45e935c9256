"""Versioning and change detection for successive deliveries of an operator's timetable.

``deliveries`` are complete archives, identified by ``feed_id``, ``archive_id`` and ``published_at``.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    concat,
    concat_ws,
    lag,
    lead,
    length,
    lit,
    max_by,
    row_number,
    struct,
    when,
)

from stopgauge.frames import COPIES_COLUMN
from stopgauge.functions.measures import exact_sum
from stopgauge.operators.service import WEEKLY_DEPARTURES_COLUMN

ID_COLUMNS = ("stop_id", "parent_station", "trip_id", "route_id", "service_id")


def newest_deliveries(deliveries: DataFrame) -> DataFrame:
    """Return each feed's latest delivery by ``published_at``, breaking ties by highest ``archive_id``."""
    latest = F.max(struct("published_at", "archive_id")).alias("newest")
    return deliveries.groupBy("feed_id").agg(latest).select("feed_id", "newest.*")


def prefix_ids_with_feed(records: DataFrame) -> DataFrame:
    """Format each id as ``LENGTH:FEED:ID`` to prevent collisions across feeds. Nulls are preserved."""
    prefix = concat_ws(":", length("feed_id"), "feed_id", lit(""))
    return records.withColumns(
        {name: concat(prefix, name) for name in ID_COLUMNS if name in records.columns}
    )


def feed_versions(deliveries: DataFrame) -> DataFrame:
    """Number each feed's versions and add ``previous_archive_id`` and ``superseded_at``.

    Deliveries with the same publication time are deduplicated, keeping the highest archive id.
    """
    feed_window = Window.partitionBy("feed_id").orderBy("published_at")
    return (
        deliveries.groupBy("feed_id", "published_at")
        .agg(F.max("archive_id").alias("archive_id"))
        .withColumns(
            {
                "version": row_number().over(feed_window),
                "previous_archive_id": lag("archive_id").over(feed_window),
                "superseded_at": lead("published_at").over(feed_window),
            }
        )
    )


def route_levels(departures: DataFrame) -> DataFrame:
    """Sum weekly departures per archive and route."""
    return departures.groupBy("archive_id", "route_id").agg(
        exact_sum("days_per_week", times=COPIES_COLUMN).alias(WEEKLY_DEPARTURES_COLUMN)
    )


def route_service_history(service_levels: DataFrame, versions: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history per route, merging consecutive versions with equal weekly departures."""
    level_window = Window.partitionBy(
        "feed_id", "route_id", WEEKLY_DEPARTURES_COLUMN
    ).orderBy("version")
    # Gaps and islands: version minus row number is constant within a run of consecutive versions.
    island_id = col("version") - row_number().over(level_window)
    return (
        service_levels.join(versions, "archive_id")
        .withColumn("run", island_id)
        .groupBy("feed_id", "route_id", WEEKLY_DEPARTURES_COLUMN, "run")
        .agg(
            F.min("published_at").alias("valid_from"),
            max_by("superseded_at", "version").alias("valid_to"),
        )
        .selectExpr(
            "feed_id",
            "route_id",
            "valid_from",
            "valid_to",
            WEEKLY_DEPARTURES_COLUMN,
            "valid_to IS NULL AS is_current",
        )
    )


def stop_changes(stop_service: DataFrame, versions: DataFrame) -> DataFrame:
    """Return the stops that were added, removed, renamed, moved or had a service change in each version.

    A stop id can have several names and locations, so these are compared as sets. Each value is
    marked as occurring in the old version, the new version or both, which avoids collecting the sets.
    """
    diff_key = ["feed_id", "archive_id", "previous_archive_id", "stop_id"]
    diff_sides = versions.dropna(subset="previous_archive_id").selectExpr(
        *diff_key[:-1],
        "stack(2, previous_archive_id, false, archive_id, true) AS (source, is_new)",
    )
    unpivot_sql = """stack(2, 'name', stop_name, NULL, NULL, 'place', NULL, stop_latitude, stop_longitude)
        AS (trait, name, lat, lon)"""
    old_departures = col("old_departures")
    new_departures = col("new_departures")
    is_unmatched = old_departures.isNull() | new_departures.isNull()
    diff = (
        stop_service.dropna(subset="stop_id")
        .selectExpr(
            "archive_id AS source", "stop_id", WEEKLY_DEPARTURES_COLUMN, unpivot_sql
        )
        .join(diff_sides, "source")
        .groupBy(*diff_key, "trait", "name", "lat", "lon")
        .agg(
            F.max(when(~col("is_new"), col(WEEKLY_DEPARTURES_COLUMN))).alias(
                "old_departures"
            ),
            F.max(when(col("is_new"), col(WEEKLY_DEPARTURES_COLUMN))).alias(
                "new_departures"
            ),
        )
        .groupBy(*diff_key)
        .agg(
            bool_or(is_unmatched & (col("trait") == "name")).alias("names_differ"),
            bool_or(is_unmatched & (col("trait") == "place")).alias("places_differ"),
            F.max(old_departures).alias("old_departures"),
            F.max(new_departures).alias("new_departures"),
        )
    )
    change_type = (
        when(old_departures.isNull(), "added")
        .when(new_departures.isNull(), "removed")
        .otherwise("changed")
    )
    return diff.filter(
        col("names_differ") | col("places_differ") | (old_departures != new_departures)
    ).select(
        *diff_key,
        change_type.alias("change"),
        (col("names_differ") & ~is_unmatched).alias("renamed"),
        (col("places_differ") & ~is_unmatched).alias("moved"),
        old_departures,
        new_departures,
    )
