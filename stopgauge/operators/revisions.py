"""Change data capture (CDC) for the trips table, and the resulting changes to the facts."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, lit, struct, when

from stopgauge.frames import COPIES_COLUMN, count_duplicates
from stopgauge.operators.service import FACT_KEY, WEEKLY_DEPARTURES_COLUMN
from stopgauge.sources.schemas import FEED_COLUMNS

UPSERT, DELETE = "upsert", "delete"

_TRIP_COLUMNS = FEED_COLUMNS["trips"]
_COUNT_COLUMNS = ("departures_per_service_day", "distinct_routes")


def is_valid_revision() -> Column:
    """Return whether a revision has a ``trip_id`` and is an upsert or a delete. Never null."""
    is_known_type = coalesce(col("change_type").isin(UPSERT, DELETE), lit(False))
    return col("trip_id").isNotNull() & is_known_type


def latest_revision() -> Column:
    """Return an aggregate that selects the latest revision as a struct, breaking ties by highest id."""
    return F.max(
        struct("published_at", "revision_id", "change_type", *_TRIP_COLUMNS[1:])
    )


def winning_revisions(revisions: DataFrame) -> DataFrame:
    """Return the latest valid revision for each trip, regardless of arrival order or redeliveries."""
    latest_revisions = (
        revisions.filter(is_valid_revision())
        .groupBy("trip_id")
        .agg(latest_revision().alias("winner"))
    )
    return latest_revisions.select("trip_id", "winner.*")


def apply_revisions(trips: DataFrame, latest_revisions: DataFrame) -> DataFrame:
    """Remove all rows of each revised trip, and add one row for each upsert in ``latest_revisions``.

    ``revision_id`` identifies a row's source revision, and is null for rows that were never revised.
    """
    upserts = latest_revisions.filter(col("change_type") == UPSERT).select(
        *_TRIP_COLUMNS, "revision_id"
    )
    return trips.join(latest_revisions, "trip_id", "left_anti").unionByName(
        upserts, allowMissingColumns=True
    )


def trip_changes(previous: DataFrame, current: DataFrame) -> DataFrame:
    """Return the delta from the ``previous`` to the ``current`` rated trips, as rows with signed ``copies``."""
    deltas = current.unionByName(
        previous.select(*current.columns).withColumn(COPIES_COLUMN, -col(COPIES_COLUMN))
    )
    return sum_signed_counts(deltas)


def sum_signed_counts(deltas: DataFrame) -> DataFrame:
    """Sum the signed ``copies`` of each distinct row and drop rows that net to zero."""
    return count_duplicates(deltas, *deltas.drop(COPIES_COLUMN).columns).filter(
        col(COPIES_COLUMN) != 0
    )


def fact_changes(old_facts: DataFrame, new_facts: DataFrame) -> DataFrame:
    """Return the changed facts with their ``change`` type, old weekly departures and new values."""
    value_columns = ("days_per_week", *_COUNT_COLUMNS, WEEKLY_DEPARTURES_COLUMN)
    old_values = old_facts.select(
        *FACT_KEY, *(col(name).alias(f"old_{name}") for name in value_columns)
    )
    combined = old_values.unionByName(new_facts, allowMissingColumns=True)
    paired = combined.groupBy(*FACT_KEY).agg(
        *(F.max(name).alias(name) for name in combined.columns if name not in FACT_KEY)
    )
    change_type = (
        when(col(f"old_{WEEKLY_DEPARTURES_COLUMN}").isNull(), "insert")
        .when(col(WEEKLY_DEPARTURES_COLUMN).isNull(), DELETE)
        .when(
            expr(" OR ".join(f"{name} != old_{name}" for name in _COUNT_COLUMNS)),
            "update",
        )
    )
    changes = paired.select(
        *FACT_KEY,
        change_type.alias("change"),
        f"old_{WEEKLY_DEPARTURES_COLUMN}",
        *value_columns,
    )
    return changes.dropna(subset="change")
