"""Jobs that process the zipped timetables delivered by regional operators.

IDs are only meaningful within their archive. All archives in a batch share one query plan in which every
join and grouping key includes the archive, so the number of Spark jobs does not grow with the batch size.
"""

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array_size,
    col,
    collect_list,
    concat_ws,
    expr,
    lit,
    sort_array,
    struct,
    to_date,
    trunc,
    when,
    zeroifnull,
)

from stopgauge.frames import union_all
from stopgauge.operators.feed_versions import (
    feed_versions,
    newest_deliveries,
    route_levels,
    route_service_history,
    stop_changes,
    prefix_ids_with_feed,
)
from stopgauge.operators.reconcile import legacy_service_level, reconcile
from stopgauge.operators.service import service_by_zone_over_feeds
from stopgauge.plans.findings import record_findings
from stopgauge.plans.model import (
    CALENDAR,
    CALLS,
    FACTS,
    STOP_SERVICE,
    STOPS,
    TRIPS,
    ZONE_SERVICE,
    ServiceModel,
)
from stopgauge.plans.quality import (
    CHECK_KEY,
    CHECKS,
    malformed_values,
    build_quality_report,
)
from stopgauge.session import run_concurrently, map_concurrently
from stopgauge.sources.archives import UnpackedArchives, unpack_archives
from stopgauge.sources.keyed_table import KeyedTable
from stopgauge.sources.namespace import Namespace
from stopgauge.sources.schemas import FEED_TABLES
from stopgauge.sources.scratch import materialize, materialize_lookup, release

ARCHIVE_SCOPE = ("feed_id", "archive_id")

ARCHIVE_VERDICTS = "archive_verdicts"
REJECTED_ARCHIVES = "rejected_archives"
ACCEPTED_STOP_SERVICE = "accepted_service_level_by_stop"
MERGED_ARCHIVES = "merged_archives"
EXCLUDED_FEEDS = "feeds_left_out"
ROUTE_HISTORY = "route_service_history"

# Feeds contain no zone geometry, so the zone checks do not apply.
FEED_CHECKS = tuple(
    check
    for check in CHECKS
    if check.relation in (STOPS, CALLS, TRIPS, CALENDAR, FACTS, STOP_SERVICE)
)


def _unpack_deliveries(archives: DataFrame) -> tuple[UnpackedArchives, DataFrame]:
    """Unpack and materialize the archives, and return them along with the complete deliveries."""
    unpacked = unpack_archives(archives, complete_only=True).stored()
    deliveries = archives.select("feed_id", "published_at", "archive_id")
    return unpacked, deliveries.join(unpacked.incomplete, "archive_id", "left_anti")


@contextmanager
def open_chosen(
    archives: DataFrame, choose: Callable[[DataFrame], DataFrame]
) -> Iterator[tuple[UnpackedArchives, DataFrame]]:
    """Yield the unpacked records and the metadata of the complete deliveries selected by ``choose``.

    The first pass optimistically assumes that every archive is complete. A second pass unpacks
    fallback archives only where a selected one turns out to be incomplete.
    """
    deliveries = archives.select("feed_id", "published_at", "archive_id")
    candidates = materialize_lookup(
        choose(deliveries).select("archive_id", lit(True).alias("hoped")), "hoped"
    )
    flagged_archives = archives.join(candidates, "archive_id", "left")
    passes = [
        unpack_archives(
            flagged_archives, complete_only=True, records_if=col("hoped")
        ).stored()
    ]
    selected = materialize(
        choose(deliveries.join(passes[0].incomplete, "archive_id", "left_anti")),
        "chosen",
    )
    fallbacks = selected.join(candidates, "archive_id", "left_anti")
    if not fallbacks.isEmpty():
        passes.append(
            unpack_archives(
                archives.join(fallbacks, "archive_id", "left_semi")
            ).stored()
        )
    yield UnpackedArchives(union_all(unpacked.rows for unpacked in passes)), selected
    release(candidates, selected, *(unpacked.rows for unpacked in passes))


def merge_operator_feeds(
    archives: DataFrame, zones: DataFrame, target: Namespace
) -> DataFrame:
    """Merge each feed's latest complete version into one raw timetable and publish it with its zone report.

    Every ID is prefixed with its feed, so the merged tables can be built like a single feed. The job also
    records the archive used for each feed, and the feeds that have no complete archive.
    """
    with open_chosen(archives, newest_deliveries) as (unpacked, latest):
        tables = {
            name: prefix_ids_with_feed(unpacked[name]) for name in FEED_TABLES
        } | {MERGED_ARCHIVES: latest}
        for draft in map_concurrently(
            target.spark, lambda name: target.draft(name, tables[name]), tables
        ).values():
            target.publish(draft)
    excluded_feeds = (
        archives.select("feed_id")
        .distinct()
        .join(target[MERGED_ARCHIVES], "feed_id", "left_anti")
    )
    record_findings(target, EXCLUDED_FEEDS, excluded_feeds)
    model = ServiceModel(
        {name: target[name] for name in FEED_TABLES} | {"buurten": zones}
    )
    stop_feeds = target["stops"].select("stop_id", "feed_id").distinct()
    target.replace(
        ZONE_SERVICE,
        service_by_zone_over_feeds(model.weekly_by_stop_row, model.matches, stop_feeds),
    )
    return target[ZONE_SERVICE]


def accept_feed_versions(archives: DataFrame, target: Namespace) -> DataFrame:
    """Build, validate and reconcile each archive independently; return a verdict per complete archive.

    The stop report is published for accepted archives only. Rejected and incomplete archives are
    published with their rejection reasons.
    """
    unpacked, deliveries = _unpack_deliveries(archives)
    model = ServiceModel(unpacked, ARCHIVE_SCOPE).materialize(FACTS, STOP_SERVICE)
    target.replace(ARCHIVE_VERDICTS, _compute_verdicts(model, deliveries))
    verdicts = target[ARCHIVE_VERDICTS]
    accepted = model[STOP_SERVICE].join(
        verdicts.filter("accepted"), list(ARCHIVE_SCOPE), "left_semi"
    )
    rejected = verdicts.filter("NOT accepted").select("archive_id", "feed_id", "reason")
    run_concurrently(
        target.spark,
        lambda: target.replace(ACCEPTED_STOP_SERVICE, accepted),
        lambda: record_findings(
            target, REJECTED_ARCHIVES, rejected.unionByName(unpacked.incomplete)
        ),
    )
    return verdicts.drop("reason")


def _compute_verdicts(model: ServiceModel, deliveries: DataFrame) -> DataFrame:
    scope = list(model.scope)
    failed_checks = (
        build_quality_report(model, FEED_CHECKS)
        .filter(~col("passed"))
        .groupBy(*scope)
        .agg(sort_array(collect_list(concat_ws(" ", *CHECK_KEY))).alias("failed"))
    )
    malformed_counts = (
        malformed_values(model)
        .groupBy(*scope)
        .agg(F.sum("occurrences").alias("malformed_count"))
    )
    reconciled = reconcile(
        legacy_service_level(model.raw, scope), model[STOP_SERVICE], scope=scope
    )
    reason = concat_ws(
        "; ",
        "failed",
        when(col("malformed_count") > 0, "malformed values"),
        when(~col("keys_match"), "stops differ from the legacy report"),
        when(
            expr("total_not_lower IS NOT TRUE"),
            "total is missing or below the legacy report",
        ),
    )
    return (
        deliveries.join(failed_checks, scope, "left")
        .join(malformed_counts, scope, "left")
        .join(reconciled, scope, "left")
        .select(
            "archive_id",
            "feed_id",
            zeroifnull(array_size("failed")).cast("long").alias("failed_checks"),
            *(
                zeroifnull(column).alias(column)
                for column in ("malformed_count", "only_in_legacy", "only_in_new")
            ),
            "legacy_total",
            "new_total",
            (reason == "").alias("accepted"),
            reason.alias("reason"),
        )
    )


class CurrentFeeds:
    """Maintains one model relation across all feeds, using each feed's latest complete version.

    ``feed_RELATION`` holds the rows, ``feed_RELATION_versions`` each feed's current archive and
    ``feed_RELATION_incomplete`` the archives that could not be used.
    """

    def __init__(self, target: Namespace, relation: str) -> None:
        self.relation = relation
        self.rows = KeyedTable(target, f"feed_{relation}", ("feed_id",))
        self.versions = KeyedTable(target, f"feed_{relation}_versions", ("feed_id",))
        self.incomplete = KeyedTable(
            target, f"feed_{relation}_incomplete", ("archive_id",)
        )

    def apply(self, archives: DataFrame, batch_id: int | None = None) -> None:
        """Replace the rows of each feed that has a newer complete version in ``archives``.

        Versions are committed last to keep retries idempotent: a batch replayed after a failure either
        finds them and is a no-op, or does not and rewrites the same rows.
        """
        with open_chosen(
            archives, lambda deliveries: self._newer(newest_deliveries(deliveries))
        ) as (unpacked, newer):
            relation_df = ServiceModel(unpacked, ARCHIVE_SCOPE)[self.relation]
            run_concurrently(
                archives.sparkSession,
                lambda: self.rows.replace_keys(
                    relation_df, keys=newer, batch_id=batch_id
                ),
                lambda: self.incomplete.replace_keys(
                    unpacked.incomplete, batch_id=batch_id
                ),
            )
            self.versions.replace_keys(newer, batch_id=batch_id)

    def _newer(self, candidates: DataFrame) -> DataFrame:
        if not self.versions.exists():
            return candidates
        version = struct("published_at", "archive_id")
        current_versions = self.versions.read().select(
            "feed_id", version.alias("current")
        )
        return (
            candidates.join(current_versions, "feed_id", "left")
            .filter(col("current").isNull() | (version > col("current")))
            .drop("current")
        )


def iter_monthly_batches(archives: DataFrame) -> Iterator[DataFrame]:
    """Yield one batch of archives per calendar month of ``received_at``, oldest first."""
    month = trunc(to_date("received_at"), "month")
    for (first_day,) in sorted(archives.select(month).distinct().collect()):
        start = lit(first_day)
        end = add_months(lit(first_day), 1)
        yield archives.filter(
            (col("received_at") >= start) & (col("received_at") < end)
        )


def merge_route_history(archives: DataFrame, target: Namespace) -> DataFrame:
    """Merge deliveries into the stored history of each route's weekly service level, and return it.

    Route service levels are stored per archive, so a late-arriving version can split an earlier
    period without unpacking any archive again. History is rewritten only for the feeds in this
    batch, and reruns are idempotent.
    """
    levels_table = KeyedTable(target, "route_levels", ("archive_id",))
    deliveries_table = KeyedTable(target, "route_level_deliveries", ("archive_id",))
    history_table = KeyedTable(target, ROUTE_HISTORY, ("feed_id",))

    unpacked, deliveries = _unpack_deliveries(archives)
    run_concurrently(
        target.spark,
        lambda: levels_table.replace_keys(
            route_levels(ServiceModel(unpacked, ARCHIVE_SCOPE).departures)
        ),
        lambda: deliveries_table.replace_keys(deliveries),
    )
    release(unpacked.rows)
    versions = feed_versions(
        deliveries_table.read().join(archives, "feed_id", "left_semi")
    )
    history_table.replace_keys(
        route_service_history(levels_table.read(), versions), keys=archives
    )
    return history_table.read()


def detect_feed_stop_changes(archives: DataFrame) -> DataFrame:
    """Return the changes to each stop between consecutive versions of its feed."""
    unpacked, deliveries = _unpack_deliveries(archives)
    model = ServiceModel(unpacked, ARCHIVE_SCOPE)
    return stop_changes(model[STOP_SERVICE], feed_versions(deliveries))
