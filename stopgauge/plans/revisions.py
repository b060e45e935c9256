"""Jobs that merge incoming trip revisions into stored tables."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from stopgauge.operators import revisions as changes
from stopgauge.operators.service import FACT_COLUMNS, counted_departures
from stopgauge.plans.findings import log_findings
from stopgauge.plans.live_facts import IncrementalFacts
from stopgauge.plans.model import CALLS, FACTS, TRIPS, ServiceModel
from stopgauge.session import run_concurrently
from stopgauge.sources.keyed_table import MAX_BATCHES, KeyedTable
from stopgauge.sources.namespace import BATCH_COLUMN, Namespace
from stopgauge.sources.scratch import materialize_lookup, release
from stopgauge.sources.storage import StoragePath

COUNTED_TRIPS = "counted_trips"
WINNING_REVISIONS = "winning_revisions"
UNUSABLE_REVISIONS = "unusable_revisions"
FACT_CHANGES = "last_fact_changes"


def merge_trip_revisions(revisions: DataFrame, raw: Namespace) -> DataFrame:
    """Merge upserts and deletes into the raw table ``trips``, and return it.

    The merge is idempotent and atomic: readers see the previous version until the merged table is
    fully written.
    """
    raw.replace(
        "trips",
        changes.apply_revisions(raw["trips"], _store_latest_revisions(revisions, raw)),
    )
    return raw["trips"]


def store_refreshable_facts(raw: Namespace, target: Namespace) -> None:
    """Build the facts from all stop times, and store them with a snapshot of their source trips."""
    facts = IncrementalFacts(target)
    model = ServiceModel(raw)
    batch_id = 1 + max([facts.table.last_batch(), *target.batch_ids(COUNTED_TRIPS)])
    target.append(COUNTED_TRIPS, model.rated_trips, batch_id, whole=True)
    facts.start_over(counted_departures(model[CALLS], target[COUNTED_TRIPS]), batch_id)
    facts.publish(counted_from=_get_static_input_signatures(raw))


def refresh_facts(
    revisions: DataFrame,
    raw: Namespace,
    target: Namespace,
    max_batches: int = MAX_BATCHES,
) -> DataFrame:
    """Run ``merge_trip_revisions``, incrementally update the facts in ``target`` and return those that changed.

    Revised trips are compared with ``counted_trips``, a changelog of the trips reflected in the facts, so it
    does not matter which job merged a revision. Signed deltas are computed only for the stop times of changed
    trips, and only the affected facts are rewritten. The changelog is written ahead of the facts, so entries
    left unapplied by an interrupted run are applied by the next one.

    The facts are fully rebuilt first if another job built them or their other inputs have changed.
    """
    if FACTS not in target or target.receipt(FACTS).notes.get(
        "counted_from"
    ) != _get_static_input_signatures(raw):
        store_refreshable_facts(raw, target)
    facts = IncrementalFacts(target, max_batches)
    logged_batch_ids = target.batch_ids(COUNTED_TRIPS)
    last_applied_id = max(facts.table.last_batch(), logged_batch_ids[0])
    batch_id = logged_batch_ids[-1] + 1
    if len(logged_batch_ids) >= max_batches and last_applied_id == logged_batch_ids[-1]:
        target.append(
            COUNTED_TRIPS,
            changes.sum_signed_counts(target[COUNTED_TRIPS].drop(BATCH_COLUMN)),
            batch_id,
            whole=True,
        )
        last_applied_id, batch_id = batch_id, batch_id + 1

    merge_trip_revisions(revisions, raw)
    model = ServiceModel(raw)
    revised_trip_ids = materialize_lookup(
        raw[WINNING_REVISIONS].select("trip_id"), "revised"
    )
    model[TRIPS] = model[TRIPS].join(revised_trip_ids, "trip_id", "left_semi")
    counted_trips = target[COUNTED_TRIPS].join(revised_trip_ids, "trip_id", "left_semi")
    target.append(
        COUNTED_TRIPS, changes.trip_changes(counted_trips, model.rated_trips), batch_id
    )

    pending_deltas = materialize_lookup(
        target[COUNTED_TRIPS].filter(col(BATCH_COLUMN) > last_applied_id), "pending"
    )
    before, after = facts.change(model[CALLS].join(pending_deltas, "trip_id"), batch_id)
    target.replace(
        FACT_CHANGES, changes.fact_changes(before, after.select(*FACT_COLUMNS))
    )
    release(revised_trip_ids, pending_deltas, before, after)
    return target[FACT_CHANGES]


def _get_static_input_signatures(raw: Namespace) -> list[str]:
    """Return signatures of the tables that the facts depend on but that revisions do not modify."""
    paths = (
        raw.receipt(table).path for table in ("stop_times", "routes", "calendar_dates")
    )
    return [StoragePath(raw.spark, path).signature() for path in paths]


def _store_latest_revisions(revisions: DataFrame, target: Namespace) -> DataFrame:
    """Store the latest valid revision of each trip, and quarantine invalid revisions.

    Deletes are retained as tombstones, so a late-arriving older upsert cannot restore a deleted trip.
    """
    all_revisions = revisions
    if WINNING_REVISIONS in target:
        all_revisions = revisions.unionByName(
            target[WINNING_REVISIONS], allowMissingColumns=True
        )
    invalid_revisions = revisions.filter(~changes.is_valid_revision())
    run_concurrently(
        target.spark,
        lambda: target.replace(
            WINNING_REVISIONS, changes.winning_revisions(all_revisions)
        ),
        lambda: KeyedTable(target, UNUSABLE_REVISIONS, ("revision_id",)).replace_keys(
            invalid_revisions
        ),
        lambda: log_findings(
            invalid_revisions,
            f"revisions were set aside in {target.name}.{UNUSABLE_REVISIONS}",
        ),
    )
    return target[WINNING_REVISIONS]
