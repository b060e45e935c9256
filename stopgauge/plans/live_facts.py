"""An incrementally maintained fact table whose update cost scales with the size of the change."""

from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, collect_list, inline, struct

from stopgauge.frames import COPIES_COLUMN
from stopgauge.operators.service import (
    FACT_COLUMNS,
    FACT_KEY,
    departures_by_route,
    fact_measures,
)
from stopgauge.plans.model import FACTS
from stopgauge.sources.keyed_table import MAX_BATCHES, KeyedTable
from stopgauge.sources.namespace import Namespace
from stopgauge.sources.scratch import materialize, materialize_lookup, release

FACTS_WITH_ROUTES = f"{FACTS}_with_routes"


class IncrementalFacts:
    """Maintains ``fct_departures`` as a view over facts stored with per-route departure counts.

    Distinct route counts are not additive, but per-route departure counts are. An update therefore reads
    only its own departures and the affected fact rows, and rewrites only those rows.
    """

    def __init__(self, target: Namespace, max_batches: int = MAX_BATCHES) -> None:
        self._target = target
        self.table = KeyedTable(target, FACTS_WITH_ROUTES, FACT_KEY, max_batches)

    def start_over(self, departures: DataFrame, batch_id: int) -> None:
        """Overwrite all stored facts with those aggregated from the given departure counts."""
        self.table.replace_keys(
            _aggregate_facts_with_routes(departures), batch_id=batch_id, whole=True
        )

    def add(self, departures: DataFrame, batch_id: int) -> None:
        """Apply departure count deltas, whose ``copies`` may be negative. A replayed batch is ignored."""
        if not self.table.exists():
            self.start_over(departures, batch_id)
        elif not self.table.has_batch(batch_id):
            deltas, affected_keys = _get_counts_and_keys(departures)
            self._store(
                _merge_route_counts(self.table.read_keys(affected_keys), deltas),
                deltas,
                batch_id,
            )
            release(deltas, affected_keys)

    def change(
        self, departures: DataFrame, batch_id: int
    ) -> tuple[DataFrame, DataFrame]:
        """Apply a new batch as ``add`` does, and return the affected facts before and after the update."""
        deltas, affected_keys = _get_counts_and_keys(departures)
        before = materialize(self.table.read_keys(affected_keys), "before")
        after = materialize(_merge_route_counts(before, deltas), "after")
        self._store(after, deltas, batch_id)
        release(deltas, affected_keys)
        return before, after

    def publish(self, **notes: Any) -> None:
        """Ensure that ``fct_departures`` is a view over these facts, and record ``notes`` as its metadata."""
        query = f"SELECT {', '.join(FACT_COLUMNS)} FROM {self._target.qualified(FACTS_WITH_ROUTES)}"
        self._target.create_view(
            FACTS, query, reading=(self._target, self.table.changes), **notes
        )

    def _store(self, facts: DataFrame, deltas: DataFrame, batch_id: int) -> None:
        # Only keys with a negative delta can need their fact row deleted.
        self.table.replace_keys(
            facts, keys=deltas.filter(col(COPIES_COLUMN) < 0), batch_id=batch_id
        )


def _get_counts_and_keys(departures: DataFrame) -> tuple[DataFrame, DataFrame]:
    deltas = materialize(
        departures_by_route(departures).filter(col(COPIES_COLUMN) != 0), "counts"
    )
    return deltas, materialize_lookup(deltas.select(*FACT_KEY).distinct(), "touched")


def _merge_route_counts(facts: DataFrame, deltas: DataFrame) -> DataFrame:
    return _aggregate_facts_with_routes(
        deltas.unionByName(facts.select(*FACT_KEY, "days_per_week", inline("routes")))
    )


def _aggregate_facts_with_routes(departures: DataFrame) -> DataFrame:
    return (
        departures_by_route(departures)
        .filter(col(COPIES_COLUMN) != 0)
        .groupBy(*FACT_KEY, "days_per_week")
        .agg(
            *fact_measures(),
            collect_list(struct("route_id", COPIES_COLUMN)).alias("routes"),
        )
    )
