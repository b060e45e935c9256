"""A table that supports upserts by key, at a cost proportional to the size of the change."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from stopgauge.frames import join_null_safe
from stopgauge.sources.namespace import BATCH_COLUMN, Namespace

MAX_BATCHES = 32

_PLACEHOLDER = "is_placeholder"


@dataclass(frozen=True)
class KeyedTable:
    """A merge-on-read table backed by a change log, since plain Parquet cannot be updated in place.

    Each batch appends the new rows for changed keys to ``NAME_changes``. The view ``NAME`` returns
    each key's rows from the latest batch containing that key. Once there are ``max_batches`` batches,
    the next write compacts its changes and all current rows into a single batch, so read
    performance does not degrade over time.
    """

    namespace: Namespace
    name: str
    key: tuple[str, ...]
    max_batches: int = MAX_BATCHES

    @property
    def changes(self) -> str:
        return f"{self.name}_changes"

    def exists(self) -> bool:
        return self.name in self.namespace

    def has_batch(self, batch_id: int) -> bool:
        return self.namespace.has_batch(self.changes, batch_id)

    def read(self) -> DataFrame:
        return self.namespace[self.name]

    def read_keys(self, keys: DataFrame) -> DataFrame:
        """Return the current rows for ``keys``. If ``keys`` is broadcast, no other rows are shuffled."""
        changes_df = join_null_safe(
            self.namespace[self.changes], keys, self.key, "left_semi"
        )
        latest_batches_df = changes_df.groupBy(*self.key).agg(
            F.max(BATCH_COLUMN).alias(BATCH_COLUMN)
        )
        current_df = join_null_safe(
            changes_df, latest_batches_df, latest_batches_df.columns, "left_semi"
        )
        return current_df.filter(~col(_PLACEHOLDER)).drop(_PLACEHOLDER, BATCH_COLUMN)

    def last_batch(self) -> int:
        """Return the latest batch ID, or -1 if there are no batches."""
        return max(self.namespace.batch_ids(self.changes), default=-1)

    def replace_keys(
        self,
        df: DataFrame,
        *,
        keys: DataFrame | None = None,
        batch_id: int | None = None,
        whole: bool = False,
    ) -> None:
        """Upsert ``df``, replacing all stored rows with matching keys. Key matching is null-safe.

        ``keys`` lists additional keys to replace; those with no new rows are deleted. Streaming jobs
        pass their ``batch_id`` so that a replayed batch is ignored. ``whole`` overwrites the entire table.
        """
        batch_ids = self.namespace.batch_ids(self.changes)
        if batch_id is None:
            batch_id = self.last_batch() + 1
        changes_df = df.withColumn(_PLACEHOLDER, lit(False))
        if keys is not None:
            tombstones_df = keys.select(*self.key, lit(True).alias(_PLACEHOLDER))
            changes_df = changes_df.unionByName(tombstones_df, allowMissingColumns=True)
        should_compact = (
            not whole and len(batch_ids) >= self.max_batches and self.exists()
        )
        if should_compact:
            unchanged_df = join_null_safe(
                self.read(), changes_df.select(*self.key), self.key, "left_anti"
            )
            changes_df = changes_df.unionByName(
                unchanged_df.withColumn(_PLACEHOLDER, lit(False))
            )
        self.namespace.append(
            self.changes, changes_df, batch_id, whole=whole or should_compact
        )
        self.namespace.create_view(self.name, self._latest_rows_sql(df.columns))

    def _latest_rows_sql(self, columns: list[str]) -> str:
        changes_table = self.namespace.qualified(self.changes)
        key_columns = ", ".join(f"`{column}`" for column in self.key)
        join_condition = " AND ".join(
            f"c.`{name}` <=> latest.`{name}`" for name in (*self.key, BATCH_COLUMN)
        )
        return f"""
            SELECT {", ".join(f"c.`{column}`" for column in columns)}
            FROM {changes_table} AS c
            LEFT SEMI JOIN (
                SELECT {key_columns}, max({BATCH_COLUMN}) AS {BATCH_COLUMN} FROM {changes_table} GROUP BY {key_columns}
            ) AS latest ON {join_condition}
            WHERE NOT c.{_PLACEHOLDER}"""
