"""Salted joins between rows and their group aggregates, for skewed grouping keys."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, getbit, lit, pmod, xxhash64

SALTS = "salts"

# One salt per bit of a long.
_SALT_COUNT = 64


@dataclass(frozen=True)
class SaltedGroups:
    """Groups rows by ``keys`` and distributes each group over 64 salts by hashing the ``dealt_by`` columns.

    Each aggregate row records its group's salts in the ``SALTS`` bitmask and is replicated only for
    those salts. A large group is therefore joined by many tasks, a single-row group still costs one row,
    and hot keys need not be detected in advance. Adaptive query execution can split those tasks further.
    """

    keys: Sequence[str]
    dealt_by: Sequence[str]

    def aggregate(self, df: DataFrame, **aggs: Column) -> DataFrame:
        """Return one row per group with its ``keys``, its ``SALTS`` bitmask and the given aggregates."""
        return (
            self._salted(df)
            .groupBy(*self.keys)
            .agg(
                expr(f"bit_or(shiftleft(1L, salt)) AS {SALTS}"),
                *(aggs[name].alias(name) for name in aggs),
            )
        )

    def join(
        self, df: DataFrame, groups_df: DataFrame, how: str = "inner"
    ) -> DataFrame:
        """Join ``df`` to ``groups_df``, which must derive from ``aggregate(df)``. Inner and left-sided joins only."""
        replicated_df = (
            groups_df.withColumn(
                "salt", expr(f"explode(sequence(0, {_SALT_COUNT - 1}))")
            )
            .filter(getbit(SALTS, "salt") == 1)
            .drop(SALTS)
        )
        return (
            self._salted(df).join(replicated_df, [*self.keys, "salt"], how).drop("salt")
        )

    def with_totals(self, df: DataFrame, **aggs: Column) -> DataFrame:
        """Add the given group aggregates to each row, dropping rows with a null key."""
        return self.join(df, self.aggregate(df, **aggs))

    def _salted(self, df: DataFrame) -> DataFrame:
        return df.withColumn(
            "salt", pmod(xxhash64(*self.dealt_by), lit(_SALT_COUNT)).cast("int")
        )
