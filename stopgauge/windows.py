"""Window functions that preserve parallelism when partition keys are skewed."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    last,
    least,
    lit,
    max_by,
    min_by,
    when,
)

from stopgauge.frames import join_null_safe


@dataclass(frozen=True)
class SplitWindow:
    """A skew-tolerant window partitioned by ``keys`` and ordered by ``order``.

    A Spark window processes each group in a single task. If ``block`` names a column that splits
    each group into contiguous blocks, the window is evaluated per block instead. Each block is
    aggregated to one row, a second window over those aggregates computes the contribution of the
    other blocks, and the result is joined back. Without ``block`` these are ordinary window functions.
    """

    keys: tuple[str, ...]
    order: str
    block: str | None = None

    @property
    def partition(self) -> tuple[str, ...]:
        """The window's partition columns: ``keys``, plus ``block`` if set."""
        return (*self.keys, self.block) if self.block else self.keys

    @property
    def local(self) -> WindowSpec:
        """The window specification for rows within a single block."""
        return Window.partitionBy(*self.partition).orderBy(self.order)

    def total(self, df: DataFrame, output_col: str, value: Column) -> DataFrame:
        """Add a column with the sum of ``value`` over the whole group."""

        def window_fn(window: WindowSpec) -> Column:
            unbounded_window = window.rowsBetween(
                Window.unboundedPreceding, Window.unboundedFollowing
            )
            return F.sum(output_col).over(unbounded_window)

        return self._scan(
            df.withColumn(output_col, value),
            output_col,
            window_fn,
            F.sum(output_col),
            lambda _, b: b,
        )

    def sum_before(self, df: DataFrame, output_col: str, value: Column) -> DataFrame:
        """Add a column with the sum of ``value`` over the group's preceding rows, or 0 if there are none."""

        def window_fn(window: WindowSpec) -> Column:
            return coalesce(F.sum(output_col).over(_preceding_rows(window)), lit(0))

        return self._scan(
            df.withColumn(output_col, value),
            output_col,
            window_fn,
            F.sum(output_col),
            lambda a, b: a + b,
        )

    def min_before(self, df: DataFrame, output_col: str, value: Column) -> DataFrame:
        """Add a column with the minimum ``value`` over the group's preceding rows."""

        def window_fn(window: WindowSpec) -> Column:
            return F.min(output_col).over(_preceding_rows(window))

        return self._scan(
            df.withColumn(output_col, value),
            output_col,
            window_fn,
            F.min(output_col),
            least,
        )

    def previous(self, df: DataFrame, output_col: str, value: Column) -> DataFrame:
        """Add a column with the previous non-null ``value`` in the group."""

        def window_fn(window: WindowSpec) -> Column:
            return last(output_col, ignorenulls=True).over(_preceding_rows(window))

        last_non_null = max_by(output_col, self._order_if_filled(output_col))
        return self._scan(
            df.withColumn(output_col, value),
            output_col,
            window_fn,
            last_non_null,
            coalesce,
        )

    def following(self, df: DataFrame, output_col: str, value: Column) -> DataFrame:
        """Add a column with the next non-null ``value`` in the group."""

        def window_fn(window: WindowSpec) -> Column:
            return expr(f"lead({output_col}) IGNORE NULLS").over(window)

        first_non_null = min_by(output_col, self._order_if_filled(output_col))
        return self._scan(
            df.withColumn(output_col, value),
            output_col,
            window_fn,
            first_non_null,
            coalesce,
        )

    def _order_if_filled(self, value_col: str) -> Column:
        return when(col(value_col).isNotNull(), col(self.order))

    def _scan(
        self,
        df: DataFrame,
        output_col: str,
        window_fn: Callable[[WindowSpec], Column],
        block_agg: Column,
        combine: Callable[[Column, Column], Column],
    ) -> DataFrame:
        within_block_df = df.withColumn(output_col, window_fn(self.local))
        if self.block is None:
            return within_block_df
        cross_block_window = Window.partitionBy(*self.keys).orderBy(self.block)
        cross_block_df = (
            df.groupBy(*self.partition)
            .agg(block_agg.alias(output_col))
            .select(*self.partition, window_fn(cross_block_window).alias("inherited"))
        )
        return (
            join_null_safe(within_block_df, cross_block_df, self.partition, "inner")
            .withColumn(output_col, combine(col(output_col), col("inherited")))
            .drop("inherited")
        )


def _preceding_rows(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)
