"""Shared DataFrame utilities."""

import math
from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, PandasCogroupedOps
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, explode, expr

COPIES_COLUMN = "copies"

# A row of a few ids takes about 128 bytes in a sort or a hash table, so this is about 64 MB per task.
ROWS_PER_TASK = 1 << 19

# Key columns that scope the ids. Empty for a single timetable; ``("archive_id",)`` lets
# one job process any number of timetables independently.
Scope = Sequence[str]


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, keeping duplicates."""
    return reduce(DataFrame.unionByName, dfs)


def quoted_col(name: str) -> Column:
    """Reference a column by its literal name, which may contain dots or backticks."""
    return col("`" + name.replace("`", "``") + "`")


def count_duplicates(
    df: DataFrame, *columns: str, alias: str = COPIES_COLUMN
) -> DataFrame:
    """Return the distinct values of ``columns`` with their row counts.

    Duplicate rows cause join fan-out. Joining their counts instead gives the same sums, while the
    cost stays linear in the number of duplicates. An existing ``copies`` column is summed.
    """
    row_count = F.sum(COPIES_COLUMN) if COPIES_COLUMN in df.columns else count("*")
    return df.groupBy(*columns).agg(row_count.alias(alias))


def expand_duplicates(df: DataFrame, chunk: int = 65536) -> DataFrame:
    """Repeat each row ``copies`` times, exploding in chunks to limit array size."""
    output_columns = [column for column in df.columns if column != COPIES_COLUMN]
    return (
        df.withColumn(
            COPIES_COLUMN, expr(f"explode(sequence({COPIES_COLUMN}, 1, -{chunk}))")
        )
        .withColumn(
            COPIES_COLUMN,
            expr(f"explode(sequence(1, least({COPIES_COLUMN}, {chunk})))"),
        )
        .select(*output_columns)
    )


def with_column_no_pushdown(df: DataFrame, name: str, value: Column) -> DataFrame:
    """Add an expensive column, evaluated once per row.

    Predicate pushdown duplicates a computed column's expression in the filter. Spark cannot push
    such a filter below a generator, so the value is wrapped in a single-element array and exploded.
    """
    return df.withColumn(name, explode(array(value)))


def prepare_skew_join(aggregated_df: DataFrame) -> DataFrame:
    """Prepare an aggregate for a join on its grouping key when the other side may be skewed.

    Spark splits a skewed join partition only if both sides were shuffled for the join. An
    aggregate is already partitioned by its key and would skip that shuffle, so it is rebalanced.
    """
    return aggregated_df.hint("rebalance")


def repartition_with_skew(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition by key to improve partial aggregation, splitting hot keys across tasks.

    Rebalances on a hash of the key, because Spark does not split a key that the next step groups by.
    """
    return (
        df.withColumn("gathered_by", F.hash(*keys))
        .hint("rebalance", "gathered_by")
        .drop("gathered_by")
    )


def join_null_safe(
    left: DataFrame, right: DataFrame, on: Sequence[str], how: str
) -> DataFrame:
    """Join on same-named columns with null-safe equality. Supports inner and left-sided joins."""
    right_aliases = {column: f"right_{column}" for column in on}
    conditions = [
        col(column).eqNullSafe(col(alias)) for column, alias in right_aliases.items()
    ]
    return left.join(right.withColumnsRenamed(right_aliases), conditions, how).drop(
        *right_aliases.values()
    )


def cogroup(
    left: DataFrame, right: DataFrame, keys: Sequence[str]
) -> PandasCogroupedOps:
    """Cogroup two DataFrames by key, re-aliasing columns to avoid ambiguity if they share lineage."""
    return (
        left.toDF(*left.columns)
        .groupBy(*keys)
        .cogroup(right.toDF(*right.columns).groupBy(*keys))
    )


def repartition_for_parallelism(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition a scan with few partitions and expensive per-row work to use all cores.

    Pass the next shuffle's ``keys`` to move that shuffle earlier instead of adding one. A scan that
    already has enough partitions is returned unchanged.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(parallelism, *keys)
        if 2 * df.rdd.getNumPartitions() <= parallelism
        else df
    )


def repartition_by_row_count(df: DataFrame, row_count: int, *keys: str) -> DataFrame:
    """Repartition ``row_count`` rows by key into partitions of about ``ROWS_PER_TASK`` rows.

    The shuffle partition count does not scale with the data, and Spark coalesces partitions by
    compressed size, so a task can get far more rows than fit in memory. The input is returned
    unchanged if it needs no more tasks than the default parallelism.
    """
    num_tasks = math.ceil(row_count / ROWS_PER_TASK)
    return (
        df.repartition(num_tasks, *keys)
        if num_tasks > df.sparkSession.sparkContext.defaultParallelism
        else df
    )
