"""Cheap approximate aggregations. Sketches are merged before the shuffle, which avoids hot keys."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    count,
    expr,
    inline,
    lit,
    percentile_approx,
    struct,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union_agg,
    xxhash64,
)

# 2**13 registers estimate a distinct count with a standard error of about 1.2%.
HLL_LOG_REGISTERS = 13

# Keeping the 2**12 smallest hashes gives exact counts up to that many values, and a standard error
# of 1.6% beyond. The estimate does not depend on the order in which sketches are merged.
THETA_LOG_ENTRIES = 12

# A quantile's relative rank error is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1000

# With this many counters, the error in a value's frequency is below 0.4% of the row count.
FREQUENT_ITEMS_TRACKED = 1000


def approx_trips_by_area(stop_times: DataFrame, assignments: DataFrame) -> DataFrame:
    """Estimate the number of distinct trips serving each zone, district and municipality.

    Distinct counts are not additive, but sketches are mergeable: one sketch is built per stop, and
    the sketches are then unioned per area.
    """
    levels_expr = """stack(3, 'zone', buurtcode, 'district', wijkcode, 'municipality', gemeentecode)
        AS (level, area_code)"""
    stop_areas = assignments.selectExpr("stop_id", levels_expr).dropna().distinct()
    # Hash the ID first because the sketch ignores empty strings.
    trip_sketch = theta_sketch_agg(xxhash64("trip_id"), THETA_LOG_ENTRIES)
    merged_sketch = theta_union_agg("trips", THETA_LOG_ENTRIES)
    return (
        stop_times.dropna(subset=["trip_id", "stop_id"])
        .groupBy("stop_id")
        .agg(trip_sketch.alias("trips"))
        .join(stop_areas, "stop_id")
        .groupBy("level", "area_code")
        .agg(theta_sketch_estimate(merged_sketch).alias("approx_trips"))
    )


def approx_operating_hours(stop_times: DataFrame) -> DataFrame:
    """Count stop times per stop and estimate the 5th, 50th and 95th percentile departure times."""
    quantiles = {"p05_seconds": 0.05, "p50_seconds": 0.5, "p95_seconds": 0.95}
    estimates = percentile_approx(
        "departure_seconds", list(quantiles.values()), QUANTILE_ACCURACY
    )
    return (
        stop_times.dropna(subset="stop_id")
        .groupBy("stop_id")
        .agg(
            count("departure_seconds").alias("calls"),
            *(estimates[index].alias(name) for index, name in enumerate(quantiles)),
        )
        .filter(col("calls") > 0)
    )


def approx_profile(df: DataFrame) -> DataFrame:
    """Profile string columns in one pass: missing count, distinct count and most frequent value."""

    def profile_column(index: int, name: str) -> Column:
        value = f"nullif(value_{index}, '')"
        # Request the top two items because one of them may be null.
        top_items = f"approx_top_k({value}, 2, {FREQUENT_ITEMS_TRACKED})"
        most_frequent = f"get(filter({top_items}, entry -> entry.item IS NOT NULL), 0)"
        metrics = (
            "count(*) AS row_count",
            f"count_if({value} IS NULL) AS missing_count",
            f"hll_sketch_estimate(hll_sketch_agg({value}, {HLL_LOG_REGISTERS})) AS approx_distinct",
            f"{most_frequent}.item AS dominant_value",
            f"{most_frequent}.count AS dominant_rows",
        )
        return struct(lit(name).alias("column_name"), *map(expr, metrics))

    renamed = df.toDF(*(f"value_{index}" for index in range(len(df.columns))))
    profiles = array(
        *(profile_column(index, name) for index, name in enumerate(df.columns))
    )
    return renamed.agg(profiles.alias("profiles")).select(inline("profiles"))
