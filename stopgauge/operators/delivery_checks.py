"""Delivery-level data quality checks for columns and coordinate reference systems (CRS)."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    count,
    explode,
    expr,
    lit,
    map_keys,
    when,
    zeroifnull,
)

from stopgauge.frames import union_all
from stopgauge.functions.projection import GRID_SRID
from stopgauge.operators.zones import with_outline
from stopgauge.sources.archives import EXTRA_COLUMNS
from stopgauge.sources.geopackage import LayerScan
from stopgauge.sources.schemas import FEED_COLUMNS, UNSTAGED_COLUMNS
from stopgauge.sources.tables import TableSource

GRID_CRS = f"EPSG:{GRID_SRID}"
OK, WRONG_CRS = "ok", "wrong_crs"

_COLUMN_KEY = ("archive_id", "feed_id", "member", "column_name")


def compare_columns(headers: DataFrame, tables: TableSource) -> DataFrame:
    """Report the status and populated row count of each expected or delivered column per loaded member.

    ``headers`` lists the ``position`` of each of these columns, or null if the column is absent.
    """
    is_absent = col("position").isNull()
    return headers.join(
        union_all(
            _count_populated_rows(tables[table], table) for table in FEED_COLUMNS
        ),
        list(_COLUMN_KEY),
        "left",
    ).select(
        *_COLUMN_KEY,
        when(is_absent, "absent")
        .when(col("is_expected"), "present")
        .otherwise("extra")
        .alias("status"),
        "position",
        when(~is_absent, zeroifnull("filled_rows")).alias("filled_rows"),
        (is_absent & ~col("column_name").isin(*UNSTAGED_COLUMNS)).alias(
            "breaks_staging"
        ),
    )


def _count_populated_rows(records: DataFrame, table: str) -> DataFrame:
    populated_expected = array(
        *(when(col(name).isNotNull(), name) for name in FEED_COLUMNS[table])
    )
    populated_columns = concat(
        populated_expected, coalesce(map_keys(EXTRA_COLUMNS), array())
    )
    return (
        records.select(
            "archive_id", "feed_id", explode(populated_columns).alias("column_name")
        )
        .groupBy("archive_id", "feed_id", "column_name")
        .agg(lit(f"{table}.txt").alias("member"), count("*").alias("filled_rows"))
    )


def has_wrong_crs(expected_crs: str = GRID_CRS) -> Column:
    """Return whether a ``LayerScan.layers`` row, or any of its features, has an unexpected or unknown CRS."""
    return ~col("crs").eqNullSafe(expected_crs) | (col("foreign_features") > 0)


def describe_layers(scan: LayerScan, expected_crs: str = GRID_CRS) -> DataFrame:
    """Return each file's ``status`` and, if it contains the layer, its CRS, feature count and native extent."""
    extents = (
        with_outline(scan.features.select("file_id", "geometry"))
        .selectExpr("file_id", "inline(flatten(flatten(outline)))")
        .groupBy("file_id")
        .agg(
            *(
                expr(f"{bound}({axis}) AS {bound}_{axis}")
                for bound in ("min", "max")
                for axis in "xy"
            )
        )
    )
    status = when(has_wrong_crs(expected_crs), WRONG_CRS).otherwise(OK).alias("status")
    return (
        scan.layers.select(
            "file_id", "file_name", status, "crs", "feature_count", "foreign_features"
        )
        .join(extents, "file_id", "left")
        .unionByName(scan.skipped.drop("problem"), allowMissingColumns=True)
    )
