"""Geometry operations for zones and custom areas, and the spatial join of stops to zones."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_min,
    assert_true,
    coalesce,
    col,
    expr,
    flatten,
    format_string,
    lit,
    sha1,
    size,
    struct,
    unhex,
    when,
)

from stopgauge.frames import (
    COPIES_COLUMN,
    count_duplicates,
    expand_duplicates,
    join_null_safe,
    prepare_skew_join,
    with_column_no_pushdown,
)
from stopgauge.functions.outlines import area_and_centroid, geometry_counts, square
from stopgauge.functions.parsing import parse_double, is_missing, parse_int
from stopgauge.functions.projection import GRID_SRID, project_geometry, projection_steps
from stopgauge.functions.sphere import NETHERLANDS
from stopgauge.functions.wkb import from_wkb, is_valid_wkb, to_wkb
from stopgauge.functions.wkt import from_wkt
from stopgauge.operators.containment import AreaIndex
from stopgauge.operators.service import WEEKLY_DEPARTURES_COLUMN
from stopgauge.operators.staging import ZONES
from stopgauge.sources.schemas import POPULATION, ZONE_COLUMNS

DEFAULT_HALF_WIDTH = 0.003


def project_points(points: DataFrame, *, lon: str, lat: str) -> DataFrame:
    """Add grid coordinates ``x`` and ``y``, which are null for an invalid longitude or latitude."""
    *steps, coord_exprs = projection_steps(lon=f"given.`{lon}`", lat=f"given.`{lat}`")
    df = points.select(struct("*").alias("given"))
    for step in steps:
        step_exprs = [f"{sql} AS {name}" for name, sql in step.items()]
        df = df.selectExpr("given", *step_exprs).alias("p")
    # As in ``with_column_no_pushdown``, the generator stops filter pushdown from duplicating the formula.
    grid_expr = (
        f"inline(array(named_struct('x', {coord_exprs['x']}, 'y', {coord_exprs['y']})))"
    )
    return df.selectExpr("given.*", grid_expr)


def project_stops(stops: DataFrame) -> DataFrame:
    """Add grid coordinates to cleaned stops. Implausible coordinates are projected as is."""
    return project_points(stops, lon="stop_longitude", lat="stop_latitude")


def with_outline(zones: DataFrame) -> DataFrame:
    """Replace the WKB ``geometry`` with its decoded ``outline``, or null if it cannot be parsed."""
    return with_column_no_pushdown(zones, "outline", from_wkb("geometry")).drop(
        "geometry"
    )


def with_grid_geometry(areas: DataFrame) -> DataFrame:
    """Replace an ``outline`` in degrees with a WKB ``geometry`` in grid coordinates."""
    projected = with_column_no_pushdown(areas, "outline", project_geometry("outline"))
    return projected.withColumn("geometry", to_wkb("outline")).drop("outline")


def measure_zones(zones: DataFrame) -> DataFrame:
    """Replace the WKB ``geometry`` with its counts, area and centroid, all null if it cannot be parsed."""
    passthrough_cols = [column for column in zones.columns if column != "geometry"]
    return with_column_no_pushdown(
        with_outline(zones), "mass", area_and_centroid("outline")
    ).select(
        *passthrough_cols,
        *geometry_counts("outline"),
        col("mass.area").alias("area_m2"),
        col("mass.x").alias("centroid_x"),
        col("mass.y").alias("centroid_y"),
    )


def unreadable_geometries(zones: DataFrame) -> DataFrame:
    """Return the ``buurtcode`` of each zone row with invalid WKB. These rows never match a point."""
    return zones.filter(~is_valid_wkb("geometry")).select("buurtcode")


def decode_distinct_outlines(zones: DataFrame, *columns: str) -> DataFrame:
    """Deduplicate zones on ``columns`` and geometry, counting ``copies``, and decode each row once.

    ``shape`` is a hash of the geometry. Zones whose ``srid`` differs from the grid's raise an
    error, since they would otherwise silently match nothing.
    """
    if "srid" in zones.columns:
        error_message = format_string(
            f"zones must be in EPSG:{GRID_SRID}, not EPSG:%s", "srid"
        )
        zones = zones.filter(
            assert_true(col("srid") == GRID_SRID, error_message).isNull()
        )
    distinct_zones = count_duplicates(zones, *columns, "geometry")
    return with_outline(distinct_zones.withColumn("shape", unhex(sha1("geometry"))))


def index_zones(zones: DataFrame, columns: tuple[str, ...] = ZONE_COLUMNS) -> AreaIndex:
    """Build a spatial index of zones for point-in-polygon lookups. Matches include ``columns``."""
    return AreaIndex.of(decode_distinct_outlines(zones, *columns))


def match_stops_to_zones(stops: DataFrame, zone_index: AreaIndex) -> DataFrame:
    """Match each distinct cleaned stop row to its containing zones, with ``copies`` per pair."""
    stop_locations = stops.select(
        "stop_id", "stop_name", "stop_latitude", "stop_longitude"
    )
    return zone_index.locate(project_stops(stop_locations)).drop("x", "y", "shape")


def assign_stops_to_zones(stops: DataFrame, zone_index: AreaIndex) -> DataFrame:
    """Return one row for each pair of a stop row and a zone row that strictly contains it.

    Stops outside all zones are dropped, and stops in overlapping zones get one row per zone.
    """
    matches = match_stops_to_zones(stops, zone_index)
    return expand_duplicates(
        matches.select("stop_id", "stop_name", *ZONE_COLUMNS, COPIES_COLUMN)
    )


def assign_or_flag_stops(stops: DataFrame, zone_index: AreaIndex) -> DataFrame:
    """Assign stops as in ``assign_stops_to_zones``, keeping unmatched rows with ``matched`` false."""
    coord_cols = ["stop_latitude", "stop_longitude"]
    matches = zone_index.locate(project_stops(stops.select(*coord_cols).distinct()))
    return expand_duplicates(
        stops.join(matches, coord_cols, "left").select(
            "stop_id",
            "stop_name",
            *ZONE_COLUMNS,
            col(COPIES_COLUMN).isNotNull().alias("matched"),
            coalesce(COPIES_COLUMN, lit(1)).alias(COPIES_COLUMN),
        )
    )


def stop_codes(assignments: DataFrame, code_col: str = "buurtcode") -> DataFrame:
    """Return the distinct (``stop_id``, area code) pairs in which both values are non-null."""
    return assignments.select("stop_id", code_col).dropna().distinct()


def count_containing_zones(points: DataFrame, zones: DataFrame) -> DataFrame:
    """Add ``zone_count`` and ``first_buurtcode`` to points in grid coordinates (``x``, ``y``)."""
    zone_counts = (
        index_zones(zones, ("buurtcode",))
        .locate(points.select("x", "y").distinct())
        .groupBy("x", "y")
        .agg(
            F.sum(COPIES_COLUMN).alias("zone_count"),
            F.min("buurtcode").alias("first_buurtcode"),
        )
    )
    return join_null_safe(points, zone_counts, ["x", "y"], "left").fillna(
        0, ["zone_count"]
    )


def find_unassigned_stops(stop_service: DataFrame, raw_zones: DataFrame) -> DataFrame:
    """Return the stop rows outside every valid zone, with the most specific ``reason`` for each.

    Zone assignment silently drops these stops along with their departures.
    """
    coord_cols = ["stop_latitude", "stop_longitude"]
    axis_orders_expr = """inline(array(
        named_struct('lon', stop_longitude, 'lat', stop_latitude, 'swapped', false),
        named_struct('lon', stop_latitude, 'lat', stop_longitude, 'swapped', true)))"""
    candidate_points = (
        stop_service.select(*coord_cols)
        .distinct()
        .selectExpr(*coord_cols, axis_orders_expr)
    )
    zones = raw_zones.withColumn("is_real", expr(f"coalesce({ZONES.keep}, false)"))
    match_flags = (
        index_zones(zones, ("is_real",))
        .locate(project_points(candidate_points, lon="lon", lat="lat"))
        .groupBy(*coord_cols)
        .agg(
            expr("bool_or(is_real AND NOT swapped) AS assigned"),
            expr("bool_or(is_real AND swapped) AS fits_swapped"),
            expr("bool_or(NOT is_real AND NOT swapped) AS in_excluded"),
        )
    )
    lat, lon = map(col, coord_cols)
    reason = (
        when(lat.isNull() | lon.isNull(), "no_coordinates")
        .when(col("fits_swapped"), "swapped_axes")
        .when(~NETHERLANDS.contains(lat=lat, lon=lon), "out_of_range")
        .when(col("in_excluded"), "excluded_zone")
        .otherwise("outside")
    )
    return (
        stop_service.join(prepare_skew_join(match_flags), coord_cols, "left")
        .filter("assigned IS NOT TRUE")
        .select(
            "stop_id", *coord_cols, WEEKLY_DEPARTURES_COLUMN, reason.alias("reason")
        )
    )


def build_square_zones(
    centres: DataFrame, half_width: float = DEFAULT_HALF_WIDTH
) -> tuple[DataFrame, DataFrame]:
    """Build square raw zones from string-typed centres, returning the zones and the rejected rows.

    Each square extends ``half_width`` degrees from its centre and uses the same projection as the
    stops, so a build without real boundary data still exercises the actual spatial join.
    """
    if not 0 < half_width <= 1:
        raise ValueError("half_width must be above 0 and at most 1 degree")
    lon = parse_double("center_lon")
    lat = parse_double("center_lat")
    rejection_reason = (
        when(parse_int(POPULATION).isNull(), f"{POPULATION} is not a whole number")
        .when(
            _is_null_or_out_of_range(lon, 179),
            "center_lon is not a decimal within 179 degrees",
        )
        .when(
            _is_null_or_out_of_range(lat, 89),
            "center_lat is not a decimal within 89 degrees",
        )
    )
    validated = centres.withColumn("reason", rejection_reason)
    squares = (
        validated.filter(col("reason").isNull())
        .withColumns({POPULATION: parse_int(POPULATION), "lon": lon, "lat": lat})
        .withColumn(
            "outline", square(x=col("lon"), y=col("lat"), half_width=half_width)
        )
        .select(*ZONE_COLUMNS, POPULATION, "outline")
    )
    return with_grid_geometry(squares), validated.filter(col("reason").isNotNull())


def _is_null_or_out_of_range(value: Column, limit: float) -> Column:
    return value.isNull() | (F.abs(value) > limit)


def parse_areas(areas: DataFrame, wkt_col: str = "outline_wkt") -> DataFrame:
    """Replace a WKT column with a ``status`` and an ``outline`` that is null unless the status is ok."""
    status = (
        when(is_missing(wkt_col), "missing")
        .when(col("outline").isNull(), "invalid")
        .when(size("outline") == 0, "empty")
        .otherwise("ok")
    )
    return (
        with_column_no_pushdown(areas, "outline", from_wkt(wkt_col))
        .withColumns(
            {"status": status, "outline": when(status == "ok", col("outline"))}
        )
        .drop(wkt_col)
    )


def filter_valid_areas(areas: DataFrame, wkt_col: str = "outline_wkt") -> DataFrame:
    """Return the areas that have valid, non-empty WKT, with their ``outline`` in degrees."""
    return parse_areas(areas, wkt_col).filter(col("status") == "ok").drop("status")


def describe_areas(parsed_areas: DataFrame) -> DataFrame:
    """Replace an ``outline`` in degrees with its geometry counts and bounding box."""
    vertices = flatten(flatten("outline"))
    return parsed_areas.select(
        "*",
        *geometry_counts("outline"),
        array_min(vertices["x"]).alias("min_lon"),
        array_min(vertices["y"]).alias("min_lat"),
        array_max(vertices["x"]).alias("max_lon"),
        array_max(vertices["y"]).alias("max_lat"),
    ).drop("outline")


def explode_outline_vertices(areas: DataFrame) -> DataFrame:
    """Explode each ``outline`` into one row per vertex, with its indices, ``x`` and ``y``."""
    return (
        areas.selectExpr(
            "* EXCEPT (outline)", "posexplode(outline) AS (part_index, part)"
        )
        .selectExpr("* EXCEPT (part)", "posexplode(part) AS (ring_index, ring)")
        .selectExpr("* EXCEPT (ring)", "posexplode(ring) AS (vertex_index, vertex)")
        .selectExpr("* EXCEPT (vertex)", "vertex.x", "vertex.y")
    )
