"""Service level reports for neighbourhoods and their parent areas.

``stop_zones`` is always the table of distinct (``stop_id``, ``buurtcode``) pairs from ``stop_codes``.
Departures are pre-aggregated per stop, so a busy stop contributes only a few rows to the join with it.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    desc,
    expr,
    floor,
    greatest,
    log2,
    row_number,
    try_divide,
    when,
)

from stopgauge.frames import COPIES_COLUMN, repartition_by_row_count, prepare_skew_join
from stopgauge.functions.measures import exact_sum, to_hundredths
from stopgauge.functions.parsing import SECONDS_PER_HOUR
from stopgauge.functions.sphere import METRES_PER_DEGREE
from stopgauge.operators.calls import OrderedCalls, pattern_calls, stop_patterns
from stopgauge.operators.containment import AreaIndex
from stopgauge.operators.graph import connected_components, with_component_totals
from stopgauge.operators.service import (
    WEEKLY_DEPARTURES_COLUMN,
    join_trips,
    service_by_group,
    filter_valid_departures,
)
from stopgauge.operators.staging import ROUTE_CATEGORIES
from stopgauge.operators.topology import zone_neighbours
from stopgauge.sources.schemas import POPULATION
from stopgauge.sources.scratch import materialize
from stopgauge.windows import SplitWindow

HOURS_PER_DAY = 24
PER_1000_COLUMN = "departures_per_1000"

_AREA_CODES = ("buurtcode", "wijkcode", "gemeentecode")


def service_by_area_level(zones: DataFrame, zone_service: DataFrame) -> DataFrame:
    """Roll up population, stops and departures to district, municipality and country level."""
    levels_expr = """stack(3, 'district', wijkcode, 'municipality', gemeentecode, 'country', NULL)
        AS (level, area_code)"""
    country_placeholder = zones.sparkSession.sql("SELECT 'country' AS level")
    return _with_rate(
        _union_residents_and_service(zones, zone_service)
        .selectExpr("*", levels_expr)
        .unionByName(country_placeholder, allowMissingColumns=True)
        .groupBy("level", "area_code")
        .agg(
            F.sum(POPULATION).alias("population"),
            F.sum("stops_in_buurt").alias("stop_count"),
            exact_sum(WEEKLY_DEPARTURES_COLUMN).alias(WEEKLY_DEPARTURES_COLUMN),
        )
    )


def departures_per_1000_residents(
    zones: DataFrame, zone_service: DataFrame
) -> DataFrame:
    """Compute population, departures and their ratio per zone code, including zones without stops."""
    return _with_rate(
        _union_residents_and_service(zones, zone_service)
        .dropna(subset="buurtcode")
        .groupBy("buurtcode")
        .agg(
            F.min("gemeentecode").alias("gemeentecode"),
            F.sum(POPULATION).alias("population"),
            exact_sum(WEEKLY_DEPARTURES_COLUMN).alias(WEEKLY_DEPARTURES_COLUMN),
        )
    )


def _union_residents_and_service(
    zones: DataFrame, zone_service: DataFrame
) -> DataFrame:
    """Union both tables so they can be summed by area code without the fan-out risk of a join."""
    return zones.select(*_AREA_CODES, POPULATION).unionByName(
        zone_service.select(*_AREA_CODES, "stops_in_buurt", WEEKLY_DEPARTURES_COLUMN),
        allowMissingColumns=True,
    )


def _with_rate(totals: DataFrame) -> DataFrame:
    return totals.fillna(0).withColumn(
        PER_1000_COLUMN, try_divide(1000 * col(WEEKLY_DEPARTURES_COLUMN), "population")
    )


def service_inequality(zone_rates: DataFrame) -> DataFrame:
    """Compute each municipality's unserved population, population-weighted median rate and Gini index.

    The index is defined over all pairs of zones but reduces to one running sum ordered by rate: a
    zone's rate is weighted by the population with a lower rate minus the population with a higher
    one. The sum is partitioned by rate bucket so that a large municipality is not sorted in one task.
    """
    rates = (
        zone_rates.filter(col("population") > 0)
        .groupBy("gemeentecode", col(PER_1000_COLUMN).alias("rate"))
        .agg(F.sum("population").alias("residents"))
        .withColumn("band", floor(log2("rate") * 64))
    )
    rate_window = SplitWindow(("gemeentecode",), "rate", block="band")
    rates = rate_window.sum_before(
        materialize(rates, "rates"), "below", col("residents")
    )
    rates = rate_window.total(rates, "population", col("residents"))
    gini_numerator = "sum(rate * residents * (2 * below + residents - population))"
    return rates.groupBy("gemeentecode", "population").agg(
        expr("sum(if(rate = 0, residents, 0)) AS unserved_population"),
        expr(
            "min(if(2 * (below + residents) >= population, rate, NULL)) AS median_per_1000"
        ),
        expr(
            f"try_divide({gini_numerator}, population * sum(rate * residents)) AS gini"
        ),
    )


def top_stops(
    area_stops: DataFrame, stop_departures: DataFrame, area_col: str, top_n: int = 5
) -> DataFrame:
    """Return each area's ``top_n`` stops by weekly departures, with their ``share`` of the area total."""
    served_stops = materialize(
        area_stops.join(
            stop_departures.filter(col(WEEKLY_DEPARTURES_COLUMN) > 0), "stop_id"
        ),
        "served",
    )
    totals = served_stops.groupBy(area_col).agg(
        exact_sum(WEEKLY_DEPARTURES_COLUMN).alias("total")
    )
    rank_window = Window.partitionBy(area_col).orderBy(
        desc(WEEKLY_DEPARTURES_COLUMN), "stop_id"
    )
    # Spark also applies the row_number limit before the shuffle, so no area needs a full sort.
    return (
        served_stops.withColumn("position", row_number().over(rank_window))
        .filter(col("position") <= top_n)
        .join(totals, area_col)
        .selectExpr(
            area_col,
            "position",
            "stop_id",
            WEEKLY_DEPARTURES_COLUMN,
            f"{WEEKLY_DEPARTURES_COLUMN} / total AS share",
        )
    )


def zone_mode_split(departures: DataFrame, stop_zones: DataFrame) -> DataFrame:
    """Compute each zone's weekly departures by route category, distinct route count and main category.

    Ties for the main category are broken in favour of rail, then bus.
    """
    category_cols = {category: f"{category}_per_week" for category in ROUTE_CATEGORIES}
    category_sums = [
        exact_sum(
            when(col("route_category") == category, col(WEEKLY_DEPARTURES_COLUMN))
        ).alias(column)
        for category, column in category_cols.items()
    ]
    max_departures = greatest(*category_cols.values())
    main_category = coalesce(
        *(
            when(col(column) == max_departures, category)
            for category, column in category_cols.items()
        )
    )
    return (
        departures.groupBy("stop_id", "route_id", "route_category")
        .agg(
            exact_sum("days_per_week", times=COPIES_COLUMN).alias(
                WEEKLY_DEPARTURES_COLUMN
            )
        )
        .join(stop_zones, "stop_id")
        .groupBy("buurtcode")
        .agg(*category_sums, count_distinct("route_id").alias("distinct_routes"))
        .fillna(0)
        .withColumn("main_category", main_category)
    )


def zone_hourly_profile(departures: DataFrame, stop_zones: DataFrame) -> DataFrame:
    """Compute weekly departures per zone and ``clock_hour``, with their ``share`` of the zone total."""
    hour = expr(
        f"int(departure_seconds DIV {SECONDS_PER_HOUR} % {HOURS_PER_DAY}) AS clock_hour"
    )
    zone_total = F.sum(to_hundredths(WEEKLY_DEPARTURES_COLUMN)).over(
        Window.partitionBy("buurtcode")
    )
    return (
        filter_valid_departures(departures)
        .groupBy("stop_id", hour)
        .agg(
            exact_sum("days_per_week", times=COPIES_COLUMN).alias(
                WEEKLY_DEPARTURES_COLUMN
            )
        )
        .filter(col(WEEKLY_DEPARTURES_COLUMN) > 0)
        .join(stop_zones, "stop_id")
        .groupBy("buurtcode", "clock_hour")
        .agg(exact_sum(WEEKLY_DEPARTURES_COLUMN).alias(WEEKLY_DEPARTURES_COLUMN))
        .withColumn("share", to_hundredths(WEEKLY_DEPARTURES_COLUMN) / zone_total)
    )


def journeys_per_trip(enriched_trips: DataFrame) -> DataFrame:
    """Count ``journeys`` (distinct services) per ``trip_id`` and sum their weekly frequency."""
    return (
        enriched_trips.select("trip_id", "service_id", "days_per_week")
        .distinct()
        .groupBy("trip_id")
        .agg(
            count("*").alias("journeys"),
            exact_sum("days_per_week").alias("journeys_per_week"),
        )
    )


def _sum_journeys(df: DataFrame, *group_cols: str) -> DataFrame:
    return df.groupBy(*group_cols).agg(
        F.sum("journeys").alias("journeys"),
        exact_sum("journeys_per_week").alias("journeys_per_week"),
    )


def zone_trips_per_week(
    stop_times: DataFrame, journeys: DataFrame, stop_zones: DataFrame
) -> DataFrame:
    """Count the journeys serving each zone. A journey with several stops in a zone counts once."""
    # Materializing stop_zones gives Spark its size, so it can be broadcast when small instead of
    # shuffling stop times by stop. Deduplicate last, when visits are already partitioned by trip.
    visits = join_trips(
        stop_times.join(materialize(stop_zones, "codes"), "stop_id"),
        prepare_skew_join(journeys),
    )
    return _sum_journeys(
        visits.select("buurtcode", *journeys.columns).distinct(), "buurtcode"
    )


def direct_zone_connections(
    ordered_calls: OrderedCalls, journeys: DataFrame, stop_zones: DataFrame
) -> DataFrame:
    """Count the journeys that connect each pair of zones without a transfer.

    Zones are paired once per stop pattern rather than per trip. A pattern links two zones if its
    first stop in the origin precedes its last stop in the destination. Few links in a partition share
    a zone pair, so they are repartitioned by zone pair before any aggregation.
    """
    patterns = _sum_journeys(
        join_trips(stop_patterns(ordered_calls), journeys),
        "pattern",
        "stretch",
        "stops",
    )
    visits = materialize(
        pattern_calls(patterns)
        .join(stop_zones, "stop_id")
        .groupBy("pattern", "journeys", "journeys_per_week", "buurtcode")
        .agg(F.min("position").alias("first"), F.max("position").alias("last")),
        "visits",
    )
    pair_count = (
        visits.groupBy("pattern")
        .count()
        .selectExpr("sum(count * (count - 1) DIV 2)")
        .first()[0]
        or 0
    )
    visits = repartition_by_row_count(visits, pair_count, "pattern")
    origins = visits.drop("last").withColumnRenamed("buurtcode", "from_buurtcode")
    destinations = visits.selectExpr("pattern", "buurtcode AS to_buurtcode", "last")
    links = origins.join(destinations, "pattern").filter(
        "first < last AND from_buurtcode != to_buurtcode"
    )
    zone_pair_cols = ("from_buurtcode", "to_buurtcode")
    return _sum_journeys(
        repartition_by_row_count(links, pair_count, *zone_pair_cols), *zone_pair_cols
    )


def service_by_study_area(
    areas: DataFrame, stops: DataFrame, stop_departures: DataFrame
) -> DataFrame:
    """Count the stop IDs strictly inside each area (``outline`` in degrees) and sum their departures."""
    areas = materialize(areas, "areas")
    points = stops.selectExpr(
        "stop_id", "stop_longitude AS x", "stop_latitude AS y"
    ).dropna()
    matches = AreaIndex.of(
        areas.select("area_id", "outline"), METRES_PER_DEGREE
    ).locate(points)
    totals = service_by_group(
        matches.select("area_id", "stop_id").distinct(), stop_departures, "area_id"
    )
    return (
        areas.drop("outline")
        .join(totals, "area_id", "left")
        .fillna(0, ["stop_count", WEEKLY_DEPARTURES_COLUMN])
    )


def build_boundary_crosswalk(
    stops: DataFrame,
    stop_departures: DataFrame,
    old_stop_zones: DataFrame,
    new_stop_zones: DataFrame,
) -> DataFrame:
    """Aggregate stops and departures per (old zone, new zone) pair. A null code means unassigned."""
    zone_mapping = (
        stops.select("stop_id")
        .dropna()
        .distinct()
        .join(
            old_stop_zones.withColumnRenamed("buurtcode", "old_buurtcode"),
            "stop_id",
            "left",
        )
        .join(
            new_stop_zones.withColumnRenamed("buurtcode", "new_buurtcode"),
            "stop_id",
            "left",
        )
    )
    return service_by_group(
        zone_mapping, stop_departures, "old_buurtcode", "new_buurtcode"
    )


def find_unserved_regions(zones: DataFrame, zone_rates: DataFrame) -> DataFrame:
    """Label each zone without departures with its connected region of unserved zones."""
    unserved = materialize(
        zone_rates.filter(col(WEEKLY_DEPARTURES_COLUMN) == 0).select(
            "buurtcode", "population"
        ),
        "unserved",
    )
    borders = zone_neighbours(zones.join(unserved, "buurtcode", "left_semi"))
    components = connected_components(
        unserved.withColumnRenamed("buurtcode", "node"),
        borders.selectExpr("buurtcode_a AS src", "buurtcode_b AS dst"),
    )
    region_aggs = {"region_zones": count("*"), "region_population": F.sum("population")}
    return with_component_totals(components, **region_aggs).selectExpr(
        "node AS buurtcode",
        "component AS region_id",
        "region_zones",
        "region_population",
    )
