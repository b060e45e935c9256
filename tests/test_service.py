"""Tests for staging, weekly service levels, and the behaviours that reported metrics depend on."""

from pyspark.sql.functions import lit

from stopgauge.frames import count_duplicates, expand_duplicates
from stopgauge.operators import service, staging
from stopgauge.plans.model import FACTS, STOP_SERVICE, ServiceModel
from stopgauge.sources.schemas import ZONE_COLUMNS, build_string_schema
from tests.builders import (
    frame,
    make_frames,
    make_calendar_rows,
    make_valid_feed,
    make_trip_calls,
)
from tests.compare import assert_same_rows


def test_clean_stops_keeps_only_boarding_stops(spark):
    location_types = [None, "", "0", " 0", "00", "1"]
    stops_df = frame(
        spark,
        "stops",
        [(repr(code), None, "52,3", " 4.9", code, "") for code in location_types],
    )
    expected = [(repr(code), None, None, 4.9, "0", None) for code in location_types[:3]]
    assert_same_rows(staging.clean_stops(stops_df), expected)
    assert_same_rows(staging.STOPS.malformed(stops_df), [("stop_lat", "52,3", 3)])


def test_unknown_route_types_are_classified_as_other(spark):
    category_by_type = {
        "2": "rail",
        "03": "bus",
        " 3": "bus",
        "700": "other",
        "bus": "other",
        None: "other",
    }
    routes_df = staging.classify_routes(
        frame(spark, "routes", [(t, None, None, t) for t in category_by_type])
    )
    assert_same_rows(
        routes_df.select("route_id", "route_category"), category_by_type.items()
    )


def test_service_frequency_uses_per_service_date_range(spark):
    calendar_rows = [
        *make_calendar_rows("once", [0]),
        *make_calendar_rows("rare", [0, 70]),
        *make_calendar_rows("daily", range(14)),
        *make_calendar_rows("half", [*range(26), 40]),
        *make_calendar_rows("twice", [0, 0]),
        *make_calendar_rows("twice", [0], kind="2"),
        *make_calendar_rows("removed", [0], kind="2"),
        *make_calendar_rows(None, [0]),
        ("undated", "soon", "1"),
    ]
    frequency_df = staging.service_frequency(
        frame(spark, "calendar_dates", calendar_rows)
    )
    expected = {"once": 1.0, "rare": 0.2, "daily": 7.54, "half": 4.72, "twice": 2.0}
    expected |= {None: 1.0, "undated": 1.0}
    assert (
        dict(frequency_df.select("service_id", "days_per_week").collect()) == expected
    )


def test_duplicate_keys_fan_out_and_facts_retain_unknown_stops(spark):
    feed = {
        "stops": [
            ("A", "Twice"),
            ("A", "Twice"),
            ("idle", "Unserved"),
            (None, "No id"),
        ],
        "routes": [("R", None, None, "3")] * 2,
        "trips": [("T", "R", "S")] * 3 + [("orphan", "gone", "S"), (None, "R", "S")],
        "stop_times": [
            *make_trip_calls("T", ["A", "A", "elsewhere", None]),
            *make_trip_calls("orphan", ["A"]),
            *make_trip_calls(None, ["A"]),
            ("T", "09:00:00", "", "A", "9"),
        ],
        "calendar_dates": make_calendar_rows("S", [0]),
    }
    model = ServiceModel(make_frames(spark, feed))
    facts_df = model[FACTS].select(
        "stop_id", "departures_per_service_day", "distinct_routes"
    )
    assert_same_rows(facts_df, [("A", 12, 1), ("elsewhere", 6, 1), (None, 6, 1)])
    weekly_df = model[STOP_SERVICE].select("stop_id", "departures_per_week")
    assert_same_rows(weekly_df, [("A", 12.0), ("A", 12.0), ("idle", 0.0), (None, 0.0)])


def test_duplicate_stops_scale_totals_quadratically_without_join_explosion(spark):
    num_duplicates = 300_000
    stop_service_df = spark.range(num_duplicates).selectExpr(
        "'A' AS stop_id", "1.25D AS departures_per_week"
    )
    assignments_df = stop_service_df.withColumns(
        {name: lit("Z") for name in ZONE_COLUMNS}
    )
    assert service.service_by_zone(stop_service_df, assignments_df).first()[-2:] == (
        1,
        1.25 * num_duplicates**2,
    )


def test_count_and_expand_duplicates_round_trip(spark):
    df = frame(
        spark, build_string_schema("key"), [("a",)] * 7 + [(None,)] * 3 + [("b",)]
    )
    assert_same_rows(expand_duplicates(count_duplicates(df, "key"), chunk=3), df)


def test_stored_assignments_distinguish_zones_with_same_code(spark):
    zones = [("Z", "a", None, None, None), ("Z", None, "a", None, None), (None,) * 5]
    assignment_rows = [
        (stop_id, *zone)
        for zone, stop_ids in zip(zones, ("AAB", "BC", "A"))
        for stop_id in stop_ids
    ]
    assignments_df = frame(
        spark, build_string_schema("stop_id", *ZONE_COLUMNS), assignment_rows
    )
    stop_service_df = frame(
        spark, "stop_id string, departures_per_week double", [("A", 1.5), ("B", 4.0)]
    )
    expected = [(*zones[0], 2, 7.0), (*zones[1], 1, 4.0), (*zones[2], 1, 1.5)]
    assert_same_rows(
        service.service_by_zone_from_stored(stop_service_df, assignments_df), expected
    )
