"""Report tests on a synthetic town, with all expected values calculated by hand.

Zones are 1 km squares in a row from west to east: A, B, C, D, then water. A contains platforms P1
and P2 of station ST, and B contains stop Q, 300 m from C. Service "once" runs on Tuesday 12 March, so its
weekly frequency is 1; "twice" also runs on Wednesday, so its frequency is 2. The weekly departures are:

    P1   3 bus trips x 1, plus 2 loop calls x 2             7
    P2   1 train x 1                                        1
    Q    the same train x 1, plus the 24:40:00 loop x 2     3
    W    1 ferry x 1, in the water zone                     1
"""

import datetime
import hashlib

import pytest

from stopgauge.cli import available_queries
from tests.builders import (
    box,
    polygon,
    make_calendar_rows,
    make_trip_calls,
    write_tables,
    make_zone,
)
from tests.compare import assert_same_rows

TUESDAY, WEDNESDAY, THURSDAY = (datetime.date(2024, 3, day) for day in (12, 13, 14))


def stop(stop_id: str, metres_east: int, parent_station: str | None = None) -> tuple:
    """Build a stop row located `metres_east` metres east of the centre of zone A (52.38 N 4.9 E)."""
    return (
        stop_id,
        stop_id,
        "52.38",
        f"{4.9 + metres_east / 68_000:.3f}",
        "0",
        parent_station,
    )


def make_square_zone(
    code: str, index: int, district: str, municipality: str, population: int
) -> tuple:
    min_x = 121_327 + 1000 * index
    return (
        code,
        code,
        district,
        municipality,
        municipality,
        population,
        polygon(box(min_x, 487_626, min_x + 1000, 488_626)),
    )


def calls(trip_id: str, *stops_and_times: tuple[str, str | None]) -> list[tuple]:
    return [
        (trip_id, time, time, stop_id, str(n))
        for n, (stop_id, time) in enumerate(stops_and_times)
    ]


TOWN_TABLES = {
    "buurten": [
        make_square_zone("A", 0, "west", "G1", 1000),
        make_square_zone("B", 1, "east", "G1", 0),
        make_square_zone("C", 2, "east", "G1", 3000),
        make_square_zone("D", 3, "far", "G2", 50),
        make_square_zone("water", 4, "far", "G2", -99997),
    ],
    "stops": [
        *(
            stop("P1", 0, "ST"),
            stop("P2", 68, "ST"),
            stop("Q", 1224),
            stop("W", 4080),
            stop("away", 6800),
        ),
        *(
            ("swapped", None, "4.9", "52.38"),
            ("abroad", None, "48", "2"),
            ("lost", None, "52.38", None),
        ),
    ],
    "routes": [
        (name, None, None, route_type)
        for name, route_type in dict(bus="3", loop="3", rail="2", ferry="4").items()
    ],
    "trips": [
        *((f"bus{n}", "bus", "once") for n in (1, 2, 3)),
        *(
            ("train", "rail", "once"),
            ("loop", "loop", "twice"),
            ("ferry", "ferry", "once"),
        ),
        *(("idle", "bus", "never"), ("stray", "nowhere", "once")),
    ],
    "stop_times": [
        # The train departs 1801, 1800, 180 and 179 seconds after the four morning buses.
        *calls("bus1", ("P1", "07:59:59"), ("Q", None)),
        *calls("bus2", ("P1", "08:00:00")),
        *calls("bus3", ("P1", "08:27:00")),
        *calls("loop", ("P1", "08:27:01"), ("P1", "08:59:59"), ("Q", "24:40:00")),
        *calls("train", ("P2", "08:30:00"), ("Q", "08:29:00")),
        *calls("ferry", ("W", "10:00:00")),
        *(
            call
            for trip_id in ("idle", "stray", "unknown")
            for call in calls(trip_id, ("Q", "11:00:00"))
        ),
    ],
    "calendar_dates": [
        *make_calendar_rows("once", [1]),
        *make_calendar_rows("twice", [1, 2]),
        *make_calendar_rows("twice", [1], "2"),
    ],
    "study_areas": [
        (1, "around", "POLYGON((4.8 52, 4.95 52, 4.95 53, 4.8 53, 4.8 52))"),
        (2, "P1 on its border", "POLYGON((4.8 52, 4.9 52, 4.9 53, 4.8 53, 4.8 52))"),
        (3, "cut off", "POLYGON((4.8 52"),
    ],
}

QUERIES = available_queries()


@pytest.fixture(scope="module")
def town(spark, tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("town"), TOWN_TABLES)


def test_tie_breaking_prefers_smallest_stop_id_and_rail_mode(spark, tmp_path):
    stop_ids = ["9", "10", "b", "a", "B", "é"]
    tied_tables = {
        "stops": [stop(stop_id, 0) for stop_id in stop_ids],
        "stop_times": make_trip_calls("bus1", stop_ids)
        + make_trip_calls("train", stop_ids),
    }
    folder = write_tables(tmp_path, TOWN_TABLES | tied_tables)
    expected = [
        ("G1", rank, stop_id, 2.0, 1 / 6)
        for rank, stop_id in enumerate(["10", "9", "B", "a", "b"], 1)
    ]
    assert_same_rows(QUERIES["top_stops_by_municipality"](spark, folder), expected)
    assert_same_rows(
        QUERIES["zone_mode_split"](spark, folder), [("A", 6.0, 6.0, 0.0, 2, "rail")]
    )


def test_zones_are_encoded_as_little_endian_multipolygons(spark, tmp_path):
    zero = "0000000000000000"
    one = "3ff0000000000000"
    negative_zero = "8000000000000000"
    big_endian_coords = [
        bytes.fromhex(value)
        for value in (zero, zero, one, negative_zero, one, one, zero, zero)
    ]
    triangle_wkb = bytes.fromhex("00 00000003 00000001 00000004") + b"".join(
        big_endian_coords
    )
    expected_wkb = bytes.fromhex("01 06000000 01000000  01 03000000 01000000 04000000")
    expected_wkb += b"".join(value[::-1] for value in big_endian_coords)
    cases = {
        "polygon": (triangle_wkb, expected_wkb),
        "unchanged": (expected_wkb, expected_wkb),
        "empty": (
            bytes.fromhex("01 03000000 00000000"),
            bytes.fromhex("01 06000000 00000000"),
        ),
        "cut off": (triangle_wkb[:-1], None),
    }
    folder = write_tables(
        tmp_path,
        {
            "buurten": [
                make_zone(code, input_wkb, -1) for code, (input_wkb, _) in cases.items()
            ]
        },
    )
    expected = [
        (code, wkb and len(wkb), wkb and hashlib.sha256(wkb).hexdigest())
        for code, (_, wkb) in cases.items()
    ]
    assert_same_rows(QUERIES["encode_zone_geometry"](spark, folder), expected)
