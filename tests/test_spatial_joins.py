"""Tests that grid-based spatial joins match brute-force pairwise comparison."""

import math
import random
from itertools import combinations, product

import pytest
from pyspark.sql.functions import lit

from stopgauge.operators import topology, zones
from stopgauge.operators.grid import BOX, BoxGrid
from stopgauge.operators.staging import clean_stops, clean_zones
from tests import brute_force
from tests.builders import box, frame, multipolygon, polygon, make_zone
from tests.compare import assert_same_rows

POINTS_SCHEMA = "x double, y double"
STOP_POSITIONS_SCHEMA = "stop_id string, position struct<lat double, lon double>"


def star(
    rng: random.Random, x: float, y: float, radius: float, num_vertices: int
) -> list:
    """Generate a closed star-shaped ring around (x, y) with a random winding order."""
    angles = [2 * math.pi * i / num_vertices for i in range(num_vertices)][
        :: rng.choice((1, -1))
    ]
    radii = [radius * rng.uniform(0.4, 1) for _ in angles]
    ring = [
        (x + r * math.cos(angle), y + r * math.sin(angle))
        for r, angle in zip(radii, angles)
    ]
    return [*ring, ring[0]]


def make_zones_df(spark, shapes: dict):
    rows = [
        make_zone(code, multipolygon(*(polygon(*rings) for rings in parts)))
        for code, parts in shapes.items()
    ]
    return clean_zones(frame(spark, "buurten", rows))


def assert_matches_exact_containment(spark, shapes: dict, points: set) -> None:
    index = zones.index_zones(make_zones_df(spark, shapes))
    matches_df = index.locate(frame(spark, POINTS_SCHEMA, list(points))).select(
        "buurtcode", "x", "y"
    )
    expected = [
        (code, *point)
        for code, point in product(shapes, points)
        if brute_force.contains(shapes[code], point)
    ]
    assert expected
    assert sorted(map(tuple, matches_df.collect())) == sorted(expected)


def test_containment_excludes_boundaries_and_holes_and_matches_any_part(spark):
    concave_ring = [
        (0, 0),
        (8, 0),
        (8, 6),
        (6, 2),
        (4, 6),
        (4, 4),
        (2, 4),
        (2, 6),
        (0, 6),
        (0, 0),
    ]
    shapes = {
        "island in a lake": [[box(0, 0, 10, 10), box(2, 2, 8, 8)], [box(4, 4, 6, 6)]],
        "overlapping parts": [[box(0, 0, 6, 6)], [box(2, 2, 9, 9)]],
        "overlapping holes": [[box(0, 0, 10, 10), box(1, 1, 6, 6), box(3, 3, 12, 8)]],
        "comb": [[concave_ring]],
        "vast": [[box(-1e150, -1e150, 1e150, 1e150)]],
        "flat": [[box(0, 3, 10, 3)]],
    }
    assert_matches_exact_containment(
        spark, shapes, set(product(map(float, range(-1, 13)), repeat=2))
    )


@pytest.mark.parametrize("seed", range(2))
def test_zones_of_all_sizes_match_brute_force(spark, seed):
    rng = random.Random(seed)
    shapes, points = {}, set()
    for code in range(14):
        x, y, radius = (
            rng.gauss(150e3, 500),
            rng.gauss(450e3, 500),
            10 ** rng.uniform(0, 4.3),
        )
        exterior = star(rng, x, y, radius, rng.choice((3, 30, 900)))
        shapes[str(code)] = [[exterior, star(rng, x, y, radius / 4, 8)]]
        points |= {
            (rng.gauss(x, radius / 2), rng.gauss(y, radius / 2)) for _ in range(15)
        }
        for (x1, y1), (x2, y2) in zip(exterior[:3], exterior[1:]):
            points |= {(x1, y1), (x, y1), ((x1 + x2) / 2, (y1 + y2) / 2)}
    assert_matches_exact_containment(spark, shapes, points)


def test_point_near_edge_is_not_treated_as_boundary_despite_float_rounding(spark):
    n = float(2**30)
    shapes = {"sliver": [[[(0.0, 0.0), (n + 1, n), (0.0, n), (0.0, 0.0)]]]}
    shapes["other half"] = [[[(0.0, 0.0), (n + 1, n), (n + 1, 0.0), (0.0, 0.0)]]]
    assert (n + 1) * (n - 1) == n * n
    assert_matches_exact_containment(spark, shapes, {(n, n - 1)})


def test_single_piece_zones_need_no_shuffle_after_join(spark, capsys):
    shapes = {str(n): [[box(n, n, n + 4, n + 4)]] for n in range(5)}
    assert_matches_exact_containment(
        spark, shapes, set(product(map(float, range(10)), repeat=2))
    )
    zones.index_zones(make_zones_df(spark, shapes)).locate(
        frame(spark, POINTS_SCHEMA, [(3.0, 3.0)])
    ).explain()
    plan = capsys.readouterr().out
    assert plan.index("Join") < plan.index("Exchange")


def test_duplicate_stops_and_zones_fan_out(spark):
    enclosing_polygon = polygon(box(121000, 488000, 122000, 489000))
    zone_rows = [make_zone("Z", enclosing_polygon)] * 3 + [
        make_zone(None, enclosing_polygon),
        make_zone("sea", enclosing_polygon, -99997),
        make_zone("?", None),
    ]
    index = zones.index_zones(clean_zones(frame(spark, "buurten", zone_rows)))
    stops = [("A", None, "52.38", "4.9")] * 2 + [
        ("swapped", None, "4.9", "52.38"),
        ("nowhere",),
    ]
    stops = clean_stops(frame(spark, "stops", stops))
    expected = [("A", "Z")] * 6 + [("A", None)] * 2
    assert_same_rows(
        zones.assign_stops_to_zones(stops, index).select("stop_id", "buurtcode"),
        expected,
    )
    flagged_df = zones.assign_or_flag_stops(stops, index).select("stop_id", "matched")
    assert_same_rows(
        flagged_df, [("A", True)] * 8 + [("swapped", False), ("nowhere", False)]
    )


def test_index_zones_rejects_unsupported_crs(spark):
    wgs84_zones_df = make_zones_df(spark, {"Z": [[box(4, 52, 5, 53)]]}).withColumn(
        "srid", lit(4326)
    )
    with pytest.raises(Exception, match="not EPSG:4326"):
        zones.index_zones(wgs84_zones_df)


def test_intersecting_boxes_match_brute_force(spark):
    rng = random.Random(1)
    boxes = []
    for n in range(150):
        x = rng.randint(-300, 300)
        y = rng.randint(-300, 300)
        size = 4 ** rng.randint(0, 4)
        boxes.append(
            (n, *map(float, (x, y, x + rng.randint(0, size), y + rng.randint(0, size))))
        )
    grid = BoxGrid.of(
        frame(spark, "n int, " + ", ".join(f"{name} double" for name in BOX), boxes),
        512,
    )
    unique_pairs_df = grid.touching_pairs().filter(
        "a.cell_size < b.cell_size OR a.n < b.n"
    )
    expected = [
        (a[0], b[0])
        for a, b in combinations(boxes, 2)
        if a[1] <= b[3] and b[1] <= a[3] and a[2] <= b[4] and b[2] <= a[4]
    ]
    assert_same_rows(
        unique_pairs_df.selectExpr("least(a.n, b.n)", "greatest(a.n, b.n)"), expected
    )


def test_finds_overlapping_and_neighbouring_zones(spark):
    shapes = {
        "A": [[box(0, 0, 10, 10), box(2, 2, 4, 4)]],
        "beside": [[box(10, 0, 20, 10)[::-1]]],
        "corner": [[box(-5, -5, 0, 0)]],
        "diamond": [[[(8, 5), (10, 3), (12, 5), (10, 7), (8, 5)]]],
        "enclave": [[box(2, 2, 4, 4)]],
        "lid": [[box(1, 1, 5, 5)[::-1]], [box(100, 100, 105, 105)]],
        "nick": [[box(19, 9, 30, 30)]],
    }
    expected_overlaps = [
        ("A", "diamond", 4.0),
        ("beside", "diamond", 4.0),
        ("A", "lid", 12.0),
    ]
    zones_df = make_zones_df(spark, shapes)
    zones_df = zones_df.union(zones_df)
    assert_same_rows(
        topology.overlapping_zones(zones_df),
        [*expected_overlaps, ("enclave", "lid", 4.0)],
    )
    expected_neighbours = [("A", "beside", 1, 10.0), ("A", "enclave", 4, 8.0)]
    assert_same_rows(topology.zone_neighbours(zones_df), expected_neighbours)


def test_tile_overlaps_sum_to_area_of_polygon_with_many_vertices(spark):
    shapes = {"star": [[star(random.Random(2), 150e3, 450e3, 900, 700)]]}
    for x, y in product(range(149_000, 151_000, 500), range(449_000, 451_000, 500)):
        sw, se, ne, nw, _ = box(x, y, x + 500, y + 500)
        shapes |= {
            f"tile {x} {y} a": [[[sw, se, ne, sw]]],
            f"{x} {y} b": [[[sw, nw, ne, sw]]],
        }
    zones_df = make_zones_df(spark, shapes)
    overlaps = topology.overlapping_zones(zones_df, min_area=1e-4).collect()
    assert all("star" in row[:2] for row in overlaps)
    area = zones.measure_zones(zones_df.filter("buurtcode = 'star'")).first().area_m2
    assert sum(row.overlap_m2 for row in overlaps) == pytest.approx(area, rel=1e-9)


def great_circle_distance(a: tuple, b: tuple) -> float:
    def to_unit_vector(lat: float, lon: float) -> tuple:
        lat, lon = math.radians(lat), math.radians(lon)
        return (
            math.cos(lat) * math.cos(lon),
            math.cos(lat) * math.sin(lon),
            math.sin(lat),
        )

    return (
        2 * 6_371_000 * math.asin(math.dist(to_unit_vector(*a), to_unit_vector(*b)) / 2)
    )
