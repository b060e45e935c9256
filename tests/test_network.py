"""Compare transit network graph algorithms with reference solutions on randomized inputs."""

import math
import random
from itertools import pairwise

import numpy as np
import pytest
from stopgauge.operators import graph, zone_reports
from stopgauge.operators.staging import clean_zones
from tests import brute_force
from tests.builders import box, frame, polygon, make_zone


@pytest.fixture(scope="module")
def timetable() -> dict[str, list[tuple]]:
    """Return ordered (stop, arrival, departure) tuples per trip. Some times are null or out of order."""
    rng = random.Random(5)

    def maybe_corrupt_time(time: int) -> int | None:
        return rng.choice([time] * 6 + [None, time - 900])

    trips = {"alone": [("lonely", 1, 1)]}
    for n in range(25):
        base_stop = rng.randrange(60)
        start_time = 28000 + 600 * base_stop + rng.randrange(1500)
        stops = [
            f"{base_stop + rng.randrange(12):02}" for _ in range(rng.choice((2, 4, 14)))
        ]
        trips[f"T{n:02}"] = [
            (
                stop,
                maybe_corrupt_time(start_time + 200 * i),
                maybe_corrupt_time(start_time + 200 * i + 30),
            )
            for i, stop in enumerate(stops)
        ]
    return trips | {
        f"copy of {trip_id}": trips[trip_id] for trip_id in list(trips)[1:8]
    }


def compute_connections(spark, ordered_calls, trip_ids, stop_zones):
    journeys_df = frame(
        spark,
        "trip_id string, journeys long, journeys_per_week double",
        [(t, 1, 0.5) for t in trip_ids],
    )
    stop_zones = frame(spark, "stop_id string, buurtcode string", stop_zones)
    return zone_reports.direct_zone_connections(ordered_calls, journeys_df, stop_zones)


def test_connected_components_of_chain_and_star_across_partitions(spark):
    rng = random.Random(7)
    nodes = [f"n{n}" for n in range(900)] + ["é", "😀", "～"]
    rng.shuffle(nodes)
    edges = [
        *pairwise(nodes[:400]),
        *((max(nodes[400:700]), node) for node in nodes[400:700]),
    ]
    edges += [tuple(rng.sample(nodes[700:], 2)) for _ in range(90)]
    components_df = graph.connected_components(
        frame(spark, "node string", [(node,) for node in nodes]),
        frame(spark, "src string, dst string", edges),
        edges_per_task=120,
    )
    assert dict(components_df.collect()) == brute_force.components(nodes, edges)


@pytest.mark.parametrize(
    "edges_per_task", [graph.EDGES_PER_TASK, 2], ids=["plain", "salted"]
)
def test_page_rank_matches_exact_solution_within_tolerance(spark, edges_per_task):
    rng = random.Random(8)
    edges = [
        (rng.randrange(40), rng.choice((0, rng.randrange(50)))) for _ in range(200)
    ]
    edges += [*pairwise(range(40, 70)), (70, 71), (71, 70), (3, 70), (5, 5)]
    weights = np.zeros((72, 72))
    np.add.at(weights, tuple(np.transpose(edges)), 1)
    weights[weights.sum(axis=1) == 0] = 1
    transition_matrix = weights / weights.sum(axis=1, keepdims=True)
    exact_scores = np.linalg.solve(
        np.eye(72) - 0.85 * transition_matrix.T, np.full(72, 0.15 / 72)
    )
    edges_df = frame(spark, "src int, dst int", edges)
    scores = dict(graph.page_rank(edges_df, edges_per_task=edges_per_task).collect())
    assert [scores[node] for node in range(72)] == pytest.approx(exact_scores, rel=1e-3)
    assert sum(scores.values()) == pytest.approx(1)
