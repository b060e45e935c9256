"""Jobs publish all invalid input to their target namespace. The malformed test data is synthetic."""

import pyarrow.parquet as pq
import pytest
from stopgauge.plans import quarantine
from stopgauge.plans.findings import MALFORMED_VALUES, UNREADABLE_GEOMETRIES
from stopgauge.plans.model import ROUTES
from stopgauge.queries import quality, staging
from stopgauge.sources.namespace import Namespace
from stopgauge.sources.tables import ParquetFolder
from tests import builders
from tests.builders import box, make_geopackage, polygon, make_valid_feed, make_zone
from tests.compare import assert_same_rows

BAD_VALUES = [f"bad {n}" for n in range(250)]
COUNTRY_ZONE = make_zone("all", polygon(box(0, 300_000, 300_000, 600_000)))
MALFORMED_ROWS = {
    "stops": [(text, None, text, "4,9") for text in BAD_VALUES]
    + [("station", None, "ignored", "4.9", "1")],
    "stop_times": [("T0", None, text, "S0", "9") for text in BAD_VALUES],
    "routes": [(text, None, None, text) for text in BAD_VALUES],
    "calendar_dates": [("odd", text, "1") for text in BAD_VALUES],
    "buurten": [make_zone(text, b"\1\3") for text in BAD_VALUES]
    + [make_zone("water", None, -99997)],
}
TABLES = {
    name: rows + MALFORMED_ROWS.get(name, [])
    for name, rows in (make_valid_feed() | {"buurten": [COUNTRY_ZONE]}).items()
}


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory) -> str:
    return builders.write_tables(tmp_path_factory.mktemp("faulty"), TABLES)


def get_raw_values(findings_df, column: str) -> list[str]:
    return sorted(
        row.raw_value for row in findings_df.collect() if row.column_name == column
    )


@pytest.mark.parametrize(
    ("query", "column"),
    [
        (staging.clean_stops, "stop_lat"),
        (staging.clean_stop_times, "departure_time"),
        (staging.service_frequency, "date"),
    ],
)
def test_staging_publishes_every_malformed_value(spark, folder, target, query, column):
    query(spark, folder, target)
    assert get_raw_values(target[MALFORMED_VALUES], column) == sorted(BAD_VALUES)


def test_findings_are_persisted_without_explicit_target(spark, folder, caplog):
    staging.classify_routes(spark, folder)
    findings_namespace = Namespace.in_warehouse(spark, f"findings_{ROUTES}")
    assert get_raw_values(findings_namespace[MALFORMED_VALUES], "route_type") == sorted(
        BAD_VALUES
    )
    assert (
        "250 findings" in caplog.text
        and findings_namespace.receipt(MALFORMED_VALUES).path in caplog.text
    )


def test_every_unreadable_geometry_is_published(spark, folder, target):
    staging.clean_zones(spark, folder, target)
    assert_same_rows(target[UNREADABLE_GEOMETRIES], [(code,) for code in BAD_VALUES])


def test_quarantines_invalid_rows_and_builds_from_valid_rows(
    spark, folder, target, caplog
):
    summary = quarantine.build_with_quarantine(ParquetFolder(spark, folder), target)
    expected = [
        ("stg_stops", 12, None, 250, 500),
        ("stg_stop_times", 436, None, 250, 250),
        ("stg_trips", 109, None, 0, 0),
        ("stg_routes", 4, None, 250, 250),
        ("stg_calendar", 3, None, 250, 250),
        ("stg_buurten", 1, None, 250, 250),
        ("int_stop_buurt", 12, None, 0, 0),
        ("fct_departures", 42, 1440.96, 0, 0),
        ("mart_service_level_by_stop", 12, 1440.96, 0, 0),
        ("mart_service_level_by_buurt", 1, 1440.96, 0, 0),
    ]
    assert_same_rows(summary, expected)
    for name, rows in TABLES.items():
        assert_same_rows(
            target[name].union(target[quarantine.get_quarantine_table_name(name)]),
            builders.make_arrow_table(name, rows),
        )
    assert get_raw_values(target[quarantine.QUARANTINE_FINDINGS], "date") == sorted(
        BAD_VALUES
    )
    assert "stops stop_lon: 250 findings" in caplog.text


def test_referential_integrity_is_checked_without_zones_table(spark, tmp_path):
    for name, rows in make_valid_feed().items():
        pq.write_table(
            builders.make_arrow_table(name, rows[1:]), tmp_path / f"{name}.parquet"
        )
    expected = [
        ("stg_stop_times", "trip_id", "T0", 3),
        ("stg_stop_times", "stop_id", "S0", 54),
    ]
    expected.append(("stg_trips", "route_id", "B1", 26))
    assert_same_rows(quality.check_relationships(spark, str(tmp_path)), expected)
