"""End-to-end tests for the warehouse jobs, from CSV ingestion to reconciliation."""

import pytest

from stopgauge import cli
from stopgauge.plans.model import (
    FACTS,
    STOPS,
    ZONE_SERVICE,
    ZONES,
)
from stopgauge.sources.namespace import Namespace
from tests import builders
from tests.compare import assert_same_rows


@pytest.fixture(scope="module")
def delivery(tmp_path_factory) -> str:
    files = builders.make_feed_files(builders.make_valid_feed())
    files["feed.zip"] = builders.make_zip(files)
    files["centres.csv"] = builders.make_csv_bytes(
        builders.CENTRE_COLUMNS, builders.make_valid_centres()
    )
    return builders.write_files(tmp_path_factory.mktemp("delivery"), files)


def test_cli_returns_nonzero_exit_code_on_failure(spark, delivery, tmp_path):
    def run_cli(*args: str) -> int:
        return cli.main(
            ["--store", str(tmp_path / "my store"), "--prefix", "cli_", *args]
        )

    assert run_cli("reconcile") == 1
    assert run_cli("load-zip", f"{delivery}/centres.csv") == 1
    assert run_cli("load-zip", f"{delivery}/feed.zip") == 0
    assert (
        run_cli("load-squares", f"{delivery}/centres.csv", "--half-width", "0.002") == 0
    )
    assert run_cli("clip", "--box", "52.0", "52.35", "4", "5") == 0
    assert run_cli("build") == 0
    assert run_cli("reconcile") == 0
    assert spark.table(f"cli_warehouse.{ZONE_SERVICE}").count() == 6
    assert run_cli("load-folder", delivery) == 0
    assert run_cli("reconcile") == 1


def test_cli_ingests_feed_archives_and_trip_revisions(spark, delivery, tmp_path):
    def run_cli(*args: str) -> None:
        assert (
            cli.main(["--store", str(tmp_path / "store"), "--prefix", "more_", *args])
            == 0
        )

    revision_time = builders.march_datetime(1)
    tables = {
        "feed_archives": [
            builders.delivery(1, "operator", 1, builders.make_valid_feed())
        ],
        "trip_revisions": [
            (1, "T0", None, None, None, None, "delete", revision_time, revision_time)
        ],
    }
    folder = builders.write_tables(tmp_path / "tables", tables)
    run_cli("load-folder", delivery)
    run_cli("load-squares", f"{delivery}/centres.csv")
    run_cli("build-unchecked")
    run_cli("refresh-facts", f"{folder}/trip_revisions.parquet")
    run_cli("update-feeds", f"{folder}/feed_archives.parquet")
    run_cli("stream", "trip-state", f"{folder}/trip_rev*")
    totals_sql = f"""SELECT
        (SELECT sum(departures_per_week) FROM more_feeds.feed_{FACTS}),
        (SELECT sum(departures_per_week) FROM more_warehouse.{ZONE_SERVICE}) AS revised,
        (SELECT count_if(is_deleted) FROM more_live.trip_state) AS deleted"""
    run_cli("sql", totals_sql, "--output", str(tmp_path / "totals"))
    assert_same_rows(
        spark.read.parquet(str(tmp_path / "totals")), [(1440.96, 1440.96 - 4 * 5.28, 1)]
    )
