"""Tests for reading CSV files, ZIP archives and GeoPackages. The corrupt files are synthetic."""

import csv
import logging
import random

import pytest
from stopgauge.session import temporary_settings
from stopgauge.sources.geopackage import LayerScan, read_geopackage_files
from tests import builders
from tests.builders import (
    box,
    make_csv_bytes,
    make_feed_files,
    frame,
    polygon,
    make_valid_feed,
    write_files,
    make_zone,
)
from tests.compare import assert_same_rows

EDGE_CASE_VALUES = [
    "007",
    " padded ",
    "a,b",
    'say "hi"',
    '"',
    '""',
    "back\\",
    '\\"',
    "#hash",
    "é😀",
    "null",
]
MULTILINE_AND_LONG_VALUES = [
    "two\nlines",
    "cr\r\nlf",
    "lone\rreturn",
    "ends\r",
    "\n",
    'a\n\n"b"\r\n,c',
    "x" * 200_000,
]


@pytest.fixture
def tiny_splits(spark):
    with temporary_settings(spark, {"spark.sql.files.maxPartitionBytes": "700"}):
        yield


def make_archives_df(spark, contents: list[bytes]):
    return frame(
        spark,
        "feed_archives",
        [(n, "F", None, None, content) for n, content in enumerate(contents)],
    )


@pytest.mark.parametrize("in_place", [True, False], ids=["by row ids", "from cells"])
def test_reads_valid_geopackages_and_skips_invalid_files(spark, tmp_path, in_place):
    zones = [make_zone(f"Z{n}", polygon(box(n, 0, n + 1, 1)), n - 1) for n in range(5)]
    zones.append(make_zone(None, None, None))
    valid_gpkg = builders.make_geopackage(zones)
    large_gpkg = builders.make_geopackage(zones * 1000)
    files = {
        "sound.gpkg": valid_gpkg,
        "very large 100%.gpkg": large_gpkg,
        "logged.gpkg": valid_gpkg[:18] + b"\2\2" + valid_gpkg[20:],
        "other_layer.gpkg": builders.make_geopackage(zones, layer="wijken"),
        "no_attribute.gpkg": builders.make_geopackage(zones, without="wijkcode"),
        "damaged_late.gpkg": large_gpkg[:-8192] + bytes(8192),
        "web_page.gpkg": b"<html></html>",
    }
    splits_df = read_geopackage_files(
        spark, write_files(tmp_path, files), part_bytes=len(large_gpkg) // 5
    )
    assert splits_df.filter("file_name LIKE '%very large%'").count() == 6
    binary_files_df = frame(
        spark, "boundary_files", [(n, *file) for n, file in enumerate(files.items())]
    )
    scan = LayerScan(splits_df if in_place else binary_files_df)
    expected = [
        (10 * n, *zone)
        for repeats in (1, 1, 1000)
        for n, zone in enumerate(zones * repeats, 1)
    ]
    assert_same_rows(scan.features.drop("file_id"), expected)
    skip_reasons = {
        row.file_name.rpartition("/")[2]: row.problem for row in scan.skipped.collect()
    }
    assert skip_reasons.keys() == files.keys() - {
        "sound.gpkg",
        "logged.gpkg",
        "very large 100%.gpkg",
    }
    assert "wijkcode" in skip_reasons["no_attribute.gpkg"]
