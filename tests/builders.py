"""Builders for small test datasets. All names, places and times are synthetic."""

import csv
import datetime
import io
import sqlite3
import struct
import zipfile
from collections.abc import Iterable, Mapping, Sequence
from contextlib import closing
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from stopgauge.sources.schemas import FEED_COLUMNS, POPULATION, SCHEMAS, ZONE_COLUMNS

Rows = Sequence[Sequence]

CENTRE_COLUMNS = ("stop_id", *ZONE_COLUMNS, POPULATION, "center_lon", "center_lat")


def make_arrow_table(schema: str, rows: Rows) -> pa.Table:
    """Build an Arrow table, padding short rows with nulls. ``schema`` is DDL or a raw table name."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(SCHEMAS.get(schema, schema)))
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
    )


def frame(spark: SparkSession, schema: str, rows: Rows) -> DataFrame:
    return spark.createDataFrame(
        make_arrow_table(schema, rows), SCHEMAS.get(schema, schema)
    )


def make_frames(
    spark: SparkSession, tables: Mapping[str, Rows]
) -> dict[str, DataFrame]:
    return {name: frame(spark, name, rows) for name, rows in tables.items()}


def write_tables(folder: Path, tables: Mapping[str, Rows]) -> str:
    """Write all raw tables as Parquet. Those missing from ``tables`` are written empty."""
    folder.mkdir(parents=True, exist_ok=True)
    for name in SCHEMAS:
        pq.write_table(
            make_arrow_table(name, tables.get(name, [])), folder / f"{name}.parquet"
        )
    return str(folder)


def format_gtfs_time(seconds: int | None) -> str | None:
    return (
        None
        if seconds is None
        else f"{seconds // 3600:02}:{seconds // 60 % 60:02}:{seconds % 60:02}"
    )


def make_trip_calls(
    trip_id: str, stop_ids: Iterable[str], start: int = 28800, step: int = 120
) -> list[tuple]:
    """Build raw ``stop_times`` rows for one trip, ``step`` seconds apart."""
    return [
        (
            trip_id,
            format_gtfs_time(start + i * step),
            format_gtfs_time(start + i * step),
            stop_id,
            str(i + 1),
        )
        for i, stop_id in enumerate(stop_ids)
    ]


def make_calendar_rows(
    service_id: str | None, day_offsets: Iterable[int], kind: str = "1"
) -> list[tuple]:
    """Build ``calendar_dates`` rows for the given day offsets from Monday 11 March 2024."""
    base_date = datetime.date(2024, 3, 11)
    return [
        (service_id, f"{base_date + datetime.timedelta(offset):%Y%m%d}", kind)
        for offset in day_offsets
    ]


def box(
    west: float, south: float, east: float, north: float
) -> list[tuple[float, float]]:
    return [(west, south), (east, south), (east, north), (west, north), (west, south)]


def polygon(*rings: Rows, order: str = "<") -> bytes:
    body = b"".join(
        struct.pack(
            f"{order}I{2 * len(ring)}d",
            len(ring),
            *(coord for point in ring for coord in point),
        )
        for ring in rings
    )
    return struct.pack(f"{order}BII", order == "<", 3, len(rings)) + body


def multipolygon(*polygons: bytes, order: str = "<") -> bytes:
    return struct.pack(f"{order}BII", order == "<", 6, len(polygons)) + b"".join(
        polygons
    )


def make_zone(
    code: str | None, geometry: bytes | None, population: int | None = 100
) -> tuple:
    return (code, f"Zone {code}", "WK1", "GM1", "Town", population, geometry)


def make_csv_bytes(header: Sequence[str], rows: Rows, **dialect) -> bytes:
    buffer = io.StringIO()
    csv.writer(buffer, **dialect).writerows([header, *rows])
    return buffer.getvalue().encode()


def make_feed_files(tables: Mapping[str, Rows]) -> dict[str, bytes]:
    """Serialize the tables as CSV files, padding short rows with empty fields."""
    files = {}
    for name, rows in tables.items():
        header = FEED_COLUMNS[name]
        padded_rows = [[*row, *[None] * (len(header) - len(row))] for row in rows]
        files[f"{name}.txt"] = make_csv_bytes(header, padded_rows)
    return files


def write_files(folder: Path, files: Mapping[str, bytes]) -> str:
    for name, content in files.items():
        (folder / name).parent.mkdir(parents=True, exist_ok=True)
        (folder / name).write_bytes(content)
    return str(folder)


def make_zip(files: Mapping[str, bytes]) -> bytes:
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for name, data in files.items():
            archive.writestr(name, data)
    return buffer.getvalue()


def march_datetime(day: int, hour: int = 0) -> datetime.datetime:
    return datetime.datetime(2024, 3, day, hour)


def delivery(
    archive_id: int, feed_id: str, day: int, tables: Mapping[str, Rows]
) -> tuple:
    """Build a ``feed_archives`` row published on the given day of March 2024."""
    return (
        archive_id,
        feed_id,
        march_datetime(day),
        march_datetime(day),
        make_zip(make_feed_files(tables)),
    )


def make_geopackage(
    zones: Rows,
    layer: str = "buurten",
    without: str | None = None,
    srs_id: int = 28992,
    feature_srs_id: int | None = None,
) -> bytes:
    """Build a GeoPackage from raw zone rows, incrementing keys by ten and cycling through envelope types."""
    with closing(sqlite3.connect(":memory:")) as connection:
        connection.execute(
            "CREATE TABLE gpkg_spatial_ref_sys (srs_id, organization, organization_coordsys_id)"
        )
        connection.execute(
            "INSERT INTO gpkg_spatial_ref_sys VALUES (28992, 'epsg', 28992), (4326, 'EPSG', 4326)"
        )
        connection.execute(
            "CREATE TABLE gpkg_geometry_columns (table_name, column_name, srs_id)"
        )
        connection.execute(
            "INSERT INTO gpkg_geometry_columns VALUES (?, 'shape', ?)", (layer, srs_id)
        )
        columns = ", ".join(
            ("extra", *ZONE_COLUMNS, POPULATION, "shape", "id INTEGER PRIMARY KEY")
        )
        connection.execute(f"CREATE TABLE {layer} ({columns})")
        for index, (*attributes, wkb) in enumerate(zones):
            envelope_type = index % 5
            header = struct.pack(
                "<2sBBi", b"GP", 0, envelope_type << 1 | 1, feature_srs_id or srs_id
            )
            geometry = wkb and header + bytes((0, 32, 48, 48, 64)[envelope_type]) + wkb
            values = (0, *attributes, geometry, 10 * (index + 1))
            connection.execute(
                f"INSERT INTO {layer} VALUES ({', '.join('?' * len(values))})", values
            )
        if without:
            connection.execute(f"ALTER TABLE {layer} DROP COLUMN {without}")
        connection.commit()
        return connection.serialize()


def make_valid_feed() -> dict[str, list[tuple]]:
    """Build a valid eight-week feed with twelve stops and four routes of four stops each.

    Each route has 14 weekday, 8 Saturday and 5 Sunday trips, and one also has a weekday night trip.
    This gives 436 calls and 1440.96 weekly departures at rates of 5.28, 1.14 and 1.14.
    """
    route_stops = {
        "B1": (0, 1, 2, 3),
        "B2": (4, 5, 6, 7),
        "R1": (0, 8, 9, 10),
        "R2": (9, 11, 7, 8),
    }
    trip_starts = [
        (route_id, service_id, 6 * 3600 + 1800 * n)
        for route_id in route_stops
        for service_id, trip_count in (("week", 14), ("sat", 8), ("sun", 5))
        for n in range(trip_count)
    ]
    trip_starts.append(("R1", "week", 88800))
    return {
        "stops": [
            (
                f"S{n}",
                f"Stop {n}",
                f"{52.3 + n / 100:.2f}",
                f"{4.6 + n / 50:.2f}",
                "0",
                None,
            )
            for n in range(12)
        ],
        "routes": [
            (route_id, route_id, f"Line {route_id}", "3" if route_id[0] == "B" else "2")
            for route_id in route_stops
        ],
        "trips": [
            (f"T{n}", route_id, service_id, None, "0")
            for n, (route_id, service_id, _) in enumerate(trip_starts)
        ],
        "stop_times": [
            call
            for n, (route_id, _, start) in enumerate(trip_starts)
            for call in make_trip_calls(
                f"T{n}", [f"S{stop}" for stop in route_stops[route_id]], start
            )
        ],
        "calendar_dates": [
            *make_calendar_rows("week", (day for day in range(56) if day % 7 < 5)),
            *make_calendar_rows("sat", range(5, 56, 7)),
            *make_calendar_rows("sun", range(6, 56, 7)),
        ],
    }


def make_valid_centres() -> list[tuple]:
    """Build one zone centre at each stop in ``make_valid_feed``."""
    return [
        (stop_id, f"BU-{stop_id}", name, "WK1", "GM1", "Town", "1000", lon, lat)
        for stop_id, name, lat, lon, *_ in make_valid_feed()["stops"]
    ]
