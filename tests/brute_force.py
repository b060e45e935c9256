"""Brute-force reference implementations of the library's Spark operations."""

import csv
import io
import sqlite3
import zipfile
from collections.abc import Hashable, Iterable
from contextlib import closing
from fractions import Fraction
from itertools import pairwise

import pyarrow as pa

from stopgauge.sources.schemas import FEED_COLUMNS, POPULATION, ZONE_COLUMNS
from tests.builders import Rows, make_arrow_table


def locate_point_in_ring(ring: Rows, point: tuple[float, float]) -> str:
    """Classify a point as ``in``, ``on`` or ``out`` of a ring, using ray casting with exact arithmetic."""
    x, y = map(Fraction, point)
    inside = False
    for start, end in pairwise(ring):
        if min(start[1], end[1]) <= point[1] <= max(start[1], end[1]):
            x1, y1, x2, y2 = map(Fraction, (*start, *end))
            if (x2 - x1) * (y - y1) == (y2 - y1) * (x - x1) and min(x1, x2) <= x <= max(
                x1, x2
            ):
                return "on"
            inside ^= (y1 > y) != (y2 > y) and x < x1 + (y - y1) * (x2 - x1) / (y2 - y1)
    return "in" if inside else "out"


def contains(parts: list[list[Rows]], point: tuple[float, float]) -> bool:
    locations = [[locate_point_in_ring(ring, point) for ring in part] for part in parts]
    in_any_part = any(
        exterior == "in" and "in" not in holes for exterior, *holes in locations
    )
    return in_any_part and not any("on" in part for part in locations)


def components(nodes: Iterable[Hashable], edges: Rows) -> dict:
    """Map each node to the smallest node in its connected component."""
    component_by_node = {node: {node} for node in nodes}
    for a, b in edges:
        if component_by_node[a] is not component_by_node[b]:
            merged = component_by_node[a] | component_by_node[b]
            component_by_node.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in component_by_node.items()}


def read_member(content: bytes, table: str) -> tuple[str, list[tuple] | None]:
    """Return the load status and parsed rows of one table in a ZIP archive."""
    try:
        archive = zipfile.ZipFile(io.BytesIO(content))
    except zipfile.BadZipFile:
        return "bad_archive", None
    if f"{table}.txt" not in archive.namelist():
        return "missing", None
    try:
        buffer = io.StringIO(
            archive.read(f"{table}.txt").decode("utf-8-sig"), newline=""
        )
        header, *records = [
            record for record in csv.reader(buffer, strict=True) if record
        ]
        row_dicts = [dict(zip(header, record, strict=True)) for record in records]
    except (ValueError, csv.Error):
        return "invalid", None
    return "loaded", [
        tuple(row.get(name) or None for name in FEED_COLUMNS[table])
        for row in row_dicts
    ]


def read_archive(content: bytes) -> dict[str, pa.Table] | None:
    """Return the five feed tables in a ZIP archive, or ``None`` if any fails to load."""
    members = {table: read_member(content, table)[1] for table in FEED_COLUMNS}
    if None in members.values():
        return None
    return {table: make_arrow_table(table, rows) for table, rows in members.items()}


def read_features(content: bytes) -> list[tuple]:
    """Return the primary key and raw zone row of each neighbourhood in a GeoPackage."""
    with closing(sqlite3.connect(":memory:")) as connection:
        try:
            connection.deserialize(content)
            geometry_columns = dict(
                connection.execute(
                    "SELECT table_name, column_name FROM gpkg_geometry_columns"
                )
            )
            columns = ", ".join(
                ("rowid", *ZONE_COLUMNS, POPULATION, geometry_columns["buurten"])
            )
            features = connection.execute(f"SELECT {columns} FROM buurten").fetchall()
        except (sqlite3.Error, KeyError):
            return []
    return [
        (*attributes, blob and blob[8 + (0, 32, 48, 48, 64)[blob[3] // 2 % 8] :])
        for *attributes, blob in features
    ]
