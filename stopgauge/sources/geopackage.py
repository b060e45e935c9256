"""Parallel reader for zone layers in GeoPackage files.

Each input row has a ``file_id``, a ``file_name`` and the GeoPackage bytes as ``content``. Tasks only
extract the features; geometries stay in WKB format and are decoded downstream.
"""

import sqlite3
from collections.abc import Iterable, Iterator
from contextlib import closing
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, expr, xxhash64
from pyspark.sql.pandas.types import from_arrow_schema

from stopgauge.frames import repartition_for_parallelism
from stopgauge.sources.schemas import POPULATION, ZONE_COLUMNS
from stopgauge.sources.scratch import materialize

DEFAULT_LAYER = "buurten"
BATCH_FEATURES = 2000
PART_BYTES = 32 << 20

BAD_FILE = "bad_file"
NO_LAYER = "no_layer"
NO_ATTRIBUTE = "no_attribute"

# A geometry blob has an 8-byte header that starts with these magic bytes and ends with a 4-byte SRS ID.
# In the fourth byte (flags), bit 0 marks the SRS ID as little-endian, and bits 1 to 3 encode the size
# of the envelope between the header and the WKB (OGC GeoPackage, 2.1.3).
MAGIC = b"GP"
HEADER_BYTES = 8
ENVELOPE_BYTES = {0: 0, 1: 32, 2: 48, 3: 48, 4: 64}

_SCAN_SCHEMA = pa.schema(
    {
        "file_id": pa.int64(),
        "file_name": pa.string(),
        "status": pa.string(),
        "problem": pa.string(),
        "crs": pa.string(),
        "is_foreign": pa.bool_(),
        "feature_id": pa.int64(),
        **{name: pa.string() for name in ZONE_COLUMNS},
        POPULATION: pa.int32(),
        "geometry": pa.binary(),
    }
)

# SQLite is dynamically typed, so cast each value to its target type.
_ATTRIBUTE_SQL = {
    **{name: f"CAST({name} AS TEXT)" for name in ZONE_COLUMNS},
    POPULATION: f"""
        CASE WHEN {POPULATION} = CAST({POPULATION} AS INTEGER)
              AND CAST({POPULATION} AS INTEGER) BETWEEN {-(2**31)} AND {2**31 - 1}
             THEN CAST({POPULATION} AS INTEGER) END""",
}


def read_geopackage_files(
    spark: SparkSession, path: str, part_bytes: int = PART_BYTES
) -> DataFrame:
    """Load the ``*.gpkg`` files at ``path`` as input rows for ``LayerScan``.

    SQLite can open files on a mounted file system in place, so those can be any size. They produce one
    row without ``content`` per ``part`` of about ``part_bytes``, which a single task reads by row ID range.
    """
    files_df = (
        spark.read.format("binaryFile").option("pathGlobFilter", "*.gpkg").load(path)
    )
    id_columns = [xxhash64("path").alias("file_id"), col("path").alias("file_name")]
    if not all(uri.startswith("file:") for uri in files_df.inputFiles()):
        return files_df.select(*id_columns, "content")
    parts_df = files_df.select(
        *id_columns, expr(f"1 + length DIV {part_bytes} AS parts")
    )
    parts_df = parts_df.withColumn("part", expr("explode(sequence(0, parts - 1))"))
    return parts_df.repartitionByRange(max(1, parts_df.count()), "file_id", "part")


class LayerScan:
    """A materialized scan of one layer across files. If ``attributes`` is false, zone attributes are not read."""

    def __init__(
        self, files_df: DataFrame, layer: str = DEFAULT_LAYER, attributes: bool = True
    ) -> None:
        def scan_partition(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for row_index in range(len(batch)):
                    yield from _scan_file(
                        batch.slice(row_index, 1).to_pylist()[0], layer, attributes
                    )

        self._rows = materialize(
            repartition_for_parallelism(files_df).mapInArrow(
                scan_partition, from_arrow_schema(_SCAN_SCHEMA)
            ),
            "features",
        )

    @property
    def skipped(self) -> DataFrame:
        """Files that are unreadable or lack the layer or an attribute, with their ``status`` and ``problem``."""
        failures_by_file = self._rows.dropna(subset="problem").groupBy(
            "file_id", "file_name"
        )
        return failures_by_file.agg(
            F.min("status").alias("status"), F.min("problem").alias("problem")
        )

    @property
    def features(self) -> DataFrame:
        """Each feature's ``file_id``, ``feature_id``, zone columns, population and plain WKB geometry."""
        # Exclude failed files entirely: corruption may only surface after some features have been read.
        return (
            self._rows.dropna(subset="is_foreign")
            .join(self._rows.dropna(subset="problem"), "file_id", "left_anti")
            .select("file_id", "feature_id", *_ATTRIBUTE_SQL, "geometry")
        )

    @property
    def layers(self) -> DataFrame:
        """Each successfully read file's ``crs``, ``feature_count`` and CRS mismatch count (``foreign_features``)."""
        return (
            self._rows.groupBy("file_id", "file_name")
            .agg(
                F.max("crs").alias("crs"),
                count("is_foreign").alias("feature_count"),
                count_if("is_foreign").alias("foreign_features"),
                count("problem").alias("problems"),
            )
            .where("problems = 0")
            .drop("problems")
        )


class _UnusableFileError(Exception):
    """Raised with a status and an error message when a file cannot be used."""


def _scan_file(
    file_row: dict, layer: str, include_attributes: bool
) -> Iterator[pa.RecordBatch]:
    file_metadata = {"file_id": file_row["file_id"], "file_name": file_row["file_name"]}
    try:
        with closing(_open(file_row)) as conn:
            conn.row_factory = sqlite3.Row
            geometry_column, srs_id = _get_geometry_metadata(conn, layer)
            query = _build_layer_query(
                conn,
                layer,
                geometry_column,
                _ATTRIBUTE_SQL if include_attributes else {},
            )
            cursor = conn.execute(
                query
                + _build_row_range_predicate(
                    conn, layer, file_row.get("part", 0), file_row.get("parts", 1)
                )
            )
            while features := cursor.fetchmany(BATCH_FEATURES):
                rows = [
                    {
                        **file_metadata,
                        **feature,
                        **_parse_geometry_blob(feature["geometry"], srs_id),
                    }
                    for feature in features
                ]
                yield pa.RecordBatch.from_pylist(rows, _SCAN_SCHEMA)
            scan_result = {"crs": _get_crs(conn, srs_id)}
    except sqlite3.Error as error:
        scan_result = {"status": BAD_FILE, "problem": str(error)}
    except _UnusableFileError as error:
        scan_result = dict(zip(("status", "problem"), error.args))
    yield pa.RecordBatch.from_pylist([{**file_metadata, **scan_result}], _SCAN_SCHEMA)


def _open(file_row: dict) -> sqlite3.Connection:
    if "content" not in file_row:
        return sqlite3.connect(
            f"{Path(file_row['file_name'].removeprefix('file:')).as_uri()}?immutable=1",
            uri=True,
        )
    content = file_row.pop("content")
    if not content.startswith(b"SQLite format 3\0"):
        raise _UnusableFileError(BAD_FILE, "not a GeoPackage")
    conn = sqlite3.connect(":memory:")
    # SQLite cannot open a WAL-mode database in memory, so reset header bytes 18 and 19 to rollback journal mode.
    conn.deserialize(
        content if content[18:20] == b"\1\1" else content[:18] + b"\1\1" + content[20:]
    )
    return conn


def _get_geometry_metadata(conn: sqlite3.Connection, layer: str) -> tuple[str, int]:
    """Return the layer's geometry column name and SRS ID."""
    query = "SELECT column_name, srs_id FROM gpkg_geometry_columns WHERE table_name = ?"
    metadata = conn.execute(query, (layer,)).fetchone()
    if metadata is None:
        raise _UnusableFileError(NO_LAYER, f"no layer {layer}")
    return str(metadata["column_name"]), metadata["srs_id"]


def _get_crs(conn: sqlite3.Connection, srs_id: int) -> str | None:
    if not _get_table_columns(conn, "gpkg_spatial_ref_sys"):
        return None
    query = "SELECT max(upper(organization) || ':' || organization_coordsys_id) FROM gpkg_spatial_ref_sys"
    return conn.execute(f"{query} WHERE srs_id = ?", (srs_id,)).fetchone()[0]


def _get_table_columns(conn: sqlite3.Connection, table: str) -> list[sqlite3.Row]:
    return conn.execute(
        "SELECT name, pk FROM pragma_table_info(?)", (table,)
    ).fetchall()


def _build_layer_query(
    conn: sqlite3.Connection,
    layer: str,
    geometry_column: str,
    attribute_exprs: dict[str, str],
) -> str:
    columns = _get_table_columns(conn, layer)
    if not columns:
        raise _UnusableFileError(NO_LAYER, f"no layer {layer}")
    column_names = {column["name"].lower() for column in columns}
    missing_columns = [
        name
        for name in (*attribute_exprs, geometry_column)
        if name.lower() not in column_names
    ]
    if missing_columns:
        raise _UnusableFileError(
            BAD_FILE if geometry_column in missing_columns else NO_ATTRIBUTE,
            f"layer {layer} lacks {', '.join(missing_columns)}",
        )
    primary_key = next((column["name"] for column in columns if column["pk"]), "rowid")
    select_exprs = {
        "feature_id": f"CAST({_quote_identifier(primary_key)} AS INTEGER)",
        **attribute_exprs,
        "geometry": f"CAST({_quote_identifier(geometry_column)} AS BLOB)",
    }
    return f"SELECT {', '.join(f'{sql} AS {name}' for name, sql in select_exprs.items())} FROM {_quote_identifier(layer)}"


def _build_row_range_predicate(
    conn: sqlite3.Connection, layer: str, part_index: int, num_parts: int
) -> str:
    """Build a WHERE clause that selects one of ``num_parts`` equal-width row ID ranges."""
    if num_parts == 1:
        return ""
    min_rowid, max_rowid = (
        conn.execute(
            f"SELECT {agg_func}(rowid) FROM {_quote_identifier(layer)}"
        ).fetchone()[0]
        or 0
        for agg_func in ("min", "max")
    )
    low, high = (
        min_rowid + (max_rowid + 1 - min_rowid) * bound // num_parts
        for bound in (part_index, part_index + 1)
    )
    return f" WHERE rowid BETWEEN {low} AND {high - 1}"


def _quote_identifier(name: str) -> str:
    return '"' + name.replace('"', '""') + '"'


def _parse_geometry_blob(blob: bytes | None, layer_srs_id: int) -> dict:
    """Extract a feature's WKB ``geometry`` and flag whether its header's SRS ID differs from the layer's."""
    has_header = (
        blob is not None and len(blob) >= HEADER_BYTES and blob.startswith(MAGIC)
    )
    envelope_size = ENVELOPE_BYTES.get(blob[3] >> 1 & 0b111) if has_header else None
    if envelope_size is None:
        return {"geometry": None, "is_foreign": False}
    feature_srs_id = int.from_bytes(
        blob[4:HEADER_BYTES], "little" if blob[3] & 1 else "big", signed=True
    )
    return {
        "geometry": blob[HEADER_BYTES + envelope_size :],
        "is_foreign": feature_srs_id != layer_srs_id,
    }
