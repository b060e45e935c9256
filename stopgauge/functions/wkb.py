"""Encode and decode geometries as well-known binary (WKB), in Arrow batches."""

import struct

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf
from pyspark.sql.types import BinaryType, BooleanType

from stopgauge.functions.outlines import MIN_RING_VERTICES, MULTIPOLYGON_TYPE

# WKB type codes for 2D polygon types, and the ``struct`` prefix for each byte-order flag.
POLYGON, MULTIPOLYGON = 3, 6
BYTE_ORDERS = {0: ">", 1: "<"}

_HEADER_BYTES = 9

Parts = list[list[np.ndarray]]


def from_wkb(wkb: Column | str) -> Column:
    """Decode a WKB Polygon or MultiPolygon in either byte order.

    Returns null if the value is null, truncated or of another type, or has a ring that is unclosed,
    too short or has non-finite coordinates. Empty polygons are skipped.
    """
    return arrow_udf(_decode_batch, MULTIPOLYGON_TYPE)(wkb)


def is_valid_wkb(wkb: Column | str) -> Column:
    """Return whether ``from_wkb`` can decode the value, without sending vertices back to the JVM."""

    def validate_batch(values: pa.Array) -> pa.Array:
        return _decode_batch(values).is_valid()

    return arrow_udf(validate_batch, BooleanType())(wkb)


def to_wkb(geometry: Column | str, *, always_multi: bool = False) -> Column:
    """Encode losslessly as little-endian WKB. A single part becomes a Polygon unless ``always_multi``."""

    def encode(geometries: pa.Array) -> pa.Array:
        return _encode_batch(geometries, always_multi)

    return arrow_udf(encode, BinaryType())(geometry)


def _read_parts(
    data: bytes, offset: int = 0, nested: bool = False
) -> tuple[Parts, int]:
    """Parse the geometry at ``offset``, and return its parts and end offset."""
    byte_order = BYTE_ORDERS[data[offset]]
    geometry_type, count = struct.unpack_from(byte_order + "II", data, offset + 1)
    offset += _HEADER_BYTES
    if geometry_type == MULTIPOLYGON and not nested:
        parts = []
        for _ in range(count):
            child_parts, offset = _read_parts(data, offset, nested=True)
            parts += child_parts
        return parts, offset
    if geometry_type != POLYGON:
        raise ValueError("not a two-dimensional area")
    rings = []
    for _ in range(count):
        (vertex_count,) = struct.unpack_from(byte_order + "I", data, offset)
        ring = np.frombuffer(data, byte_order + "f8", 2 * vertex_count, offset + 4)
        is_closed = (
            vertex_count >= MIN_RING_VERTICES
            and ring[0] == ring[-2]
            and ring[1] == ring[-1]
        )
        if not (is_closed and np.isfinite(ring).all()):
            raise ValueError("not a closed ring")
        rings.append(ring)
        offset += 4 + ring.nbytes
    return ([rings] if rings else []), offset


def _try_read_parts(data: bytes | None) -> Parts | None:
    try:
        return _read_parts(data)[0] if data else None
    except (ValueError, LookupError, struct.error):
        return None


def _offsets(sizes: list[int]) -> pa.Array:
    return pa.array(np.cumsum([0, *sizes]), pa.int32())


def _decode_batch(geometries: pa.Array) -> pa.Array:
    decoded = [_try_read_parts(data) for data in geometries.to_pylist()]
    parts = [part for geometry in decoded for part in geometry or ()]
    rings = [ring for part in parts for ring in part]
    xy = np.concatenate([np.empty(0), *rings])
    nested = pa.StructArray.from_arrays(
        [pa.array(xy[0::2]), pa.array(xy[1::2])], ["x", "y"]
    )
    nested = pa.ListArray.from_arrays(
        _offsets([len(ring) // 2 for ring in rings]), nested
    )
    nested = pa.ListArray.from_arrays(_offsets([len(part) for part in parts]), nested)
    return pa.ListArray.from_arrays(
        _offsets([len(geometry or ()) for geometry in decoded]),
        nested,
        mask=pa.array([geometry is None for geometry in decoded], pa.bool_()),
    )


def _list_slices(lists: pa.Array) -> list[slice]:
    """Return each list's slice into ``lists.flatten()``."""
    ends = np.cumsum(lists.value_lengths().fill_null(0).to_numpy()).tolist()
    return [slice(start, end) for start, end in zip([0, *ends], ends)]


def _pack_geometry(geometry_type: int, items: list[bytes]) -> bytes:
    return struct.pack("<BII", 1, geometry_type, len(items)) + b"".join(items)


def _encode_batch(geometries: pa.Array, always_multi: bool) -> pa.Array:
    parts = geometries.flatten()
    rings = parts.flatten()
    xy = np.column_stack(
        [axis.to_numpy() for axis in rings.flatten().flatten()]
    ).astype("<f8")
    ring_bytes = [
        struct.pack("<I", len(xy[span])) + xy[span].tobytes()
        for span in _list_slices(rings)
    ]
    polygon_bytes = [
        _pack_geometry(POLYGON, ring_bytes[span]) for span in _list_slices(parts)
    ]
    encoded = [
        (
            polygons[0]
            if len(polygons) == 1 and not always_multi
            else _pack_geometry(MULTIPOLYGON, polygons)
        )
        for polygons in (polygon_bytes[span] for span in _list_slices(geometries))
    ]
    return pa.array(
        encoded, pa.binary(), mask=geometries.is_null().to_numpy(zero_copy_only=False)
    )
