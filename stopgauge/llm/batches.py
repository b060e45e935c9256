"""Arrow helpers that keep per-task memory bounded in the stages that run in Python."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import array_append, array_prepend, arrow_udf, lit, when

SLICE_BYTES = 2 << 20
ROW_OVERHEAD_BYTES = 512


def slice_by_offsets(
    value: Column, starts: Column, ends: Column, data_type: str
) -> Column:
    """Slice a value at the given start and end offsets, or return null if the offsets are null.

    ``data_type`` is string or binary. A null end offset means the end of the value. This uses a UDF
    because Spark's ``substring`` scans the whole value for every slice, which is quadratic for very
    long texts.
    """

    @arrow_udf(f"array<{data_type}>")
    def slice_values(
        values: pa.Array, start_offsets: pa.Array, end_offsets: pa.Array
    ) -> pa.Array:
        rows = zip(
            values.to_pylist(), start_offsets.to_pylist(), end_offsets.to_pylist()
        )
        slices = [
            row_starts and [data[a:b] for a, b in zip(row_starts, row_ends)]
            for data, row_starts, row_ends in rows
        ]
        return pa.array(slices, pa.list_(values.type))

    return slice_values(when(starts.isNotNull(), value.cast(data_type)), starts, ends)


def slice_outside_spans(value: Column, spans: Column, data_type: str) -> Column:
    """Return the slices of a value before, between and after the sorted spans (``start``, ``end``)."""
    ends = array_append(spans["start"], lit(None).cast("int"))
    return slice_by_offsets(value, array_prepend(spans["end"], 0), ends, data_type)


def lengths_to_offsets(lengths: Iterable[int] | np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the end offset of the last segment."""
    lengths = (
        lengths if isinstance(lengths, np.ndarray) else np.fromiter(lengths, np.int64)
    )
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def slices_by_weight(weights: np.ndarray, max_weight: int) -> Iterator[slice]:
    """Yield consecutive slices of total weight at most ``max_weight``. An oversized row gets its own slice."""
    offsets, start = lengths_to_offsets(weights), 0
    while start < len(weights):
        end = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + max_weight, "right")) - 1,
        )
        yield slice(start, end)
        start = end


def text_slices(texts: pa.Array, max_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Batch texts into slices of about ``max_bytes`` bytes. The texts must be non-null."""
    return slices_by_weight(
        pc.binary_length(texts).to_numpy() + ROW_OVERHEAD_BYTES, max_bytes
    )


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Split on ASCII whitespace and return the vocabulary, each word's index in it, and each text's offset."""
    word_lists = pc.ascii_split_whitespace(texts)
    words = word_lists.flatten().dictionary_encode()
    codes = words.indices.to_numpy()
    offsets = lengths_to_offsets(word_lists.value_lengths().to_numpy())
    empty_positions = np.flatnonzero(codes == words.dictionary.index("").as_py())
    return (
        words.dictionary,
        np.delete(codes, empty_positions),
        offsets - np.searchsorted(empty_positions, offsets),
    )


def to_flat_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the contiguous bytes of a string or binary array, and the offset of each value."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(values) + 1, 8 * values.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def from_flat_bytes(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary array from contiguous bytes and offsets. Inverse of ``to_flat_bytes``."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def concat_selected_lists(
    lists: pa.ListArray, indices: np.ndarray | pa.Array, offsets: np.ndarray
) -> pa.ListArray:
    """Select lists by ``indices`` and concatenate them within each group delimited by ``offsets``."""
    selected = lists.take(indices)
    return pa.ListArray.from_arrays(selected.offsets.take(offsets), selected.values)
