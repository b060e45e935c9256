"""Per-task kernels for ``substring_dedup``: minimizer segmentation and longest previous factor search."""

from collections.abc import Iterator

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from stopgauge.llm.batches import lengths_to_offsets

WINDOWS_PER_PASS = 1 << 15
COMPARED_BYTES = 1 << 23

_HASH_FACTOR = 0x9E3779B97F4A7C15


def ngram_hashes(data: np.ndarray, length: int) -> np.ndarray:
    """Compute a cheap hash of every ``length``-byte n-gram. Hashes can collide, so use them only for bucketing."""
    hashes, width = data.astype(np.uint64), 1
    while width < length:
        step = min(width, length - width)
        hashes = (
            hashes[:-step] * np.uint64(pow(_HASH_FACTOR, width, 2**64)) + hashes[step:]
        )
        width += step
    return hashes * np.uint64(_HASH_FACTOR)


def segment_by_minimizer(
    data: np.ndarray, window: int
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Group sliding windows of ``window`` bytes into segments, yielding ``(minimizers, starts, ends)``.

    A window's minimizer is the smallest hash of its short n-grams, so identical windows have the same
    minimizer wherever they occur. A segment spans consecutive windows that share a minimizer.
    """
    ngram_size = max(1, window // 6)
    stride = WINDOWS_PER_PASS
    position_bits = (stride + window).bit_length()
    for base in range(0, len(data) - window + 1, stride):
        hashes = ngram_hashes(data[base : base + stride + window - 1], ngram_size)
        minima = hashes >> position_bits << position_bits | np.arange(
            len(hashes), dtype=np.uint64
        )
        width = 1
        ngrams_per_window = window - ngram_size + 1
        while width < ngrams_per_window:
            step = min(width, ngrams_per_window - width)
            minima = np.minimum(minima[:-step], minima[step:])
            width = width + step
        bounds = np.concatenate(
            [[0], np.flatnonzero(minima[1:] != minima[:-1]) + 1, [len(minima)]]
        )
        minimizers = hashes[minima[bounds[:-1]] & (1 << position_bits) - 1]
        yield minimizers.view(np.int64), base + bounds[:-1], base + bounds[
            1:
        ] + window - 1


def find_previous_factors(
    data: np.ndarray, starts: np.ndarray, window: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the ``starts`` whose longest previous factor spans a full window, and an earlier match for each.

    Among the suffixes that start before a given suffix, the longest common prefix is with one of its two
    nearest neighbours in suffix order (Crochemore and Ilie, 2008). These are its previous and next smaller
    values in the suffix array, which only needs to be sorted on the first ``window`` bytes.
    """
    ngrams = sliding_window_view(data, window)
    # Put equal suffixes in pseudorandom order to limit the number of pointer-jumping rounds below.
    starts = starts[np.argsort(starts.astype(np.uint64) * np.uint64(_HASH_FACTOR))]
    suffix_array = starts[
        np.argsort(ngrams[starts].view(f"S{window}").ravel(), kind="stable")
    ]
    lcp = _build_lcp_array(ngrams, suffix_array)

    prev_smaller, prev_lcp = _previous_smaller(suffix_array, lcp[:-1], window)
    next_smaller, next_lcp = (
        array[::-1]
        for array in _previous_smaller(suffix_array[::-1], lcp[:0:-1], window)
    )
    is_duplicate = np.maximum(prev_lcp, next_lcp) == window
    return (
        suffix_array[is_duplicate],
        np.where(prev_lcp >= next_lcp, prev_smaller, next_smaller)[is_duplicate],
    )


def find_repeated_windows(
    data: np.ndarray, offsets: np.ndarray, window: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start positions of duplicate windows and of their first occurrences.

    ``offsets`` splits ``data`` into segments. Windows never cross a segment boundary.
    """
    counts = np.diff(offsets) - window + 1
    starts = np.arange(counts.sum()) + np.repeat(
        offsets[:-1] - lengths_to_offsets(counts)[:-1], counts
    )
    hashes = ngram_hashes(data, window)[starts]
    order = np.argsort(hashes)
    same_hash = np.diff(hashes[order]) == 0
    candidates = starts[
        order[np.append(same_hash, False) | np.append(False, same_hash)]
    ]
    duplicates, sources = find_previous_factors(data, candidates, window)
    labels = np.zeros(len(data), np.int8)
    labels[sources] = 1
    labels[duplicates] = 2
    return np.flatnonzero(labels == 2), np.flatnonzero(labels == 1)


def _build_lcp_array(ngrams: np.ndarray, suffix_array: np.ndarray) -> np.ndarray:
    """Build the longest common prefix (LCP) array of adjacent suffixes, with a zero at both ends."""
    lcp = np.zeros(len(suffix_array) + 1, np.int32)
    step = max(1, COMPARED_BYTES // ngrams.shape[1])
    for start in range(0, len(suffix_array) - 1, step):
        rows = ngrams[suffix_array[start : start + step + 1]]
        differs = rows[1:] != rows[:-1]
        lcp[start + 1 : start + len(rows)] = np.where(
            differs.any(axis=1), differs.argmax(axis=1), ngrams.shape[1]
        )
    return lcp


def _previous_smaller(
    positions: np.ndarray, lcp: np.ndarray, min_lcp: int
) -> tuple[np.ndarray, np.ndarray]:
    """Find each position's previous smaller value and their common prefix length by pointer jumping.

    A search stops early once the common prefix is shorter than ``min_lcp``.
    """
    pointer = np.arange(len(positions)) - 1
    range_lcp = lcp.copy()
    active = np.arange(len(positions))
    while len(
        active := active[
            (range_lcp[active] >= min_lcp)
            & (positions[pointer[active]] > positions[active])
        ]
    ):
        range_lcp[active] = np.minimum(range_lcp[active], range_lcp[pointer[active]])
        pointer[active] = pointer[pointer[active]]
    return positions[pointer], range_lcp
