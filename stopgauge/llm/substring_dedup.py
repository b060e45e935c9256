"""Exact substring deduplication: remove long byte sequences that repeat in a corpus (Lee et al., 2022).

A single suffix array would be many times larger than the corpus. Since identical windows have the same
anchor (minimizer), the corpus is instead split into overlapping segments around each anchor:

1. Segments with a unique anchor contain no duplicates and are skipped. This covers most of a corpus.
2. Identical segments are counted by hash. All but the first are exact duplicates, so each copy of a
   document or passage costs one row, regardless of the number of copies.
3. Distinct segments with the same anchor are shuffled to one task, which builds their suffix array and
   finds the longest previous factor of each window.

Skewed anchors whose distinct segments exceed the per-task limit fall back to counting individual windows.
"""

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    collect_list,
    count,
    expr,
    lit,
    sort_array,
    struct,
)

from stopgauge.frames import union_all
from stopgauge.llm.batches import (
    to_flat_bytes,
    lengths_to_offsets,
    slice_outside_spans,
    slices_by_weight,
    slice_by_offsets,
    text_slices,
)
from stopgauge.llm.documents import (
    DOC_KEY,
    unwrap_documents,
    fingerprint,
    input_text,
    select_keyed_texts,
    join_document_results,
)
from stopgauge.llm.intermediates import store
from stopgauge.llm.suffixes import segment_by_minimizer, find_repeated_windows
from stopgauge.salting import SaltedGroups
from stopgauge.sources.scratch import release

SUFFIX_ARRAY_BYTES = 1 << 20

_SEGMENT_SCHEMA = (
    "doc long, variant long, start int, end int, anchor long, content long"
)
_SPAN_SCHEMA = "doc long, variant long, start int, end int, is_first boolean"

_BY_ANCHOR = SaltedGroups(["anchor"], dealt_by=[*DOC_KEY, "start"])
_BY_ANCHOR_AND_CONTENT = SaltedGroups(
    ["anchor", "content"], dealt_by=[*DOC_KEY, "start"]
)
_DISTINCT_BY_ANCHOR = SaltedGroups(["anchor"], dealt_by=["content"])


def remove_repeated_substrings(
    documents: DataFrame,
    window: int = 200,
    keep_first: bool = True,
    task_bytes: int = SUFFIX_ARRAY_BYTES,
) -> DataFrame:
    """Add ``removed``, the maximal spans (``start``, ``end``) of repeated bytes, and ``kept_bytes``.

    A byte of UTF-8 text is removed if it falls within a sequence of ``window`` bytes that also starts
    earlier in the corpus, ordered by ``doc_id`` and offset. If ``keep_first`` is false, first
    occurrences are removed as well. Matches may overlap but never cross document boundaries. A span
    can end inside a multibyte character, so ``kept_bytes`` is binary.

    Nothing is removed from null, empty or short texts. Duplicate rows match each other, but neither
    counts as the earlier occurrence. See the ``documents`` module for other edge cases.
    """
    texts = select_keyed_texts(documents).withColumn("text", col("text").cast("binary"))
    segments = store(
        texts.mapInArrow(partial(_split_into_segments, window=window), _SEGMENT_SCHEMA),
        "pieces",
    )
    repeated_anchors = _BY_ANCHOR.aggregate(segments, count=count("*")).filter(
        "count > 1"
    )
    shared_segments = store(
        _BY_ANCHOR.join(segments, repeated_anchors, "left_semi"), "shared-pieces"
    )
    release(segments)

    segment_counts = store(_count_distinct_segments(shared_segments), "kinds")
    candidates = store(
        _find_candidate_segments(segment_counts, texts, task_bytes), "contested"
    )
    factor_spans = (
        candidates.filter("NOT crowded")
        .repartition("anchor")
        .sortWithinPartitions("anchor")
        .mapInArrow(
            partial(_find_factors, window=window, task_bytes=task_bytes), _SPAN_SCHEMA
        )
    )
    skewed_windows = _explode_windows(candidates.filter("crowded"), window)
    spans = union_all(
        [
            _find_duplicate_spans(shared_segments, segment_counts),
            factor_spans,
            _find_duplicate_spans(
                skewed_windows, _count_distinct_segments(skewed_windows)
            ),
        ]
    )
    removed_spans = store(
        _merge_spans(spans.filter("NOT is_first") if keep_first else spans), "removed"
    )
    release(shared_segments, segment_counts, candidates)

    # Casting between binary and string preserves the bytes, even for partial UTF-8 characters.
    remaining_text = array_join(
        slice_outside_spans(input_text(), col("spans"), "binary").cast("array<string>"),
        "",
    )
    return unwrap_documents(
        join_document_results(documents, removed_spans),
        removed=coalesce("spans", array()),
        kept_bytes=coalesce(remaining_text, input_text()).cast("binary"),
    )


def _count_distinct_segments(segments: DataFrame) -> DataFrame:
    """Return each distinct segment with its ``first`` occurrence and its occurrence count, ``copies``."""
    return _BY_ANCHOR_AND_CONTENT.aggregate(
        segments, first=F.min(struct(*DOC_KEY, "start", "end")), copies=count("*")
    )


def _find_duplicate_spans(segments: DataFrame, segment_counts: DataFrame) -> DataFrame:
    """Return the spans of segments that occur more than once."""
    return _BY_ANCHOR_AND_CONTENT.join(
        segments, segment_counts.filter("copies > 1")
    ).select(
        *DOC_KEY,
        "start",
        "end",
        (col("first") == struct(*DOC_KEY, "start", "end")).alias("is_first"),
    )


def _find_candidate_segments(
    segment_counts: DataFrame, texts: DataFrame, task_bytes: int
) -> DataFrame:
    """Return the ``bytes`` of distinct segments that share an anchor, flagging skewed anchors as ``crowded``."""
    is_skewed = expr(f"sum(first.end - first.start) > {task_bytes}")
    shared_anchors = _DISTINCT_BY_ANCHOR.aggregate(
        segment_counts, kinds=count("*"), crowded=is_skewed
    ).filter("kinds > 1")
    spans_by_doc = (
        _DISTINCT_BY_ANCHOR.join(segment_counts, shared_anchors)
        .groupBy("first.doc", "first.variant")
        .agg(
            collect_list(struct("anchor", "crowded", "first.start", "first.end")).alias(
                "wanted"
            )
        )
    )
    return (
        texts.join(spans_by_doc.hint("merge"), DOC_KEY)
        .dropDuplicates(DOC_KEY)
        .withColumn(
            "bytes",
            slice_by_offsets(
                col("text"), col("wanted.start"), col("wanted.end"), "binary"
            ),
        )
        .selectExpr(*DOC_KEY, "inline(arrays_zip(wanted, bytes))")
        .select(*DOC_KEY, "wanted.anchor", "wanted.crowded", "wanted.start", "bytes")
    )


def _explode_windows(segments: DataFrame, window: int) -> DataFrame:
    """Explode segments so that each sliding window becomes its own segment."""
    return segments.withColumn(
        "offset", expr(f"explode(sequence(0, length(bytes) - {window}))")
    ).select(
        *DOC_KEY,
        expr("start + offset AS start"),
        expr(f"start + offset + {window} AS end"),
        "anchor",
        fingerprint(expr(f"substring(bytes, offset + 1, {window})")).alias("content"),
    )


def _merge_spans(spans: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent spans into a sorted ``spans`` array per document."""
    window_spec = Window.partitionBy(*DOC_KEY).orderBy("start")
    prev_max_end = F.max("end").over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        spans.withColumn(
            "opens", (col("start") > coalesce(prev_max_end, lit(-1))).cast("int")
        )
        .withColumn("run", F.sum("opens").over(window_spec))
        .groupBy(*DOC_KEY, "run")
        .agg(
            struct(F.min("start").alias("start"), F.max("end").alias("end")).alias(
                "span"
            )
        )
        .groupBy(*DOC_KEY)
        .agg(sort_array(collect_list("span")).alias("spans"))
    )


def _split_into_segments(
    batches: Iterable[pa.RecordBatch], window: int
) -> Iterator[pa.RecordBatch]:
    for chunk in (
        batch[part] for batch in batches for part in text_slices(batch["text"])
    ):
        segments, content_hashes = [], []
        for row, text in enumerate(chunk["text"].to_pylist()):
            for anchors, starts, ends in segment_by_minimizer(
                np.frombuffer(text, np.uint8), window
            ):
                segments.append((np.full(len(anchors), row), starts, ends, anchors))
                content_hashes += [
                    xxhash.xxh3_64_intdigest(text[a:b])
                    for a, b in zip(starts.tolist(), ends.tolist())
                ]
        if segments:
            row_indices, starts, ends, anchors = map(np.concatenate, zip(*segments))
            hashes = np.array(content_hashes, np.uint64).view(np.int64)
            yield _build_span_batch(
                chunk, row_indices, starts, ends, anchor=anchors, content=hashes
            )


def _find_factors(
    batches: Iterable[pa.RecordBatch], window: int, task_bytes: int
) -> Iterator[pa.RecordBatch]:
    for batch in _rebatch_by_anchor(batches, task_bytes):
        segments = batch.sort_by([(name, "ascending") for name in (*DOC_KEY, "start")])
        data, offsets = to_flat_bytes(segments["bytes"])
        for is_first, positions in zip(
            (False, True), find_repeated_windows(data, offsets, window)
        ):
            row_indices = np.searchsorted(offsets, positions, "right") - 1
            is_run_start = np.diff(positions + row_indices, prepend=-2) != 1
            row_indices = row_indices[is_run_start]
            first_pos = positions[is_run_start]
            last_pos = positions[np.roll(is_run_start, -1)]
            shifts = segments["start"].to_numpy()[row_indices] - offsets[row_indices]
            flags = np.full(len(row_indices), is_first)
            yield _build_span_batch(
                segments,
                row_indices,
                first_pos + shifts,
                last_pos + shifts + window,
                is_first=flags,
            )


def _rebatch_by_anchor(
    batches: Iterable[pa.RecordBatch], target_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Regroup anchor-sorted segments into batches of about ``target_bytes``, keeping each anchor in one batch."""
    pending = []
    for batch in filter(len, batches):
        rows = pa.concat_batches([*pending, batch])
        anchors = rows["anchor"].to_numpy()
        bounds = np.append(0, np.flatnonzero(anchors[1:] != anchors[:-1]) + 1)
        group_bytes = np.diff(
            lengths_to_offsets(pc.binary_length(rows["bytes"]).to_numpy())[bounds]
        )
        yield from (
            rows[bounds[part.start] : bounds[part.stop]]
            for part in slices_by_weight(group_bytes, target_bytes)
        )
        pending = [rows[bounds[-1] :]]
    yield from pending


def _build_span_batch(
    batch: pa.RecordBatch,
    row_indices: np.ndarray,
    starts: np.ndarray,
    ends: np.ndarray,
    **extra_columns: np.ndarray,
) -> pa.RecordBatch:
    keys = {name: batch[name].take(row_indices) for name in DOC_KEY}
    return pa.record_batch(
        {
            **keys,
            "start": starts.astype(np.int32),
            "end": ends.astype(np.int32),
            **extra_columns,
        }
    )
