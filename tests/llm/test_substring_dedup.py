import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from stopgauge.llm.substring_dedup import SUFFIX_ARRAY_BYTES, remove_repeated_substrings
from stopgauge.llm.suffixes import segment_by_minimizer, find_previous_factors
from tests.compare import assert_same_rows
from tests.llm import by_hand
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    assert_preserves_extra_columns,
    assert_handles_empty_input,
    documents,
    generate_prose,
)

TEXTS = st.text("ab\x00", min_size=12, max_size=200).map(str.encode)


@given(TEXTS, st.integers(1, 12))
@settings(deadline=None)
def test_previous_factors_map_duplicate_windows_to_earlier_occurrences(text, window):
    starts = np.arange(len(text) - window + 1)
    duplicate_starts, source_starts = find_previous_factors(
        np.frombuffer(text, np.uint8), starts, window
    )
    assert sorted(duplicate_starts) == [
        start for start in starts if text.find(text[start : start + window]) < start
    ]
    assert all(
        b < a and text[a : a + window] == text[b : b + window]
        for a, b in zip(duplicate_starts, source_starts)
    )


@given(TEXTS, st.integers(1, 12))
@settings(deadline=None)
def test_segments_cover_each_window_once_and_equal_windows_share_minimizer(
    text, window
):
    segments = [
        segment
        for batch in segment_by_minimizer(np.frombuffer(text, np.uint8), window)
        for segment in zip(*batch)
    ]
    windows = [
        (start, minimizer)
        for minimizer, first, end in segments
        for start in range(first, end - window + 1)
    ]
    assert [start for start, _ in windows] == list(range(len(text) - window + 1))
    minimizers = {}
    assert all(
        minimizers.setdefault(text[start : start + window], minimizer) == minimizer
        for start, minimizer in windows
    )


@pytest.mark.parametrize(
    ("window", "keep_first", "task_bytes"),
    [
        (200, False, SUFFIX_ARRAY_BYTES),
        (200, True, SUFFIX_ARRAY_BYTES),
        (50, True, 600),
        (50, False, 600),
    ],
)
def test_removed_bytes_match_brute_force(spark, window, keep_first, task_bytes):
    rng = random.Random(window)
    passage = generate_prose(1, 150)

    def sample_excerpt() -> str:
        start = rng.randrange(len(passage))
        return passage[start : start + rng.randrange(window // 2, 3 * window)]

    window_text = "".join(rng.choices("xyz", k=window))
    texts = [
        generate_prose(100 + n, rng.randrange(40))
        + sample_excerpt()
        + "#" * (n % 2)
        + sample_excerpt()
        for n in range(60)
    ]
    texts += [generate_prose(2, 100)] * 5 + [
        f"<{window_text}>",
        f"[{window_text}]",
        f"({window_text[1:]})",
        window_text[:25],
        window_text[25:],
    ]
    texts += [
        "q" * window,
        "r" * (window + 1),
        "é😀" * window,
        generate_prose(3, 60) * 2,
    ]
    corpus = [*enumerate(rng.sample(texts, len(texts))), *EDGE_CASE_ROWS]

    result = remove_repeated_substrings(
        documents(spark, corpus), window, keep_first, task_bytes
    )
    actual = [
        (row.doc_id, list(map(tuple, row.removed)), bytes(row.kept_bytes))
        for row in result.collect()
    ]
    assert_same_rows(actual, by_hand.without_repeats(corpus, window, keep_first))
    assert_preserves_extra_columns(result)


def test_empty_table(spark):
    assert_handles_empty_input(spark, remove_repeated_substrings)
