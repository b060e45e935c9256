"""Corpus jobs return the same result when an executor's shuffle output is lost mid-run."""

import pytest

from stopgauge.llm import queries
from tests.compare import assert_same_rows, to_sorted_tuples
from tests.test_executor_loss import losing_shuffle_output


@pytest.mark.parametrize(
    "query", [queries.near_dedup, queries.substring_dedup, queries.token_shards]
)
def test_result_is_unchanged_after_executor_loss(spark, data_root, query):
    folder = str(data_root / "sf0.001")
    expected = to_sorted_tuples(query(spark, folder))
    with losing_shuffle_output(spark):
        actual = to_sorted_tuples(query(spark, folder))
    assert_same_rows(actual, expected)
