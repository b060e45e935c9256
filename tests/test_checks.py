"""Verify the number of declared data quality checks of each type."""

from collections import Counter

import pytest
from stopgauge.plans.quality import CHECKS
from stopgauge.sources.scratch import materialize

KEYED_SCHEMA = "key string, amount double"
LEGACY, NEW = (
    f"stop_id string, departures_per_week {data_type}"
    for data_type in ("long", "double")
)


def test_declared_check_counts_by_type():
    expected_counts = {
        "not_null": 18,
        "unique": 6,
        "accepted_range": 7,
        "relationships": 3,
    }
    assert Counter(check.name for check in set(CHECKS)) == expected_counts | {
        "rollup_reconciles": 2
    }
