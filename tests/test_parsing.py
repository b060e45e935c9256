import datetime

import pytest
from pyspark.sql.functions import lit

from stopgauge.functions.measures import exact_sum
from stopgauge.functions.parsing import (
    parse_compact_date,
    parse_double,
    parse_service_seconds,
    parse_int,
)
from tests.builders import frame

# The malformed values are synthetic test data.
PARSER_CASES = {
    "whole number": (
        parse_int,
        {"7": 7, " 03 ": 3, "+5": 5, "-99997": -99997, "2147483647": 2**31 - 1},
        [" ", "3a", "3.0", "\t3", "3\n", "2147483648", "٣", "- 1", "+"],
    ),
    "decimal": (
        parse_double,
        {"52.31": 52.31, " -4 ": -4.0, "5.": 5.0, ".5": 0.5, "5.2E1": 52.0},
        ["52,31", "NaN", "Infinity", "1e999", "1d", "0x10", ".", "1e"],
    ),
    "date": (
        parse_compact_date,
        {
            "20240229": datetime.date(2024, 2, 29),
            " 20240312 ": datetime.date(2024, 3, 12),
        },
        ["20240230", "2024-03-12", "2024011", "202403120", "00000101"],
    ),
    "time": (
        parse_service_seconds,
        {"24:40:00": 88800, "8:05:00": 29100, " 0008:5:0 ": 29100, "0:99:9999": 15939},
        [
            "8:05",
            "17:4x:00",
            "12.30.00",
            "-1:00:00",
            "1:2:3:4",
            "10000:00:00",
            "8: 05:00",
        ],
    ),
}


@pytest.mark.parametrize("name", PARSER_CASES)
def test_parser_handles_valid_missing_and_malformed_values(spark, name):
    parser, valid_cases, malformed_inputs = PARSER_CASES[name]
    input_df = frame(
        spark,
        "text string",
        [(text,) for text in (*valid_cases, *malformed_inputs, "", None)],
    )
    for text, value, is_malformed in input_df.select(
        "text", parser("text"), parser.is_malformed("text")
    ).collect():
        assert (value, is_malformed) == (
            valid_cases.get(text),
            text in malformed_inputs,
        ), text


@pytest.mark.parametrize("partitions", [1, 7])
def test_sums_are_exact_regardless_of_partitioning(spark, partitions):
    rates_df = spark.range(0, 100_000, numPartitions=partitions).select(
        lit(1.14).alias("rate")
    )
    totals = rates_df.agg(exact_sum("rate"), exact_sum("rate", times=lit(3))).first()
    assert tuple(totals) == (114_000.0, 342_000.0)
