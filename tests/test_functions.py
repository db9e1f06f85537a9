"""Test column functions against known examples and Python's built-in parsers."""

import csv
import io
import sys
from datetime import datetime

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from healthspark.functions import health, numbers, text
from healthspark.functions.timestamps import parse_time
from tests.awkward import BOM, INVALID_TIMES, NUMBER_TEXTS
from tests.support import evaluate

large_example_settings = settings(
    max_examples=5, deadline=None, derandomize=True, database=None
)


def test_invalid_timestamps_parse_to_null(spark):
    assert evaluate(spark, parse_time, INVALID_TIMES) == [None] * len(INVALID_TIMES)


@large_example_settings
@given(
    st.lists(st.datetimes(min_value=datetime(1000, 1, 1)), min_size=100, max_size=100)
)
def test_all_timestamp_formats_round_trip(spark, timestamps):
    dst_gap_timestamp = datetime(2025, 3, 9, 2, 30)
    cases = {}
    for timestamp in [dst_gap_timestamp, *timestamps]:
        timestamp = timestamp.replace(microsecond=0)
        midnight = datetime.combine(timestamp, datetime.min.time())
        cases |= {
            timestamp.isoformat(): timestamp,
            f" {timestamp} ": timestamp,
            f"{timestamp:%B %d, %Y %I:%M:%S %p}".swapcase(): timestamp,
            f"{timestamp:%Y-%m-%d}": midnight,
            f"{timestamp.month}/{timestamp.day}/{timestamp.year}": midnight,
        }
    assert evaluate(spark, parse_time, cases) == list(cases.values())


def test_parses_numeric_strings(spark):
    parsed = evaluate(
        spark,
        lambda value: numbers.finite_or_null(numbers.parse_number(value)),
        NUMBER_TEXTS,
    )
    assert parsed == list(NUMBER_TEXTS.values())


def test_whole_rounds_half_away_from_zero_and_returns_null_on_overflow(spark):
    cases = {
        2.5: 3,
        -2.5: -3,
        0.49999999999999994: 0,
        2147483647.4: 2147483647,
        2147483647.5: None,
    }
    assert evaluate(spark, numbers.whole, cases) == list(cases.values())


@pytest.mark.parametrize(
    "decimals, cases",
    [
        (
            0,
            {
                2.5: "2",
                3.5: "4",
                2.5000001: "2",
                -0.4: "0",
                12345678.0: "12345678",
                None: "N/A",
            },
        ),
        (
            1,
            {20.15: "20.2", 0.25: "0.2", -0.04: "0.0", 7.0: "7.0", 1e35: f"{10**35}.0"},
        ),
    ],
)
def test_format_display_number(spark, decimals, cases):
    formatted = evaluate(
        spark, lambda value: numbers.format_display_number(value, decimals), cases
    )
    assert formatted == list(cases.values())


def test_bmi_bands_are_contiguous(spark):
    cases = {18.49: "Underweight", 18.5: "Healthy Range", 24.95: "Healthy Range"}
    cases |= {25.0: "Overweight", 30.0: "Above range", None: None}
    assert evaluate(spark, health.bmi_band, cases) == list(cases.values())


def test_whitespace_list_matches_unicode_property(spark):
    characters = [
        chr(code) for code in range(sys.maxunicode) if chr(code).isspace()
    ] + [BOM, "a"]
    is_space = evaluate(
        spark, lambda character: character.rlike(text.WHITESPACE_PATTERN), characters
    )
    assert {c for c, matches in zip(characters, is_space) if matches} == set(
        text.WHITESPACE
    )


def test_find_first_phrase_returns_leftmost_longest_match(spark):
    def make_unit_extractor(units):
        return lambda value: text.find_first_phrase(value, units)

    ranges = ["1 pg/mL or 2 %", "% of pg", "none"]
    assert evaluate(spark, make_unit_extractor(["pg", "%", "pg/mL"]), ranges) == [
        "pg/mL",
        "%",
        None,
    ]
    assert evaluate(spark, make_unit_extractor([]), ranges) == [None] * 3
