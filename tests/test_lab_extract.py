"""Tests for extracting lab results from report text. All reports are synthetic."""

from datetime import date, datetime

import pytest
from healthspark.operators import lab_extract
from healthspark.operators.lab_extract import ReportRules
from healthspark.schemas import REPORT_PAGES
from healthspark.sources.tables import read_table
from tests.support import create_df, to_sorted_tuples

MODIFIED_AT = datetime(2025, 6, 7, 23, 30)


def create_report_pages_df(spark, *texts):
    file_metadata = {
        "subject_id": 1,
        "path": "labs_3_4_2025.pdf",
        "modified_at": MODIFIED_AT,
    }
    pages = [
        {**file_metadata, "page_no": n, "text": text}
        for n, text in enumerate(texts, start=1)
    ]
    return create_df(spark, REPORT_PAGES, pages)


def extract_lines_separately(spark, lines, columns, rules=lab_extract.DEFAULT_RULES):
    """Parse each line as a separate page and return its column values, or None if it has no record."""
    records_df = lab_extract.extract_lab_records(
        create_report_pages_df(spark, *lines), rules
    )
    values_by_page = {
        page_no: tuple(values)
        for page_no, *values in to_sorted_tuples(records_df, "page_no", *columns)
    }
    return [values_by_page.get(page_no) for page_no in range(1, len(lines) + 1)]


def test_parses_test_name_result_and_flag(spark):
    cases = {
        "GLUCOSE 95": ("GLUCOSE", 95.0, "95.0", None, False),
        "LDL-CHOLESTEROL 131 H": ("LDL-CHOLESTEROL", 131.0, "131.0 H", "H", True),
        "POTASSIUM 3.10L": ("POTASSIUM", 3.1, "3.1 L", "L", True),
        "GLUCOSE 400": ("GLUCOSE", 400.0, "400.0", None, False),
        "TRACE 0.00001": ("TRACE", 0.00001, "0.00001", None, False),
        "KETONES  IN URINE NEGATIVE": (
            "KETONES IN URINE",
            None,
            "NEGATIVE",
            None,
            False,
        ),
        "UROBILINOGEN NORMAL": ("UROBILINOGEN NORMA", None, None, "L", True),
        "CRP <0.5": ("CRP <", 0.5, "0.5", None, False),
        "PLATELETS 1,250": ("PLATELETS 1,", 250.0, "250.0", None, False),
        "PH 6.0": None,
        "Appearance clear": None,
        "INSULIN 7.2": None,
    }
    lines = [f"{result} Reference Range: 70-100" for result in cases]
    columns = ["test_name", "result_value", "result_text", "result_flag", "is_abnormal"]
    assert extract_lines_separately(spark, lines, columns) == list(cases.values())


def test_parses_reference_range_and_unit(spark):
    cases = {
        "70-100 mg/dL": (70, 100, "mg/dL"),
        "0.40 - 4.50 mIU/L": (0.4, 4.5, "mIU/L"),
        "> OR = 40 mg/dL": (40, None, "mg/dL"),
        "<5.7 %": (None, 5.7, "%"),
        ">=60 mL/min": (None, None, None),
        "< OR = 18.4 uIU/mL": (None, None, "uIU/mL"),
        "4,000-11,000 cells/uL": (0, 11, "cells/uL"),
        "10-40 IU/L": (10, 40, "U/L"),
        "NEGATIVE": (None, None, None),
    }
    lines = [
        f"GLUCOSE 95 Reference Range: {reference_range}" for reference_range in cases
    ]
    columns = ["reference_range_low", "reference_range_high", "result_unit"]
    assert extract_lines_separately(spark, lines, columns) == list(cases.values())


def test_strict_rules_keep_results_and_whole_words(spark):
    lines = [
        f"{result} Reference Range: <17"
        for result in ("INSULIN 7.2", "COLOR NORMAL", "IRON L")
    ]
    columns = ["panel_name", "test_name", "result_text", "result_flag"]
    assert extract_lines_separately(
        spark, lines, columns, ReportRules(strict=True)
    ) == [
        ("Uncategorized", "INSULIN", "7.2", None),
        ("Uncategorized", "COLOR", "NORMAL", None),
        ("Uncategorized", "IRON", None, "L"),
    ]


def test_supports_custom_report_rules(spark):
    rules = ReportRules(("Eisen",), ("Patient",), ("VERALTET",), ("µg/L",))
    results = ["INSULIN 80", "Patient 12", "veralteter Wert 3"]
    lines = [
        "Eisenstatus",
        *(f"{result} Reference Range: 30-400 µg/L" for result in results),
    ]
    actual = extract_lines_separately(
        spark, lines, ["panel_name", "test_name", "result_unit"], rules
    )
    assert actual == [None, ("Eisenstatus", "INSULIN", "µg/L"), None, None]


def test_extracts_report_date_from_file_name(spark):
    cases = {
        "a/lab_3_4_2025.pdf": date(2025, 3, 4),
        "lab_3_4_25_copy.pdf": date(2025, 3, 4),
        "lab_003_4_0049.pdf": date(2049, 3, 4),
        "lab_3_4_50.pdf": date(1950, 3, 4),
        "lab_13_4_2025.pdf": MODIFIED_AT.date(),
        "lab_3_4_99999999999.pdf": MODIFIED_AT.date(),
        "lab_3_4_2025/scan.pdf": MODIFIED_AT.date(),
    }
    pages_df = create_df(
        spark,
        REPORT_PAGES,
        [{"path": path, "modified_at": MODIFIED_AT} for path in cases],
    )
    assert (
        dict(
            to_sorted_tuples(
                lab_extract.extract_report_dates(pages_df), "path", "test_date"
            )
        )
        == cases
    )


def test_parses_very_long_line_without_truncation(spark):
    name = "1" * 500_000 + " " * 500_000 + "X"
    line = f"{name} 5 Reference Range: {name} <9"
    assert extract_lines_separately(
        spark, [line], ["test_name", "reference_range_high"]
    ) == [(name, 9.0)]
