"""Extract structured results from the page text of lab reports."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from healthspark.functions.lab_text import (
    parse_bare_result,
    parse_file_name_date,
    parse_range_bounds,
    parse_result,
)
from healthspark.functions.text import (
    contains_any,
    find_first_phrase,
    starts_with_any,
    strip,
)
from healthspark.operators.rows import prevent_filter_pushdown, union_all
from healthspark.operators.sizing import choose_partition_count
from healthspark.operators.skew import HotKeys
from healthspark.schemas import LAB_DISPLAY_COLUMNS, LINE_KEY, REPORT_KEY

# Default parsing rules: panel header keywords, boilerplate markers and known units.
PANEL_KEYWORDS = (
    "LIPID PANEL",
    "COMPREHENSIVE METABOLIC PANEL",
    "CBC (INCLUDES DIFF/PLT)",
    "TSH+FREE T4",
    "TSH W/REFLEX",
    "HEMOGLOBIN A1C",
    "INSULIN",
    "ZINC",
    "VITAMIN B12/FOLATE",
    "URINALYSIS",
    "HIV",
    "MEASLES",
    "MUMPS",
    "RUBELLA",
    "MMR",
)
BOILERPLATE_PREFIXES = ("Analyte", "DOB:", "Value", "Report", "Sex:", "Phone:")
BOILERPLATE_PHRASES = ("http", "guidelines", "control in", "standards of")
UNITS = (
    "mg/dL",
    "g/dL",
    "mmol/L",
    "mIU/L",
    "uIU/mL",
    "pg/mL",
    "ng/dL",
    "ng/mL",
    "mcg/dL",
    "U/L",
    "%",
    "Thousand/uL",
    "Million/uL",
    "cells/uL",
    "fL",
    "pg",
    "AU/mL",
    "Index",
)
RANGE_MARKER = "Reference Range:"
BARE_RESULT_PREFIX = "Value:"
DEFAULT_PANEL = "Uncategorized"
MIN_HEADER_LENGTH = 6
MIN_RESULT_LINE_LENGTH = 10
MIN_TEST_NAME_LENGTH = 3

PAGES_PER_BLOCK = 256
_BLOCK_KEY = (*REPORT_KEY, "block")
RESULT_COLUMNS = tuple(
    name for name in LAB_DISPLAY_COLUMNS if name not in ("notes", "lab_name")
)


@dataclass(frozen=True)
class ReportRules:
    """Parsing rules for one laboratory's reports.

    By default, any line containing a panel keyword is a header, which misclassifies results such
    as ``INSULIN 7.2``, and any trailing H or L is parsed as a flag. ``strict`` corrects both.
    """

    panel_keywords: tuple[str, ...] = PANEL_KEYWORDS
    boilerplate_prefixes: tuple[str, ...] = BOILERPLATE_PREFIXES
    boilerplate_phrases: tuple[str, ...] = BOILERPLATE_PHRASES
    units: tuple[str, ...] = UNITS
    strict: bool = False


DEFAULT_RULES = ReportRules()


def extract_report_dates(pages: DataFrame) -> DataFrame:
    """Extract each report's test date from its file name, falling back to its modification date."""
    reports = pages.groupBy(*REPORT_KEY).agg(F.max("modified_at").alias("modified_at"))
    has_date_in_name = parse_file_name_date(F.col("path")).isNotNull()
    return reports.select(
        *REPORT_KEY,
        _resolve_test_date(F.col("modified_at")).alias("test_date"),
        F.when(has_date_in_name, "name").otherwise("modified").alias("date_source"),
    )


def explode_report_lines(pages: DataFrame, *extra_columns: str) -> DataFrame:
    """Explode non-empty pages into stripped lines, numbered from 1 on each page."""
    lines = F.posexplode(F.split("text", "\n")).alias("place", "line")
    return (
        pages.filter(F.col("text") != "")
        .select(*REPORT_KEY, "page_no", *extra_columns, lines)
        .withColumns({"line_no": F.col("place") + 1, "line": strip(F.col("line"))})
        .select(*LINE_KEY, "line", *extra_columns)
    )


def classify_lines(lines: DataFrame, rules: ReportRules = DEFAULT_RULES) -> DataFrame:
    """Add ``kind`` (header, boilerplate, result or other) and split results at the range marker."""
    line, marker = F.col("line"), F.lit(RANGE_MARKER)
    keywords = [keyword.upper() for keyword in rules.panel_keywords]
    phrases = [phrase.lower() for phrase in rules.boilerplate_phrases]
    is_header = (F.length(line) >= MIN_HEADER_LENGTH) & contains_any(
        F.col("upper"), keywords
    )
    if rules.strict:
        is_header &= ~line.contains(marker)
    is_boilerplate = (
        (F.length(line) < MIN_RESULT_LINE_LENGTH)
        | starts_with_any(line, rules.boilerplate_prefixes)
        | contains_any(F.col("lower"), phrases)
    )
    has_one_marker = F.length(line) - F.length(F.replace(line, marker)) == len(
        RANGE_MARKER
    )
    kind = (
        F.when(is_header, "header")
        .when(is_boilerplate, "boilerplate")
        .when(has_one_marker, "result")
        .otherwise("other")
    )
    normalized = lines.withColumns({"upper": F.upper(line), "lower": F.lower(line)})
    is_result = F.col("kind") == "result"
    return prevent_filter_pushdown(
        normalized.select(*lines.columns, kind.alias("kind")), "kind"
    ).withColumns(
        {
            "test_info": F.when(
                is_result, strip(F.substring_index(line, RANGE_MARKER, 1))
            ),
            "ref_info": F.when(
                is_result, strip(F.substring_index(line, RANGE_MARKER, -1))
            ),
        }
    )


def extract_result_lines(
    pages: DataFrame, rules: ReportRules = DEFAULT_RULES
) -> DataFrame:
    """Return the result lines, split at the range marker into ``test_info`` and ``ref_info``."""
    return _select_result_lines(classify_lines(explode_report_lines(pages), rules))


def extract_result_lines_with_context(
    pages: DataFrame,
    rules: ReportRules = DEFAULT_RULES,
    pages_per_block: int = PAGES_PER_BLOCK,
) -> DataFrame:
    """Return the result lines with their report's ``test_date`` and nearest preceding panel header.

    Pages are shuffled once, by report. To limit skew, the longest reports are first split into
    blocks of pages: headers are forward-filled within a block, and one summary row per block
    propagates the last header to later blocks. Without long reports, Spark prunes that plan branch.
    """
    long_reports = HotKeys(pages.filter(F.col("page_no") > pages_per_block), REPORT_KEY)
    is_long = F.col("hot_rows").isNotNull()
    block_no = F.when(is_long, F.floor(F.col("page_no") / pages_per_block)).otherwise(0)
    pages_with_block = long_reports.mark(pages).withColumn("block", block_no)

    block_window = Window.partitionBy(*_BLOCK_KEY)
    modified_at = F.coalesce(
        "report_modified_at", F.max("modified_at").over(block_window)
    )
    dated_pages = (
        pages_with_block.repartition(choose_partition_count(pages), *_BLOCK_KEY)
        .join(
            _compute_block_context(pages_with_block.filter(is_long), rules),
            list(_BLOCK_KEY),
            "left",
        )
        .withColumn("modified_at", modified_at)
        .withColumn("test_date", _resolve_test_date(F.col("modified_at")))
    )

    lines = explode_report_lines(
        dated_pages, "block", "modified_at", "test_date", "inherited_header"
    )
    last_header = F.last(_header_struct(), ignorenulls=True).over(
        block_window.orderBy("page_no", "line_no")
    )
    lines_with_header = (
        classify_lines(lines, rules)
        .filter(F.col("kind").isin("header", "result"))
        .withColumn("header", F.coalesce(last_header, "inherited_header"))
    )
    return _select_result_lines(
        lines_with_header,
        F.col("modified_at"),
        F.col("test_date"),
        F.coalesce("header.line", F.lit(DEFAULT_PANEL)).alias("panel_name"),
        F.col("header.page_no").alias("header_page_no"),
        F.col("header.line_no").alias("header_line_no"),
    )


def with_result_values(
    results: DataFrame, rules: ReportRules = DEFAULT_RULES
) -> DataFrame:
    """Add the test name, value, text and flag parsed from ``test_info``."""
    return results.withColumns(parse_result(F.col("test_info"), rules.strict))


def with_reference_ranges(
    results: DataFrame, rules: ReportRules = DEFAULT_RULES
) -> DataFrame:
    """Add the reference range text, bounds and unit parsed from ``ref_info``."""
    text = F.col("ref_info")
    unit = find_first_phrase(text, rules.units)
    return results.withColumns(
        {"reference_range_text": text, **parse_range_bounds(text), "result_unit": unit}
    )


def parse_named_results(
    results: DataFrame, rules: ReportRules = DEFAULT_RULES
) -> DataFrame:
    """Apply ``with_result_values`` and drop the lines whose test name is missing or too short."""
    parsed = prevent_filter_pushdown(with_result_values(results, rules), "test_name")
    return parsed.filter(F.length("test_name") >= MIN_TEST_NAME_LENGTH)


def extract_lab_records(
    pages: DataFrame, rules: ReportRules = DEFAULT_RULES
) -> DataFrame:
    """Return one record per test line, including duplicates, with its report's ``modified_at``.

    A result is abnormal when the laboratory flagged it; it is never compared with its range.
    """
    results = with_reference_ranges(
        parse_named_results(extract_result_lines_with_context(pages, rules), rules),
        rules,
    )
    flagged = results.withColumn("is_abnormal", F.col("result_flag").isNotNull())
    return flagged.select(*LINE_KEY, *RESULT_COLUMNS, "modified_at")


def extract_bare_results(pages: DataFrame) -> DataFrame:
    """Extract the value, flag and text from lines that have a result but no test name."""
    lines = prevent_filter_pushdown(explode_report_lines(pages), "line")
    result_text = F.substr("line", F.lit(len(BARE_RESULT_PREFIX) + 1))
    return (
        lines.filter(F.col("line").startswith(BARE_RESULT_PREFIX))
        .withColumns(parse_bare_result(result_text))
        .drop("line")
    )


def _compute_block_context(pages: DataFrame, rules: ReportRules) -> DataFrame:
    """Return the last header before each block and its report's latest modification time."""
    headers = classify_lines(explode_report_lines(pages, "block"), rules).withColumn(
        "header", _header_struct()
    )
    report_window = Window.partitionBy(*REPORT_KEY)
    preceding_blocks = report_window.orderBy("block").rowsBetween(
        Window.unboundedPreceding, -1
    )
    return (
        union_all([pages, headers])
        .groupBy(*_BLOCK_KEY)
        .agg(F.max("modified_at").alias("modified_at"), F.max("header").alias("header"))
        .select(
            *_BLOCK_KEY,
            F.max("header").over(preceding_blocks).alias("inherited_header"),
            F.max("modified_at").over(report_window).alias("report_modified_at"),
        )
    )


def _header_struct() -> Column:
    return F.when(F.col("kind") == "header", F.struct("page_no", "line_no", "line"))


def _resolve_test_date(modified_at: Column) -> Column:
    return F.coalesce(parse_file_name_date(F.col("path")), F.to_date(modified_at))


def _select_result_lines(classified: DataFrame, *extra_columns: Column) -> DataFrame:
    is_result = F.col("kind") == "result"
    return classified.filter(is_result).select(
        *LINE_KEY, "test_info", "ref_info", *extra_columns
    )
