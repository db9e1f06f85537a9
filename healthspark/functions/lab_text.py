"""Parsers for a lab report's date and each result line's value, flag and reference range.

Functions that produce multiple columns return a dict that can be passed to ``withColumns``.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from healthspark.functions.text import WHITESPACE_PATTERN, strip

# Flags that mark a result as above (H) or below (L) its reference range.
ABNORMAL_FLAGS = ("H", "L")
MAX_WORD_RESULT_LENGTH = 19

# Report numbers have no sign, exponent or thousands separator. A match can only start at the
# first digit of a digit sequence, which keeps the search linear-time.
_NUMBER = r"(\d(?<!\d\d)\d*+(?:\.\d*+)?+)"
_OPTIONAL_SPACE = f"{WHITESPACE_PATTERN}*+"
_TRAILING_NUMBER_PATTERN = rf"{_NUMBER}{_OPTIONAL_SPACE}[HL]?\z"
_BETWEEN_PATTERN = f"{_NUMBER}{_OPTIONAL_SPACE}-{_OPTIONAL_SPACE}{_NUMBER}"
_LOWER_BOUND_PATTERN = (
    f">{_OPTIONAL_SPACE}(?:OR{_OPTIONAL_SPACE}={_OPTIONAL_SPACE})?{_NUMBER}"
)
_UPPER_BOUND_PATTERN = f"<{_OPTIONAL_SPACE}=?{_OPTIONAL_SPACE}{_NUMBER}"
_FILE_NAME_DATE_PATTERN = r"\A[^_]*+_0*(\d\d?)_0*(\d\d?)_0*(\d{1,4})(?:_|\z)"


def parse_file_name_date(path: Column) -> Column:
    """Parse the date from ``<prefix>_<month>_<day>_<year>[_...].<extension>``, or return null.

    Two-digit years map to 1950 through 2049.
    """
    stem = F.regexp_replace(F.substring_index(path, "/", -1), r"\.[^.]*+\z", "")
    month, day, year = (
        _extract_group(stem, _FILE_NAME_DATE_PATTERN, n).cast("int") for n in (1, 2, 3)
    )
    full_year = year + F.when(year < 50, 2000).when(year < 100, 1900).otherwise(0)
    zero = F.lit(0)
    return F.try_make_timestamp_ntz(full_year, month, day, zero, zero, zero).cast(
        "date"
    )


def parse_result(test_info: Column, strict: bool = False) -> dict[str, Column]:
    """Parse the trimmed left side of a result line into test name and result, based on its suffix.

    ``rule`` is the suffix type: a ``number`` with an optional flag, a bare ``flag``, an uppercase
    ``word`` such as NEGATIVE, or ``none``. By default any trailing H or L is a flag, even the L in
    NORMAL; with ``strict`` a bare flag must be preceded by whitespace.
    """
    digits = F.regexp_extract(test_info, _TRAILING_NUMBER_PATTERN, 1)
    flag = _extract_trailing_flag(test_info)
    normalized = F.regexp_replace(test_info, f"{WHITESPACE_PATTERN}+", " ")
    last_word = F.substring_index(normalized, " ", -1)

    ends_in_number = digits != ""
    ends_in_flag = (
        test_info.rlike(rf"{WHITESPACE_PATTERN}[HL]\z") if strict else flag.isNotNull()
    )
    ends_in_word = normalized.rlike(
        rf" (?=[^ ]*\p{{Lu}})[^ \p{{Ll}}]{{1,{MAX_WORD_RESULT_LENGTH}}}\z"
    )

    def choose_by_suffix(
        if_number: Column | str,
        if_flag: Column | str | None,
        if_word: Column | str | None,
    ):
        return (
            F.when(ends_in_number, if_number)
            .when(ends_in_flag, if_flag)
            .when(ends_in_word, if_word)
        )

    return {
        "rule": choose_by_suffix("number", "flag", "word").otherwise("none"),
        "test_name": choose_by_suffix(
            strip(F.regexp_replace(test_info, _TRAILING_NUMBER_PATTERN, "")),
            _strip_trailing_flag(test_info),
            F.regexp_replace(normalized, r" [^ ]++\z", ""),
        ),
        "result_value": F.when(ends_in_number, digits).cast("double"),
        "result_text": choose_by_suffix(
            F.concat_ws(" ", _normalize_decimal(digits), flag), None, last_word
        ),
        "result_flag": choose_by_suffix(flag, flag, None),
    }


def parse_range_bounds(range_text: Column) -> dict[str, Column]:
    """Parse reference range bounds, trying ``a-b``, then ``>a`` or ``> OR = a``, then ``<=b``."""
    low = _extract_number(range_text, _BETWEEN_PATTERN, 1)
    high = _extract_number(range_text, _BETWEEN_PATTERN, 2)
    lower_bound = _extract_number(range_text, _LOWER_BOUND_PATTERN, 1)
    upper_bound = _extract_number(range_text, _UPPER_BOUND_PATTERN, 1)
    return {
        "reference_range_low": F.coalesce(low, lower_bound),
        "reference_range_high": F.coalesce(
            high, F.when(lower_bound.isNull(), upper_bound)
        ),
    }


def parse_bare_result(text: Column) -> dict[str, Column]:
    """Parse a result that has no test name, such as ``142 H``."""
    text = strip(text)
    return {
        "result_value": _extract_number(
            _strip_trailing_flag(text), rf"\A{_NUMBER}\z", 1
        ),
        "result_flag": _extract_trailing_flag(text),
        "result_text": F.nullif(text, F.lit("")),
    }


def _extract_group(text: Column, pattern: str, group: int) -> Column:
    """Extract a group from the first match, or null if none (an empty string would fail casts)."""
    return F.get(F.regexp_extract_all(text, F.lit(pattern), group), 0)


def _extract_number(text: Column, pattern: str, group: int) -> Column:
    return _extract_group(text, pattern, group).cast("double")


def _extract_trailing_flag(text: Column) -> Column:
    last_char = F.substring(text, -1, 1)
    return F.when(last_char.isin(*ABNORMAL_FLAGS), last_char)


def _strip_trailing_flag(text: Column) -> Column:
    return strip(F.regexp_replace(text, r"[HL]\z", ""))


def _normalize_decimal(digits: Column) -> Column:
    # Use the source string, because Spark formats large and small doubles in scientific notation.
    decimal_text = F.when(digits.contains("."), digits).otherwise(
        F.concat(digits, F.lit("."))
    )
    return F.regexp_replace(
        F.btrim(decimal_text, F.lit("0")), r"\A(?=\.)|(?<=\.)\z", "0"
    )
