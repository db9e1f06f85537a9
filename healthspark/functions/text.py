"""String helpers that handle all Unicode whitespace, not just the ASCII space."""

import operator
import re
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

# The characters with the Unicode White_Space property, and a regex that matches one of them.
WHITESPACE = (
    "\t\n\v\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007"
    "\u2008\u2009\u200a\u2028\u2029\u202f\u205f\u3000"
)
WHITESPACE_PATTERN = r"\p{IsWhite_Space}"


def strip(text: Column) -> Column:
    """Trim whitespace from both ends, including tabs, carriage returns and no-break spaces."""
    return F.btrim(text, F.lit(WHITESPACE))


def contains_any(text: Column, phrases: Iterable[str]) -> Column:
    """Return whether the text contains any of the phrases; false if ``phrases`` is empty."""
    return _any_of(F.contains(text, F.lit(phrase)) for phrase in phrases)


def starts_with_any(text: Column, prefixes: Iterable[str]) -> Column:
    """Return whether the text starts with any of the prefixes; false if ``prefixes`` is empty."""
    return _any_of(F.startswith(text, F.lit(prefix)) for prefix in prefixes)


def find_first_phrase(text: Column, phrases: Iterable[str]) -> Column:
    """Return the leftmost matching phrase, preferring the longest on ties, or null if none."""
    longest_first = sorted(phrases, key=len, reverse=True)
    return F.regexp_substr(text, F.lit("|".join(map(re.escape, longest_first))))


def null_to_empty(text: Column | str) -> Column:
    """Replace null with an empty string."""
    return F.coalesce(text, F.lit(""))


def _any_of(conditions: Iterable[Column]) -> Column:
    return reduce(operator.or_, conditions, F.lit(False))
