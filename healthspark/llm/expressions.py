"""Column expressions for text and arrays. All run in roughly linear time in the text length."""

import string
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

ASCII_WHITESPACE = " \t\n\x0b\x0c\r"
WORD_PATTERN = r"[^\x20\x09-\x0D]+"
SYMBOLS = "#*$%&|<>"

_SCAN_CHUNK_SIZE = 128


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by an empty string."""
    return F.coalesce(F.col("text"), F.lit(""))


def split_text_lines() -> Column:
    """Split the ``text`` column on line feeds. Null or empty text yields one empty line."""
    return F.split(text_or_empty(), "\n")


def count_matches(text: Column, pattern: str) -> Column:
    """Return the number of regex matches as a long, or 0 for null text."""
    return F.regexp_count(F.coalesce(text, F.lit("")), F.lit(pattern)).cast("long")


def ascii_lower(text: Column) -> Column:
    """Lowercase only A to Z, using ``lower`` as a fast path for ASCII-only text."""
    translated = F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return F.when(F.octet_length(text) == F.length(text), F.lower(text)).otherwise(
        translated
    )


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once even if ``func`` uses it per element."""
    return F.transform(F.array(value), lambda x: func(x))[0]


def drop_positions(items: Column, positions: Column) -> Column:
    """Remove the elements at the given 0-based positions from a non-empty array."""
    return bind_once(
        items,
        lambda array: F.transform(
            F.array_except(F.sequence(F.lit(0), F.size(array) - 1), positions),
            lambda position: array[position],
        ),
    )


def exclusive_scan(
    values: Column, combine: Callable[[Column, Column], Column]
) -> Column:
    """Compute the exclusive prefix scan of a non-empty int array with ``combine``, starting at 0.

    Appending to an array copies it, so the scan runs over chunk totals and then within each chunk.
    """

    def scan(items: Column, initial: Column) -> Column:
        return F.aggregate(
            F.slice(items, 1, F.size(items) - 1),
            F.array(initial),
            lambda acc, x: F.array_append(acc, combine(F.element_at(acc, -1), x)),
        )

    def split_into_chunks(items: Column) -> Column:
        chunk_starts = F.sequence(F.lit(1), F.size(items), F.lit(_SCAN_CHUNK_SIZE))
        return F.transform(
            chunk_starts, lambda start: F.slice(items, start, _SCAN_CHUNK_SIZE)
        )

    def scan_chunks(chunks: Column) -> Column:
        totals = F.transform(
            chunks, lambda chunk: F.aggregate(chunk, F.lit(0), combine)
        )
        return F.flatten(F.zip_with(chunks, scan(totals, F.lit(0)), scan))

    return bind_once(bind_once(values, split_into_chunks), scan_chunks)
