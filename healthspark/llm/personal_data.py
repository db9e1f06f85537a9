"""Finding and masking personal data, with column expressions alone and without a shuffle.

A pattern proposes spans, leftmost first and without overlaps within its kind. A validator such as
Luhn or mod-97 confirms a span or drops it, with no second try. Words near the span then raise or
lower its score. Offsets are code points from 0, and a span's end is exclusive.

The patterns are possessive and start only where a run of their characters starts, so very long
runs neither overflow the matcher's stack nor take quadratic time.
"""

import string
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from healthspark.llm.expressions import bind_once, exclusive_scan, text_or_empty

MIN_SCORE = 0.5
CONTEXT_BEFORE, CONTEXT_AFTER = 40, 20
SUPPORT, DOUBT = 0.35, 0.25
# Context words suggesting that a number is a non-personal identifier.
NEGATIVE_CONTEXT_WORDS = (
    "build",
    "invoice",
    "isbn",
    "order",
    "serial",
    "sku",
    "tracking",
    "version",
)

_SPANS_TYPE = "array<struct<start:int,rank:int,end:int,kind:string,score:double>>"


@dataclass(frozen=True)
class Recognizer:
    """One kind of personal data.

    ``clue`` is a cheap pattern that every text with a match has. ``context`` are the words that
    support a match. A ``certain`` kind is reported whatever its score.
    """

    kind: str
    pattern: str
    score: float
    context: tuple[str, ...]
    validator: Callable[[Column], Column] | None = None
    clue: str = "[0-9]"
    certain: bool = False


def passes_luhn(digits: Column) -> Column:
    """Check whether a digit string ends in a valid Luhn check digit."""

    def luhn_term(digit: Column, index: Column) -> Column:
        value = (F.ascii(digit) - ord("0")) * (1 + index % 2)
        return F.when(value > 9, value - 9).otherwise(value)

    terms = F.transform(F.split(F.reverse(digits), ""), luhn_term)
    return F.aggregate(terms, F.lit(0), lambda total, value: total + value) % 10 == 0


def passes_mod97(iban: Column) -> Column:
    """Check whether an IBAN without spaces passes the ISO 7064 mod-97 check (remainder 1)."""

    def update_remainder(remainder: Column, character: Column) -> Column:
        value = F.position(character, F.lit(string.digits + string.ascii_uppercase)) - 1
        return (remainder * F.when(value > 9, 100).otherwise(10) + value) % 97

    rotated = F.concat(F.substr(iban, F.lit(5)), F.left(iban, F.lit(4)))
    return F.aggregate(F.split(rotated, ""), F.lit(0), update_remainder) == 1


def _extract_digits(match: Column) -> Column:
    return F.regexp_replace(match, "[^0-9]", "")


def _is_ip(match: Column) -> Column:
    return F.forall(F.split(match, r"\."), lambda octet: octet.try_cast("int") <= 255)


def _is_card(match: Column) -> Column:
    return F.when(
        F.length(_extract_digits(match)).between(12, 19),
        passes_luhn(_extract_digits(match)),
    )


def _is_phone(match: Column) -> Column:
    return F.length(_extract_digits(match)).between(9, 15)


def _is_iban(match: Column) -> Column:
    iban = F.replace(match, F.lit(" "))
    return F.when(F.length(iban).between(15, 34), passes_mod97(iban))


def _is_social_security_number(match: Column) -> Column:
    return ~match.rlike("^(000|666|9)|-00-|0000$")


RECOGNIZERS = (
    Recognizer(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        score=0.9,
        context=("contact", "email", "mail", "write"),
        clue="@",
        certain=True,
    ),
    Recognizer(
        "ip",
        r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
        score=0.6,
        context=("address", "client", "host", "ip", "server"),
        validator=_is_ip,
        certain=True,
    ),
    Recognizer(
        "card",
        r"[0-9](?:[\x20-]?[0-9])++",
        score=0.7,
        context=("amex", "card", "credit", "debit", "mastercard", "visa"),
        validator=_is_card,
        certain=True,
    ),
    Recognizer(
        "phone",
        r"\+[0-9][\x20().0-9-]+[0-9]",
        score=0.7,
        context=("call", "fax", "mobile", "phone", "tel", "telephone"),
        validator=_is_phone,
        certain=True,
    ),
    Recognizer(
        "iban",
        r"\b[A-Z]{2}[0-9]{2}(?:[A-Z0-9]{11,30}|(?: [A-Z0-9]{4}){2,7}(?: [A-Z0-9]{1,3})?)\b",
        score=0.8,
        context=("account", "bank", "iban", "transfer"),
        validator=_is_iban,
    ),
    Recognizer(
        "ssn",
        r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?!-?[0-9])",
        score=0.4,
        context=("social security", "ssn", "taxpayer"),
        validator=_is_social_security_number,
    ),
    Recognizer(
        "localphone",
        r"(?<![0-9(+][ .-]?)(?:\([0-9]{3}\) ?|[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4}(?![ .-]?[0-9])",
        score=0.3,
        context=("call", "fax", "mobile", "phone", "tel", "telephone"),
    ),
    Recognizer(
        "birthdate",
        r"(?<![0-9])(?:[0-9]{4}-[01][0-9]-[0-3][0-9]|[0-3]?[0-9][./][0-3]?[0-9][./][0-9]{4})\b",
        score=0.2,
        context=("birth", "birthday", "born", "dob"),
    ),
)


def find_personal_data(
    docs: DataFrame,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
    min_score: float = MIN_SCORE,
) -> DataFrame:
    """Add ``spans``: the ``kind``, ``start``, ``end`` and ``score`` of each detection in ``text``.

    Spans are sorted by start offset, then by recognizer order; different kinds may overlap. Null
    text yields no spans. Rows are processed independently, and document IDs are not used.
    Text is never truncated, and empty input returns an empty DataFrame. Other columns are
    preserved unless overwritten by an output column of the same name.
    """
    text = text_or_empty()
    spans_by_prefilter: dict[str, list[Column]] = {}
    for rank, recognizer in enumerate(recognizers):
        spans_by_prefilter.setdefault(recognizer.clue, []).append(
            _spans(text, recognizer, rank, min_score)
        )
    span_arrays = (
        _spans_or_empty(text.rlike(prefilter), F.concat(*spans))
        for prefilter, spans in spans_by_prefilter.items()
    )

    def select_output_fields(span: Column) -> Column:
        return F.struct(
            *(span[name].alias(name) for name in ("kind", "start", "end", "score"))
        )

    return docs.withColumn(
        "spans", F.transform(F.sort_array(F.concat(*span_arrays)), select_output_fields)
    )


def mask_spans(docs: DataFrame) -> DataFrame:
    """Replace the ``spans`` in ``text`` with placeholders such as ``<EMAIL>``.

    Overlapping spans are merged into the first span's placeholder. Text without spans is unchanged.
    """
    spans = F.col("spans")

    def build_masked_text(inputs: Column) -> Column:
        characters = inputs["characters"]

        def slice_text(start: Column, end: Column) -> Column:
            return F.array_join(F.slice(characters, start + 1, end - start), "")

        def build_segment(span: Column, previous_end: Column) -> Column:
            placeholder = F.format_string("<%s>", F.upper(span["kind"]))
            return F.when(
                span["start"] >= previous_end,
                F.concat(slice_text(previous_end, span["start"]), placeholder),
            )

        masked_prefix = F.array_join(
            F.zip_with(spans, inputs["covered"], build_segment), ""
        )
        return F.concat(
            masked_prefix, slice_text(F.array_max(spans["end"]), F.size(characters))
        )

    mask_inputs = F.struct(
        F.regexp_extract_all("text", F.lit("(?s)."), 0).alias("characters"),
        exclusive_scan(spans["end"], lambda acc, x: F.greatest(acc, x)).alias(
            "covered"
        ),
    )
    text = F.when(
        F.size(spans) > 0, bind_once(mask_inputs, build_masked_text)
    ).otherwise(F.col("text"))
    return docs.withColumn("text", text)


def _spans(text: Column, recognizer: Recognizer, rank: int, min_score: float) -> Column:
    """Return one recognizer's spans. Offsets are prefix sums of the match and gap lengths."""

    def build_spans(matches: Column, gaps: Column) -> Column:
        def build_span(offset: Column, index: Column) -> Column:
            start = offset + F.length(gaps[index])
            score = _score_match(recognizer, gaps[index], gaps[index + 1])
            if recognizer.validator:
                score = F.when(recognizer.validator(matches[index]), score)
            end = start + F.length(matches[index])
            return F.struct(start, F.lit(rank), end, F.lit(recognizer.kind), score)

        segment_lengths = F.transform(
            matches, lambda match, index: F.length(gaps[index]) + F.length(match)
        )
        candidates = F.transform(
            exclusive_scan(segment_lengths, lambda acc, x: acc + x), build_span
        ).cast(_SPANS_TYPE)
        threshold = 0.0 if recognizer.certain else min_score
        return F.filter(candidates, lambda candidate: candidate["score"] >= threshold)

    def locate_matches(matches: Column) -> Column:
        spans = bind_once(
            F.split(text, recognizer.pattern), lambda gaps: build_spans(matches, gaps)
        )
        return _spans_or_empty(F.size(matches) > 0, spans)

    return bind_once(
        F.regexp_extract_all(text, F.lit(recognizer.pattern), 0), locate_matches
    )


def _score_match(
    recognizer: Recognizer, text_before: Column, text_after: Column
) -> Column:
    """Score a match from 0 to 1. The context window stops at other matches of the same pattern."""
    context = F.concat_ws(
        " ",
        F.right(text_before, F.lit(CONTEXT_BEFORE)),
        F.left(text_after, F.lit(CONTEXT_AFTER)),
    )

    def context_contains_any(words: Sequence[str]) -> Column:
        words_pattern = "|".join(rf"\Q{word}\E" for word in words)
        return (
            context.rlike(rf"(?i)\b(?:{words_pattern})\b").cast("int")
            if words
            else F.lit(0)
        )

    adjustment = SUPPORT * context_contains_any(
        recognizer.context
    ) - DOUBT * context_contains_any(NEGATIVE_CONTEXT_WORDS)
    return F.round(
        F.greatest(F.lit(0.0), F.least(F.lit(1.0), recognizer.score + adjustment)), 2
    )


def _spans_or_empty(condition: Column, spans: Column) -> Column:
    return F.when(condition, spans).otherwise(F.array().cast(_SPANS_TYPE))
