import random
import re
from hashlib import sha256

import pyarrow as pa

from healthspark.llm import queries
from healthspark.llm.personal_data import find_personal_data, mask_spans
from tests.llm.corpus import assert_rows_equal, documents, read_texts, write_tables

# Every address and number in this file is synthetic or a published example.


def extract_digits(match):
    return [int(digit) for digit in re.findall("[0-9]", match)]


def is_card(match):
    luhn_terms = (
        sum(divmod(d * (1 + i % 2), 10))
        for i, d in enumerate(reversed(extract_digits(match)))
    )
    return 12 <= len(extract_digits(match)) <= 19 and sum(luhn_terms) % 10 == 0


PII_DETECTORS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda match: all(float(octet) <= 255 for octet in match.split(".")),
    ),
    "card": (r"[0-9]([\x20-]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda match: 9 <= len(extract_digits(match)) <= 15,
    ),
}
# Skip whole character runs that cannot start a match. This only speeds up the regex scan.
SKIP_PATTERNS = {"email": "|(?P<skip>[A-Za-z0-9._%+-]+)", "ip": "|(?P<skip>[0-9]+)"}


def find_spans_brute_force(doc_id, text):
    spans = sorted(
        (match.start(), priority, pii_type, match.end())
        for priority, (pii_type, (pattern, is_valid)) in enumerate(
            PII_DETECTORS.items()
        )
        for match in re.finditer(pattern + SKIP_PATTERNS.get(pii_type, ""), text or "")
        if match.lastgroup != "skip" and is_valid(match[0])
    )
    serialized_spans = ",".join(
        f"{pii_type}:{start}:{end}" for start, _, pii_type, end in spans
    )
    counts = [sum(span[2] == pii_type for span in spans) for pii_type in PII_DETECTORS]
    return doc_id, *counts, sha256(serialized_spans.encode()).hexdigest()


def assert_equals_brute_force(spark, data_dir):
    expected = [find_spans_brute_force(*row) for row in read_texts(data_dir)]
    assert_rows_equal(
        queries.personal_data_spans(spark, data_dir).drop("spans"), expected
    )


def test_query_matches_brute_force(spark, corpus_dir):
    assert_equals_brute_force(spark, corpus_dir)


def test_query_matches_brute_force_on_near_misses(spark, tmp_path):
    rng = random.Random(0)
    fragments = ["18", "255", "256", "4242", "1.2.", "+1", "a.b", *"0. -(@_😀"]
    texts = ["".join(rng.choices(fragments, k=150)) for _ in range(400)]
    table = pa.table({"doc_id": range(len(texts)), "text": texts})
    assert_equals_brute_force(spark, write_tables(tmp_path, {"documents": table}))


def test_detection_validates_checksums_and_adjusts_scores_by_context(spark):
    expected = {
        "Pay GB82 WEST 1234 5698 7654 32 now": [("iban", 4, 31, 0.8)],
        "IBAN DE89370400440532013000": [("iban", 5, 27, 1.0)],
        "IBAN DE89370400440532013001": [],
        "SSN: 078-05-1120": [("ssn", 5, 16, 0.75)],
        "SSN: 000-05-1120": [],
        "part 078-05-1120": [],
        "Call (555) 010-0199.": [("localphone", 5, 19, 0.65)],
        "Call about order 555-010-0199.": [],
        "Call +1 (555) 010-0199.": [("phone", 5, 22, 1.0)],
        "born 1.2.1990": [("birthdate", 5, 13, 0.55)],
        "due 1.2.1990": [],
        "version 1.2.3.4": [("ip", 8, 15, 0.35)],
        "4111111111111111 (Visa)": [("card", 0, 16, 1.0)],
        "4111111111111112 (Visa)": [],
    }
    actual_rows = find_personal_data(documents(spark, *enumerate(expected))).collect()
    assert {
        row.text: [tuple(span) for span in row.spans] for row in actual_rows
    } == expected


def test_masking_merges_overlapping_spans_and_preserves_other_text(spark):
    expected = {
        "😀 jo@example.org,\n10.0.0.1!": "😀 <EMAIL>,\n<IP>!",
        "jo@10.0.0.1.example end": "<EMAIL> end",
        "1.1.1.1; " * 200: "<IP>; " * 200,
        "nothing": "nothing",
        "": "",
        None: None,
    }
    masked_df = mask_spans(find_personal_data(documents(spark, *enumerate(expected))))
    assert_rows_equal(
        masked_df.select("doc_id", "text"), list(enumerate(expected.values()))
    )
