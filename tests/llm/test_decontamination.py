import re
from collections import defaultdict
from hashlib import sha256

from healthspark.llm import decontamination, queries
from tests.llm.corpus import (
    assert_rows_equal,
    documents,
    generate_text,
    read_rows,
    read_texts,
)
from tests.support import get_physical_plan

ITEMS_SCHEMA = "item_id long, text string"


def split_words(text):
    lowered = (text or "").encode().lower().decode()
    return tuple(re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered))


def test_query_matches_brute_force(spark, corpus_dir):
    item_ids_by_ngram = defaultdict(set)
    for item_id, text in read_rows(corpus_dir, "benchmark", "item_id", "text"):
        if words := split_words(text):
            for start in range(max(1, len(words) - 9)):
                item_ids_by_ngram[words[start : start + 10]].add(item_id)
    ngram_lengths = {len(ngram) for ngram in item_ids_by_ngram}
    expected = []
    for doc_id, text in read_texts(corpus_dir):
        words = split_words(text)
        hit_positions = set()
        matched_ids = set()
        for length in ngram_lengths:
            for start in range(len(words) - length + 1):
                if item_ids := item_ids_by_ngram.get(words[start : start + length]):
                    hit_positions.update(range(start, start + length))
                    matched_ids.update(map(str, item_ids - {None}))
        digest = sha256(",".join(sorted(matched_ids)).encode()).hexdigest()
        expected.append(
            (
                doc_id,
                len(words),
                len(hit_positions),
                len(matched_ids),
                digest,
                bool(hit_positions),
            )
        )
    assert_rows_equal(queries.benchmark_contamination(spark, corpus_dir), expected)


def test_removes_contaminated_spans_or_documents(spark):
    texts = [
        "-- Intro: RED, green;\nblue sky. End",
        "red green",
        None,
        "red green blue",
    ]
    rows = list(enumerate(texts, start=1))
    docs = documents(spark, *rows)
    benchmark = spark.createDataFrame([(1, "Red green blue sky")], ITEMS_SCHEMA)
    hits = decontamination.find_benchmark_hits(docs, benchmark, window_words=3)
    assert_rows_equal(
        decontamination.remove_contaminated_documents(docs, hits).select(
            "doc_id", "text"
        ),
        rows[1:3],
    )
    assert_rows_equal(
        decontamination.remove_contaminated_spans(docs, hits).select("doc_id", "text"),
        [(1, "-- Intro: End"), *rows[1:3], (4, "")],
    )


def test_short_item_at_end_of_text_marks_only_matched_words(spark):
    benchmark = spark.createDataFrame(
        [(1, "red green"), (2, "red sky at night")], ITEMS_SCHEMA
    )
    hits = decontamination.find_benchmark_hits(
        documents(spark, (1, "so red, green")), benchmark
    )
    assert [(row.hit_words, row.item_ids) for row in hits.collect()] == [
        ([1, 2], ["1"])
    ]


def test_benchmark_over_broadcast_limit_is_processed_in_chunks(spark):
    docs = documents(
        spark,
        (1, f"{generate_text(1, 15)} {generate_text(9, 5)} {generate_text(2, 15)}"),
        (2, generate_text(3, 40)),
    )
    benchmark = spark.createDataFrame(
        [(10, generate_text(1, 15)), (9, generate_text(2, 15))], ITEMS_SCHEMA
    )
    hits = decontamination.find_benchmark_hits(
        docs, benchmark, max_broadcast_bytes=1000
    )
    assert [
        (row.key.doc_id, row.hit_words, row.item_ids) for row in hits.collect()
    ] == [(1, [*range(15), *range(20, 35)], ["10", "9"])]


def test_word_regex_character_classes_have_no_ranges(spark, corpus_dir):
    plan = get_physical_plan(queries.benchmark_contamination(spark, corpus_dir))
    char_classes = re.findall(r"\[\^(\\x[^\]]+)\]", plan)
    assert char_classes and not any("-" in char_class for char_class in char_classes)


def test_splits_only_on_ascii_separators_and_handles_edge_case_rows(spark):
    # Synthetic input: every Latin-1 character and a few higher code points between two words.
    chars = [
        *map(chr, range(256)),
        "\u0130",
        "\u2028",
        "\u212a",
        "\u4e2d",
        "\U0001f600",
    ]
    rows = [(doc_id, f"Red{char}green") for doc_id, char in enumerate(chars)]
    rows += [
        (None, "red green"),
        (-1, None),
        (-2, ""),
        (-3, " -_ "),
        *[(-4, "red, green")] * 2,
    ]
    docs = documents(spark, *rows)
    hits = decontamination.find_benchmark_hits(
        docs, spark.createDataFrame([(1, "red green")], ITEMS_SCHEMA)
    )
    assert_rows_equal(
        decontamination.mark_contamination(docs, hits).select(
            "doc_id", "n_words", "contaminated"
        ),
        [
            (doc_id, len(split_words(text)), split_words(text) == ("red", "green"))
            for doc_id, text in rows
        ],
    )
