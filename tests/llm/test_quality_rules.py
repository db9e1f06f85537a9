import re
from collections import Counter, defaultdict

from pyspark.sql import functions as F

from healthspark.llm import queries
from healthspark.llm.quality_rules import QualityThresholds, apply_quality_rules
from healthspark.session import settings
from tests.llm.corpus import assert_rows_equal, documents, generate_text, read_rows

WORD_PATTERN = re.compile(r"[^\x20\x09-\x0D]+")


def compute_quality_metrics(text):
    words = WORD_PATTERN.findall(text)
    lines = [line for line in text.split("\n") if WORD_PATTERN.search(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated_positions = {
        i + j
        for i, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for j in range(3)
    }
    n_symbols = len(re.findall(r"[#*$%&|<>]", text))
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def normalize_lines(text):
    for line in text.split("\n"):
        if compact_line := "".join(WORD_PATTERN.findall(line)):
            yield re.sub("[0-9]+", "0", compact_line.lower()), len(compact_line)


def test_query_matches_brute_force(spark, corpus_dir):
    rows = read_rows(corpus_dir, "documents", "doc_id", "text", "source")
    texts_by_line = defaultdict(set)
    texts_by_host = defaultdict(set)
    for _, text, host in rows:
        for line, _ in normalize_lines(text or ""):
            texts_by_line[host, line].add(text)
            texts_by_host[host].add(text)
    expected = []
    for doc_id, text, host in rows:
        n_words, word_chars, *_, n_repeated = metrics = compute_quality_metrics(
            text or ""
        )
        threshold = max(5, 0.01 * len(texts_by_host[host]))
        removed_lengths = [
            n
            for line, n in normalize_lines(text or "")
            if len(texts_by_line[host, line]) > threshold
        ]
        failed = n_words < 50 or 100 * n_repeated > 50 * n_words
        is_kept = (
            not failed and 100 * (word_chars - sum(removed_lengths)) >= 30 * word_chars
        )
        expected.append(
            (
                doc_id,
                *metrics,
                failed,
                is_kept,
                len(removed_lengths),
                sum(removed_lengths),
            )
        )
    assert_rows_equal(queries.quality_verdicts(spark, corpus_dir), expected)


def test_line_frequency_counts_distinct_texts_per_host(spark):
    boilerplate = generate_text(1, 60)
    duplicate_text = generate_text(2, 60)
    rows = [
        *(
            (
                n,
                f"{generate_text(10 + n, 50)}\nPage {n} of  THE site\n{boilerplate}",
                "shop",
            )
            for n in range(3)
        ),
        (3, f"Sold out\npage 1 of the site\n{boilerplate}", "shop"),
        (4, f"Sold out\npage 1 of the site\n{boilerplate}", "blog"),
        *((n, duplicate_text, "blog") for n in range(5, 12)),
    ]
    result_df = apply_quality_rules(
        documents(spark, *rows), limits=QualityThresholds(line_documents=3)
    )
    assert_rows_equal(
        result_df.select("doc_id", "text", "depleted", "kept"),
        [
            *((n, generate_text(10 + n, 50), False, True) for n in range(3)),
            (3, "Sold out", True, False),
            *((n, text, False, True) for n, text, _ in rows[4:]),
        ],
    )


def test_large_duplicate_group_does_not_skew_partitions(spark):
    body = generate_text(1, 60)
    footer = generate_text(2, 8)
    texts = [*(generate_text(10 + n, 60) for n in range(10)), *[body] * 400]
    docs_df = documents(
        spark, *((n, f"{text}\n{footer}", "shop") for n, text in enumerate(texts))
    )
    with settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        actual_rows = (
            apply_quality_rules(docs_df)
            .select("text", F.spark_partition_id())
            .collect()
        )
    assert Counter(text for text, _ in actual_rows) == Counter(texts)
    assert (
        max(Counter(partition_id for _, partition_id in actual_rows).values())
        < len(texts) / 2
    )
