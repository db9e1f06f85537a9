from collections import defaultdict
from hashlib import sha256

from healthspark.llm import queries
from healthspark.llm.line_dedup import drop_repeated_lines, build_keep_bitmaps
from tests.llm.corpus import assert_rows_equal, documents, read_texts


def normalize_line(line):
    return line.encode().strip().lower().decode()


def test_query_matches_brute_force(spark, corpus_dir):
    rows = [
        (doc_id, (text or "").split("\n")) for doc_id, text in read_texts(corpus_dir)
    ]
    doc_ids_by_line = defaultdict(set)
    for doc_id, lines in rows:
        for line in lines if doc_id is not None else ():
            doc_ids_by_line[normalize_line(line)].add(doc_id)
    canonical_doc_ids = {
        key: max(ids)
        for key, ids in doc_ids_by_line.items()
        if len(key) >= 40 and len(ids) >= 5
    }
    expected = []
    for doc_id, lines in rows:
        retained_lines = [
            line
            for line in lines
            if doc_id in (None, canonical_doc_ids.get(normalize_line(line), doc_id))
        ]
        digest = sha256("\n".join(retained_lines).encode()).hexdigest()
        expected.append((doc_id, len(lines), len(lines) - len(retained_lines), digest))
    assert_rows_equal(queries.repeated_lines(spark, corpus_dir), expected)


def test_thresholds_count_code_points_and_distinct_documents(spark):
    texts = [
        "ABC\nabc\néé\nÉÉÉ\nxyz\nxyz\nxyz",
        " abc\r\néé\nééé",
        "abc\nabc\néé\nééé\nxyz",
    ]
    rows = list(enumerate(texts, start=1))
    deduplicated_df = drop_repeated_lines(
        documents(spark, *rows), min_chars=3, min_documents=3
    )
    expected = [(1, "éé\nÉÉÉ\nxyz\nxyz\nxyz"), (2, "éé\nééé"), rows[2]]
    assert_rows_equal(deduplicated_df.select("doc_id", "text"), expected)


def test_hot_key_line_is_retained_in_one_document(spark):
    rows = [(n, f"everywhere\nown {n}") for n in range(1500)]
    repetitive_doc = (-1, "\n".join(["only here"] * 900))
    deduplicated_df = drop_repeated_lines(
        documents(spark, *rows, repetitive_doc), min_chars=5, min_documents=1500
    )
    expected = [(n, f"own {n}") for n in range(1499)] + [rows[-1], repetitive_doc]
    assert_rows_equal(deduplicated_df.select("doc_id", "text"), expected)


def test_sparse_bitmaps_store_only_words_with_dropped_lines(spark):
    lines = ["shared" if n in (0, 63, 200) else "" for n in range(300)]
    bitmaps = build_keep_bitmaps(
        documents(spark, (1, "\n".join(lines)), (2, "shared")), 3, 2
    ).collect()
    assert [[tuple(word) for word in row.keep_bitmap] for row in bitmaps] == [
        [(0, 2**63 - 2), (3, ~(1 << 8))]
    ]
