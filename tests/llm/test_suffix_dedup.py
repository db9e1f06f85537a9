import random
from collections import defaultdict
from hashlib import sha256
from itertools import compress, groupby

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from healthspark.errors import InvalidArgumentError
from healthspark.llm import queries, suffix_dedup
from healthspark.llm.radix import group_suffixes_by_prefix
from healthspark.llm.suffix_dedup import remove_repeated_passages
from tests.llm.corpus import assert_rows_equal, documents, generate_text, read_texts


def deduplicate_brute_force(rows, window):
    """Yield each row's document ID, UTF-8 bytes and per-byte keep mask."""
    texts = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    first_doc_by_window = {}
    for doc_id, text in sorted(row for row in texts if row[0] is not None):
        for offset in range(len(text) - window + 1):
            first_doc_by_window.setdefault(text[offset : offset + window], doc_id)
    for doc_id, text in texts:
        keep_mask = [True] * len(text)
        for offset in range(len(text) - window + 1):
            if (
                doc_id is not None
                and first_doc_by_window[text[offset : offset + window]] < doc_id
            ):
                keep_mask[offset : offset + window] = [False] * window
        yield doc_id, text, keep_mask


def test_query_matches_brute_force(spark, corpus_dir):
    rows = read_texts(corpus_dir)
    expected = [
        (
            doc_id,
            len(text),
            keep_mask.count(False),
            sum(not is_kept for is_kept, _ in groupby(keep_mask)),
            sha256(bytes(compress(text, keep_mask))).hexdigest(),
        )
        for doc_id, text, keep_mask in deduplicate_brute_force(rows, 50)
    ]
    assert_rows_equal(queries.repeated_passages(spark, corpus_dir), expected)


@pytest.mark.parametrize(
    ("window", "runs_per_bucket"), [(8, 1000), (21, 600), (50, 200)]
)
def test_matches_brute_force_with_oversized_buckets(spark, window, runs_per_bucket):
    rng = random.Random(window)
    phrases = [generate_text(n, 3) for n in range(4)] + ["\x00" * 9, "ab" * 20]
    rows = [
        (n // 2, "".join(rng.choices(phrases, k=rng.randint(0, 12))))
        for n in range(120)
    ]
    deduped_df = remove_repeated_passages(
        documents(spark, *rows), window, runs_per_bucket
    )
    expected = [
        (n, bytes(compress(text, keep_mask)))
        for n, text, keep_mask in deduplicate_brute_force(rows, window)
    ]
    assert_rows_equal(deduped_df.select("doc_id", "kept"), expected)


def test_two_pass_shuffle_with_capped_tasks_matches_brute_force(
    spark, odd_corpus, monkeypatch
):
    monkeypatch.setattr(suffix_dedup, "MAX_FAN_OUT", 4)
    monkeypatch.setattr(suffix_dedup, "MAX_TASKS", 5)
    docs_df = queries.read_corpus_table(spark, odd_corpus, "documents")
    reference_rows = deduplicate_brute_force(read_texts(odd_corpus), 50)
    expected = [
        (n, bytes(compress(text, keep_mask))) for n, text, keep_mask in reference_rows
    ]
    assert_rows_equal(
        remove_repeated_passages(docs_df, 50, 1000).select("doc_id", "kept"), expected
    )


def test_duplicate_requires_full_window_match_in_single_document(spark):
    rows = enumerate(
        ["0123456789", "abcde", "fghij", "<012345678> abcdefghij [0123456789]"], 1
    )
    last_doc = (
        remove_repeated_passages(documents(spark, *rows), window=10)
        .filter("doc_id = 4")
        .first()
    )
    assert last_doc.text == "<012345678> abcdefghij []"
    assert [tuple(span) for span in last_doc.removed] == [(24, 34)]


def test_splitting_multibyte_character_yields_valid_utf8(spark):
    deduped_df = remove_repeated_passages(
        documents(spark, (1, "1234567é"), (2, "1234567è")), window=8
    )
    assert_rows_equal(
        deduped_df.filter("doc_id = 2").select("kept", "text"), [(b"\xa8", "�")]
    )


def test_rejects_window_below_minimum(spark):
    with pytest.raises(InvalidArgumentError):
        remove_repeated_passages(documents(spark), window=7)


@settings(deadline=None)
@given(
    st.lists(st.sampled_from([b"\x00", b"\xff", b"abababab"]), min_size=40),
    st.integers(8, 40),
)
def test_radix_grouping_returns_repeated_windows_in_sorted_order(fragments, depth):
    data = b"".join(fragments)
    starts = np.arange(len(data) - depth + 1)
    offsets_by_prefix = defaultdict(set)
    for start in starts:
        offsets_by_prefix[data[start : start + depth]].add(start)
    grouped_offsets, is_group_start = group_suffixes_by_prefix(
        np.frombuffer(data, np.uint8), starts, depth
    )
    groups = [
        set(group)
        for group in np.split(grouped_offsets, np.flatnonzero(is_group_start))[1:]
    ]
    assert groups == [
        group for _, group in sorted(offsets_by_prefix.items()) if len(group) > 1
    ]
