import os
import zlib
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import AnalysisException
from tokenizers import Tokenizer

from healthspark.llm import queries
from healthspark.llm.range_coder import MAX_TOKEN_ID, decode_block, encode_block
from healthspark.llm.token_output import read_tokens, write_tokens
from healthspark.llm.tokenizing import TextEncoder
from tests.llm.corpus import assert_rows_equal, documents, generate_text, read_texts

EDGE_CASE_FRAGMENTS = [
    *"aZΣİ's .,!1\t\n\x1c\x85\xa0\N{COMBINING CARON}",
    *[" J", " Word", "<|endoftext|>", "<|EndOfText|>"],
]


def get_tokenizer_path(filename=queries.TOKENIZER_FILE):
    return os.path.join(os.environ["TOKENIZER_DIR"], filename)


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(get_tokenizer_path())


@pytest.fixture(scope="module")
def word_encoder(tokenizer):
    return TextEncoder(tokenizer.to_str(), by_word=True)


def pack_token_ids(tokenizer, text, eos_token_id):
    ids = tokenizer.encode(text or "", add_special_tokens=False).ids
    return np.array([*ids, eos_token_id], "<u4").tobytes()


def assert_contiguous_offsets(rows):
    rows = sorted(rows, key=lambda row: row.start)
    sort_keys = [(row.doc_id is None, row.doc_id or 0) for row in rows]
    assert sort_keys == sorted(sort_keys)
    assert [row.start for row in rows] == [
        0,
        *accumulate(row.n_tokens for row in rows),
    ][:-1]


def test_query_matches_reference_tokenizer(spark, corpus_dir, tokenizer):
    rows = read_texts(corpus_dir)
    packed = [(doc_id, pack_token_ids(tokenizer, text, 1)) for doc_id, text in rows]
    index_df = queries.token_index(spark, corpus_dir)
    assert_rows_equal(
        index_df.drop("start"),
        [(n, len(ids) // 4, zlib.crc32(ids)) for n, ids in packed],
    )
    assert_contiguous_offsets(index_df.collect())


def test_byte_level_tokens_round_trip_across_multiple_blocks(spark, tmp_path):
    rows = [(n * 37 % 41, f"{generate_text(n, 3 * n)}\n  end") for n in range(40)]
    tokenizer_path = get_tokenizer_path("byte_bpe_50k.json")
    output_dir = str(tmp_path / "tokens")
    write_tokens(
        documents(spark, *rows),
        output_dir,
        tokenizer_path,
        50_256,
        text_bytes_per_block=1500,
    )
    tokens_df = read_tokens(spark, output_dir)
    byte_tokenizer = Tokenizer.from_file(tokenizer_path)
    expected = [
        (doc_id, pack_token_ids(byte_tokenizer, text, 50_256)) for doc_id, text in rows
    ]
    assert_rows_equal(tokens_df.select("doc_id", "ids"), expected)
    assert_contiguous_offsets(tokens_df.collect())
    assert spark.read.parquet(f"{output_dir}/blocks").count() > 10
    with pytest.raises(AnalysisException, match="already exists"):
        write_tokens(documents(spark, *rows), output_dir, tokenizer_path, 50_256)


@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.text() | st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS)).map("".join),
        min_size=1,
    )
)
def test_per_word_encoding_matches_full_text_encoding(tokenizer, word_encoder, texts):
    ids, end_offsets = word_encoder.encode(pa.array(texts))
    assert [token_ids.tolist() for token_ids in np.split(ids, end_offsets[:-1])] == [
        tokenizer.encode(text, add_special_tokens=False).ids for text in texts
    ]


def test_per_word_encoding_rejects_whitespace_preserving_tokenizer():
    with pytest.raises(ValueError, match="word by word"):
        TextEncoder(
            Tokenizer.from_file(get_tokenizer_path("byte_bpe_50k.json")).to_str(),
            by_word=True,
        )


@settings(deadline=None)
@given(st.lists(st.integers(0, 3) | st.integers(0, MAX_TOKEN_ID)), st.integers(1, 50))
def test_arbitrary_token_ids_round_trip(ids, repeats):
    assert (
        decode_block(encode_block(np.array(ids * repeats, np.int64))).tolist()
        == ids * repeats
    )


def test_full_token_id_range_round_trips():
    ids = np.random.default_rng(0).permutation(MAX_TOKEN_ID + 1)
    assert np.array_equal(decode_block(encode_block(ids)), ids)


def test_each_context_order_compresses_patterns_missed_by_lower_orders():
    def measure_bits_per_token(ids):
        block = encode_block(ids)
        assert np.array_equal(decode_block(block), ids)
        return 8 * len(block) / len(ids)

    rng = np.random.default_rng(0)
    second_order_ids = [1, 1]
    while len(second_order_ids) < 200_000:
        second_order_ids.append(
            (second_order_ids[-1] + 3 * second_order_ids[-2] + 1) % 61
        )
    assert 5.9 < measure_bits_per_token(rng.integers(0, 61, 200_000)) < 6.3
    assert measure_bits_per_token(rng.geometric(0.5, 200_000)) < 2.6
    assert measure_bits_per_token(np.arange(200_000) % 61) < 0.4
    assert measure_bits_per_token(np.array(second_order_ids)) < 0.8


def test_corrupted_blocks_fail_checksum():
    block = encode_block(np.arange(500) % 7)
    # Deliberately corrupt each copy of the block by flipping one bit.
    bit_flipped_blocks = [
        block[:i] + bytes([block[i] ^ 1]) + block[i + 1 :]
        for i in range(0, len(block), 9)
    ]
    for corrupted_block in [b"", block[:-1], *bit_flipped_blocks]:
        with pytest.raises(ValueError, match="checksum"):
            decode_block(corrupted_block)


@pytest.mark.parametrize("bad_id", [-1, MAX_TOKEN_ID + 1])
def test_rejects_out_of_range_token_ids(bad_id):
    with pytest.raises(ValueError, match="between"):
        encode_block(np.array([1, bad_id]))
