"""Per-text word, symbol and repetition counts, vectorized over Arrow batches."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from healthspark.llm.batches import slice_by_bytes
from healthspark.llm.expressions import SYMBOLS, WORD_PATTERN
from healthspark.llm.radix import group_suffixes_by_prefix

TEXT_METRICS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
REPEAT_WINDOW_WORDS = 3

_SLICE_BYTES = 1 << 19


def compute_text_metrics(text: Column) -> Column:
    """Return a struct of ``TEXT_METRICS``, all 0 for null text. Words are split on ASCII whitespace.

    ``word_chars`` counts code points in words. ``n_dup_lines`` counts non-blank lines that duplicate
    an earlier line. ``n_repeat_words`` counts words covered by 3-grams that occur more than once.
    """

    @F.arrow_udf(f"struct<{', '.join(f'{name}: long' for name in TEXT_METRICS)}>")
    def text_metrics_udf(texts: pa.Array) -> pa.Array:
        counts = np.zeros((len(TEXT_METRICS), len(texts)), np.int64)
        for row_slice in slice_by_bytes(texts, _SLICE_BYTES):
            counts[:, row_slice] = _compute_batch_metrics(texts[row_slice])
        return pa.StructArray.from_arrays(list(counts), TEXT_METRICS)

    return text_metrics_udf(F.coalesce(text, F.lit("")))


def _compute_batch_metrics(texts: pa.Array) -> list[np.ndarray]:
    def count_per_text(
        text_idx: np.ndarray, weights: np.ndarray | None = None
    ) -> np.ndarray:
        return np.bincount(text_idx, weights, minlength=len(texts))

    split = pc.ascii_split_whitespace(texts)
    words, word_text_idx = _pieces(split, pc.not_equal(split.flatten(), ""))
    split = pc.split_pattern(texts, "\n")
    lines, line_text_idx = _pieces(
        split, pc.match_substring_regex(split.flatten(), WORD_PATTERN)
    )
    repeated_lines, is_first = _find_repeated_ngrams(lines, line_text_idx, 1)
    repeated_ngrams, _ = _find_repeated_ngrams(
        words, word_text_idx, REPEAT_WINDOW_WORDS
    )
    is_repeated = np.zeros(len(words), bool)
    is_repeated[repeated_ngrams[:, None] + np.arange(REPEAT_WINDOW_WORDS)] = True
    return [
        count_per_text(word_text_idx),
        count_per_text(word_text_idx, pc.utf8_length(words).to_numpy()),
        pc.count_substring_regex(texts, f"[{SYMBOLS}]").to_numpy(),
        count_per_text(line_text_idx[repeated_lines[~is_first]]),
        count_per_text(word_text_idx[is_repeated]),
    ]


def _pieces(token_lists: pa.ListArray, mask: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return the flattened tokens selected by ``mask`` and the index of each token's source text."""
    return (
        token_lists.flatten().filter(mask),
        pc.list_parent_indices(token_lists).filter(mask).to_numpy(),
    )


def _find_repeated_ngrams(
    tokens: pa.Array, text_idx: np.ndarray, ngram_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the starts of n-grams repeated within a text, grouped by n-gram, and a group-start mask."""
    token_ids = tokens.dictionary_encode().indices.to_numpy()
    end_text_idx = text_idx[ngram_size - 1 :]
    starts = np.flatnonzero(text_idx[: len(end_text_idx)] == end_text_idx)
    columns = [
        text_idx[starts].astype(np.int32),
        *(token_ids[starts + i] for i in range(ngram_size)),
    ]
    row_bytes = 4 * len(columns)
    ngram_idx, is_group_start = group_suffixes_by_prefix(
        np.column_stack(columns), np.arange(len(starts)) * row_bytes, row_bytes
    )
    return starts[ngram_idx], is_group_start
