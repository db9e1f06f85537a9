"""Encode a task's texts as token ids with the ``tokenizers`` library."""

from itertools import compress

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

# About 110 MB per Python worker.
MAX_CACHED_WORDS = 690_000

_WORDS_PER_CALL = 1000
_MAX_CACHED_WORD_LENGTH = 40
_PROBE_TEXT = "It's 42,\tAnd so on... (Ünï-code), e.g. x.5\n\n  end."


class TextEncoder:
    """Encodes texts without adding special tokens. ``tokenizer_json`` is a serialized tokenizer.

    Set ``by_word`` for a tokenizer that lowercases, drops whitespace and never merges letters with
    a following comma or period. Each distinct word is then encoded once and cached, which gives the
    same ids many times faster. Incompatible tokenizers raise ``ValueError``.
    """

    def __init__(self, tokenizer_json: str, by_word: bool):
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        # Normalization and pre-tokenization are no-ops for words of only a-z, so those skip both.
        self._bare_model = Tokenizer(self._tokenizer.model)
        self._by_word = by_word
        self._cache: dict[str, bytes] = {}
        if not np.array_equal(
            self.encode(pa.array([_PROBE_TEXT]))[0], self._encode_text(_PROBE_TEXT)
        ):
            raise ValueError(
                "this tokenizer gives other ids when it encodes word by word"
            )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of one or more non-null texts, and their end offsets."""
        if not self._by_word:
            ids_per_text = [self._encode_text(text.as_py()) for text in texts]
            return np.concatenate(ids_per_text), np.cumsum(
                [len(ids) for ids in ids_per_text]
            )
        word_lists = pc.ascii_split_whitespace(_normalize_case_and_punctuation(texts))
        words = word_lists.flatten().dictionary_encode()
        offsets, data = _offsets_and_bytes(
            self._look_up(words.dictionary).take(words.indices)
        )
        return data.view(np.uint32), offsets[word_lists.offsets.to_numpy()[1:]] // 4

    def _encode_text(self, text: str) -> np.ndarray:
        return np.array(
            self._tokenizer.encode(text, add_special_tokens=False).ids, np.uint32
        )

    def _look_up(self, distinct_words: pa.Array) -> pa.Array:
        """Return each word's token ids as bytes. The cache never evicts, as common words appear early."""
        words = distinct_words.to_numpy(zero_copy_only=False)
        packed_ids = np.fromiter(map(self._cache.get, words), object, len(words))
        is_cache_miss = np.equal(packed_ids, None)
        is_lower_alpha = np.asarray(
            pc.and_(
                pc.ascii_is_alpha(distinct_words), pc.ascii_is_lower(distinct_words)
            )
        )
        for tokenizer, mask in (
            (self._bare_model, is_lower_alpha),
            (self._tokenizer, ~is_lower_alpha),
        ):
            miss_idx = np.flatnonzero(is_cache_miss & mask)
            for start in range(0, len(miss_idx), _WORDS_PER_CALL):
                batch_idx = miss_idx[start : start + _WORDS_PER_CALL]
                packed_ids[batch_idx] = self._learn(
                    words[batch_idx].tolist(), tokenizer
                )
        return pa.array(packed_ids, pa.large_binary())

    def _learn(self, words: list[str], tokenizer: Tokenizer) -> np.ndarray:
        encoding = tokenizer.encode(
            words, is_pretokenized=True, add_special_tokens=False
        )
        id_bytes = np.array(encoding.ids, np.uint32).tobytes()
        offsets = (
            4 * np.searchsorted(encoding.word_ids, np.arange(len(words) + 1))
        ).tolist()
        packed_ids = [id_bytes[start:stop] for start, stop in zip(offsets, offsets[1:])]
        if len(self._cache) < MAX_CACHED_WORDS:
            is_cacheable = (len(word) <= _MAX_CACHED_WORD_LENGTH for word in words)
            self._cache.update(compress(zip(words, packed_ids), is_cacheable))
        return np.array(packed_ids, object)


def _normalize_case_and_punctuation(texts: pa.Array) -> pa.Array:
    """Rewrite `` Word,`` as `` word ,``. Only ASCII letters change, never a special token."""
    offsets, data = _offsets_and_bytes(texts.cast(pa.large_string()))
    is_lower, is_upper = (
        data - np.uint8(ord(first_letter)) < 26 for first_letter in "aA"
    )
    lowercased = data.copy()
    lowercased[1:-1][(data[:-2] == ord(" ")) & is_upper[1:-1] & is_lower[2:]] += ord(
        "a"
    ) - ord("A")
    punctuation_idx = 1 + np.flatnonzero(
        is_lower[:-1] & ((data[1:] == ord(",")) | (data[1:] == ord(".")))
    )
    buffers = offsets + np.searchsorted(punctuation_idx, offsets), np.insert(
        lowercased, punctuation_idx, ord(" ")
    )
    return pa.LargeStringArray.from_buffers(len(texts), *map(pa.py_buffer, buffers))


def _offsets_and_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the zero-based offsets and the data buffer of a large string or binary array."""
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(values) + 1, 8 * values.offset)
    return offsets - offsets[0], np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]]
