"""An adaptive context-mixing range coder for blocks of token ids.

Three predictions are mixed linearly. Order 0 is the frequency of every id seen so far. Orders 1 and
2 each predict the id that usually followed the last one or two ids, with a confidence counter that
rises on hits and falls on misses. The mixing weights are learned separately for each combination of
confidence levels.

A block is split into lanes, each with its own coder. The lanes share the model and advance in
lockstep, so every operation is one vectorized numpy call. All arithmetic is integer, and every
block starts with a fresh model, so any block can be decoded independently on any machine.

Block layout, little-endian: ``TKC1``; the id count, lane count, alphabet size in bytes and CRC-32
of the ids (uint32 each); a zlib-compressed bitmap of the ids present; each lane's code word count
(uint16); the code words, lane by lane (uint32); and the CRC-32 of all preceding bytes.
"""

import math
import struct
import zlib

import numpy as np

MAX_TOKEN_ID = (1 << 19) - 1

_MAGIC = b"TKC1"
_HEADER_FORMAT = "<4sIIII"
_HEADER_BYTES = struct.calcsize(_HEADER_FORMAT)
_MAX_STEPS = 1024
# A range has 62 bits. It is renormalized by shifting out a word when it drops below 30 bits, the
# minimum needed for a weight times a frequency.
_WORD_BITS = 32
_SPARE_BITS = 30
_WEIGHT_BITS = 10
_MAX_FREQUENCY_BITS = 20
_FULL_RANGE = 1 << (_WORD_BITS + _SPARE_BITS)
_PAIR_SLOTS = 1 << 18
_CONFIDENCE_LEVELS = 8
_STEPS_PER_REFRESH = 32


def encode_block(ids: np.ndarray) -> bytes:
    """Encode any number of token ids, each from 0 to ``MAX_TOKEN_ID``, as one block."""
    if len(ids) and not 0 <= ids.min() <= ids.max() <= MAX_TOKEN_ID:
        raise ValueError(f"token ids must lie between 0 and {MAX_TOKEN_ID}")
    ids = np.ascontiguousarray(ids, "<u4")
    is_present = np.zeros(ids.max(initial=0) + 1, bool)
    is_present[0] = is_present[ids] = True
    n_lanes = max(1, math.isqrt(len(ids)), math.ceil(len(ids) / _MAX_STEPS))
    symbols = np.zeros(n_lanes * math.ceil(len(ids) / n_lanes), np.int32)
    symbols[: len(ids)] = (np.cumsum(is_present, dtype=np.int32) - 1)[ids]
    word_counts, words = _encode_lanes(
        symbols.reshape(n_lanes, -1).T.copy(), int(is_present.sum())
    )
    alphabet = zlib.compress(np.packbits(is_present))
    header = struct.pack(
        _HEADER_FORMAT, _MAGIC, len(ids), n_lanes, len(alphabet), zlib.crc32(ids)
    )
    body = b"".join([header, alphabet, word_counts.astype("<u2"), words.astype("<u4")])
    return body + zlib.crc32(body).to_bytes(4, "little")


def decode_block(block: bytes) -> np.ndarray:
    """Decode a block into little-endian uint32 ids. Raises ``ValueError`` if it is corrupt."""
    body = block[:-4]
    if (
        not body.startswith(_MAGIC)
        or zlib.crc32(body).to_bytes(4, "little") != block[-4:]
    ):
        raise ValueError("a token block does not match its checksum")
    _, n_ids, n_lanes, alphabet_bytes, checksum = struct.unpack_from(
        _HEADER_FORMAT, body
    )
    counts_offset = _HEADER_BYTES + alphabet_bytes
    bitmap = np.frombuffer(zlib.decompress(body[_HEADER_BYTES:counts_offset]), np.uint8)
    alphabet = np.flatnonzero(np.unpackbits(bitmap)).astype("<u4")
    word_counts = np.frombuffer(body, "<u2", n_lanes, counts_offset).astype(np.int64)
    words = np.frombuffer(body, "<u4", offset=counts_offset + 2 * n_lanes).astype(
        np.int64
    )
    symbols = _decode_lanes(
        word_counts, words, math.ceil(n_ids / n_lanes), len(alphabet)
    )
    ids = alphabet[symbols.T.ravel()[:n_ids]]
    if zlib.crc32(ids) != checksum:
        raise ValueError(
            "the ids decoded from a token block do not match their checksum"
        )
    return ids


class _MixtureModel:
    """Adaptive probability model shared by all lanes.

    For each step, call ``divide``, then ``find`` if decoding, then ``narrow``.

    A lane's range is split among all symbols by their order-0 frequencies, except for two extra
    probability masses placed at the start of the intervals of the two predicted symbols.
    """

    def __init__(self, n_symbols: int, n_lanes: int):
        self._frequency_bits = min(n_symbols.bit_length() + 4, _MAX_FREQUENCY_BITS)
        self._symbol_counts = np.ones(n_symbols, np.int64)
        # Per-state counts of three outcomes: both predictions missed, order-1 hit, order-2 hit.
        self._outcome_counts = np.tile(
            np.array([4, 1, 1]), (2 * _CONFIDENCE_LEVELS**2, 1)
        )
        self._guess_table = np.zeros(n_symbols + _PAIR_SLOTS, np.int32)
        self._trust_table = np.zeros(n_symbols + _PAIR_SLOTS, np.int8)
        self._slots = np.repeat([[0], [n_symbols]], n_lanes, axis=1)
        self._unlearnt: list[tuple[np.ndarray, np.ndarray]] = []
        self._n_learnt = 0
        self._refresh()

    def divide(self, ranges: np.ndarray) -> None:
        """Split each lane's range among the three predictions."""
        self._guesses = self._guess_table.take(self._slots)
        self._trusts = self._trust_table.take(self._slots)
        predictions_agree = self._guesses[0] == self._guesses[1]
        self._states = (
            (self._trusts[0] * _CONFIDENCE_LEVELS + self._trusts[1]) * 2
            + predictions_agree
        ).astype(int)
        self._masses = self._weights.take(self._states, axis=1) * (
            ranges >> _WEIGHT_BITS
        )
        self._units = (
            ranges - self._masses[0] - self._masses[1]
        ) >> self._frequency_bits

    def find(self, codes: np.ndarray) -> np.ndarray:
        """Return the symbol whose interval contains each lane's code."""
        if self._symbol_at is None:
            symbols = np.arange(len(self._frequencies), dtype=np.int32)
            self._symbol_at = np.repeat(symbols, self._frequencies)
        order2_precedes = self._guesses[1] < self._guesses[0]
        offsets = codes - self._units * self._below.take(self._guesses)
        offsets[0] -= self._masses[1] * order2_precedes
        offsets[1] -= self._masses[0] * ~order2_precedes
        mass_below = np.minimum(
            np.maximum(offsets, 0, out=offsets), self._masses, out=offsets
        )
        return self._symbol_at.take(
            (codes - mass_below[0] - mass_below[1]) // self._units
        )

    def narrow(self, symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the start and width of each symbol's interval, and update the model."""
        hits = self._guesses == symbols
        mass_below = self._masses * (self._guesses < symbols)
        hit_mass = self._masses * hits
        indices = symbols.astype(np.int64)
        starts = self._units * self._below.take(indices) + mass_below[0] + mass_below[1]
        widths = (
            self._units * self._frequencies.take(indices) + hit_mass[0] + hit_mass[1]
        )

        # Replace predictions with zero confidence. If lanes share a slot, the last write wins.
        corrections = (symbols - self._guesses) * (self._trusts == 0)
        self._guess_table[self._slots] = self._guesses + corrections
        increments = hits & (self._trusts < _CONFIDENCE_LEVELS - 1)
        decrements = ~hits & (self._trusts > 0)
        self._trust_table[self._slots] = (
            self._trusts + increments.view(np.int8) - decrements.view(np.int8)
        )
        self._slots[1] = len(self._below) + (
            (self._slots[0] * 40_503 + indices) & (_PAIR_SLOTS - 1)
        )
        self._slots[0] = indices
        outcomes = (hits[0] | hits[1]).view(np.int8) + hits[1].view(np.int8)
        self._unlearnt.append((indices, self._states * 3 + outcomes))
        if len(self._unlearnt) >= min(self._n_learnt, _STEPS_PER_REFRESH):
            self._learn()
        return starts, widths

    def _learn(self) -> None:
        for counts, observations in zip(
            (self._symbol_counts, self._outcome_counts), zip(*self._unlearnt)
        ):
            counts += np.bincount(
                np.concatenate(observations), minlength=counts.size
            ).reshape(counts.shape)
        self._n_learnt += len(self._unlearnt)
        self._unlearnt.clear()
        self._refresh()

    def _refresh(self) -> None:
        self._frequencies = _quantize_counts(self._symbol_counts, self._frequency_bits)
        self._below = np.cumsum(self._frequencies) - self._frequencies
        self._weights = (
            _quantize_counts(self._outcome_counts, _WEIGHT_BITS).T[1:].copy()
        )
        self._symbol_at = None


def _quantize_counts(counts: np.ndarray, bits: int) -> np.ndarray:
    """Scale counts to integers of at least 1 that sum to at most ``2**bits`` on the last axis."""
    budget = (1 << bits) - counts.shape[-1]
    return 1 + counts * budget // counts.sum(axis=-1, keepdims=True)


def _encode_lanes(
    symbol_matrix: np.ndarray, n_symbols: int
) -> tuple[np.ndarray, np.ndarray]:
    """Encode one lane per column. Return each lane's word count and all words, lane by lane."""
    n_steps, n_lanes = symbol_matrix.shape
    model = _MixtureModel(n_symbols, n_lanes)
    lows, ranges = np.zeros(n_lanes, np.int64), np.full(n_lanes, _FULL_RANGE)
    word_buffer = np.empty((n_lanes, n_steps + 2), np.int64)
    word_counts = np.zeros(n_lanes, np.int64)

    def emit_word(lanes: np.ndarray) -> None:
        low, count = lows[lanes], word_counts[lanes]
        word_buffer[lanes, count] = low >> _SPARE_BITS
        word_counts[lanes] = count + 1
        lows[lanes] = (low & ((1 << _SPARE_BITS) - 1)) << _WORD_BITS

    for symbols in symbol_matrix:
        model.divide(ranges)
        starts, ranges = model.narrow(symbols)
        lows += starts
        renorm_lanes = np.flatnonzero(ranges < 1 << _SPARE_BITS)
        ranges[renorm_lanes] <<= _WORD_BITS
        emit_word(renorm_lanes)
    emit_word(np.arange(n_lanes))
    emit_word(np.arange(n_lanes))

    # Propagate each word's 33rd bit as a carry into the previous word. A lane's first word never
    # has a carry.
    words = word_buffer[np.arange(n_steps + 2) < word_counts[:, None]]
    while len(carry_indices := np.flatnonzero(words >> _WORD_BITS)):
        words[carry_indices] -= 1 << _WORD_BITS
        words[carry_indices - 1] += 1
    return word_counts, words


def _decode_lanes(
    word_counts: np.ndarray, words: np.ndarray, n_steps: int, n_symbols: int
) -> np.ndarray:
    model = _MixtureModel(n_symbols, len(word_counts))
    lane_offsets = np.cumsum(word_counts) - word_counts
    # The initial code takes 62 bits, so all later words are read at a two-bit offset.
    bit_offset = _WORD_BITS - _SPARE_BITS
    codes = words[lane_offsets] << _SPARE_BITS | words[lane_offsets + 1] >> bit_offset
    refill_words = (words[:-1] & ((1 << bit_offset) - 1)) << _SPARE_BITS | words[
        1:
    ] >> bit_offset
    positions = lane_offsets + 1
    ranges = np.full(len(word_counts), _FULL_RANGE)
    symbol_matrix = np.empty((n_steps, len(word_counts)), np.int32)
    for symbols in symbol_matrix:
        model.divide(ranges)
        symbols[:] = model.find(codes)
        starts, ranges = model.narrow(symbols)
        codes -= starts
        renorm_lanes = np.flatnonzero(ranges < 1 << _SPARE_BITS)
        ranges[renorm_lanes] <<= _WORD_BITS
        codes[renorm_lanes] = (
            codes[renorm_lanes] << _WORD_BITS | refill_words[positions[renorm_lanes]]
        )
        positions[renorm_lanes] += 1
    return symbol_matrix
