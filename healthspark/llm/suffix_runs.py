"""Map and reduce sides of the shuffle that co-locates identical byte windows in one task.

Shuffling every suffix would move a full window for each byte of text. Instead, windows are bucketed
by their anchor, the short substring with the minimum hash (a minimizer; Roberts et al., 2004).
Identical windows have identical anchors. Adjacent windows usually share an anchor too, so they are
shuffled as one run of text, which moves about 3.5 times the corpus size before compression.

Runs are shuffled in compressed blocks, one per bucket. When there are so many buckets that a block
would hold only a few runs, they are partitioned twice: by bucket group, then within the group.
"""

from collections.abc import Callable, Generator, Iterable, Iterator
from dataclasses import dataclass
from itertools import groupby

import numpy as np
import pyarrow as pa
import zstandard
from numpy.lib.stride_tricks import sliding_window_view

from healthspark.llm.batches import Batches, change_mask, expand_counts
from healthspark.llm.radix import duplicate_suffix_mask, uint64_view

BLOCKS_SCHEMA = "bucket int, runs binary, spans binary"
# A span of consecutive duplicate windows or, if ``bytes`` is not null, a run deferred to the next level.
MATCHES_SCHEMA = "doc_id long, text_hash int, start int, windows int, bytes binary"

_SPAN_DTYPE = np.dtype(
    [("doc_id", "<i8"), ("text_hash", "<i4"), ("start", "<i4"), ("windows", "<i4")]
)
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
# Sub-buckets (units) per bucket. Each is sorted separately and is small enough for the CPU cache.
_UNITS = 128
_SLICE_BYTES = 1 << 17
_RUN_BYTES_PER_FLUSH = 32 << 20

_TextChunk = tuple[int, int, int, bytes]


@dataclass(frozen=True)
class _Block:
    bucket: int
    runs: np.ndarray
    spans: np.ndarray


@dataclass(frozen=True)
class RunShuffle:
    """One level of the shuffle. A task sorts at most ``max_runs`` runs; None disables the limit."""

    window: int
    anchor: int
    n_buckets: int
    max_runs: int | None

    @property
    def _longest_run(self) -> int:
        return self.window - self.anchor + 1

    @property
    def _run_type(self) -> np.dtype:
        bytes_field = ("bytes", "u1", (self._longest_run + self.window - 1,))
        return np.dtype([("unit", "<i8"), *_SPAN_DTYPE.descr, bytes_field])

    def deal(self, batches: Batches, group_size: int = 1) -> Batches:
        """Partition ``doc_id``, ``text_hash``, ``start``, ``bytes`` rows into ``BLOCKS_SCHEMA`` rows.

        If ``group_size`` is above 1, a block holds the runs of that many adjacent buckets and is
        assigned to any one of them, to be repartitioned by ``deal_again``.
        """
        chunk_batches = _batch_by_size(
            self._pieces(batches), lambda chunk: len(chunk[3]), _SLICE_BYTES
        )
        runs = map(self._cut, chunk_batches)
        for run_arrays in _batch_by_size(
            runs, lambda array: array.nbytes, _RUN_BYTES_PER_FLUSH
        ):
            yield self._blocks(
                *_split_duplicate_runs(_concat_and_clear(run_arrays)), group_size
            )

    def deal_again(self, batches: Batches) -> Batches:
        """Repartition ``BLOCKS_SCHEMA`` rows for bucket groups into blocks for single buckets."""

        def get_block_size(block: _Block) -> int:
            return block.runs.nbytes + block.spans.nbytes

        for blocks in _batch_by_size(
            self._unpacked(batches), get_block_size, _RUN_BYTES_PER_FLUSH
        ):
            runs, duplicate_spans = _split_duplicate_runs(
                _concat_and_clear([block.runs for block in blocks])
            )
            yield self._blocks(
                runs,
                _concat_and_clear(
                    [duplicate_spans, *(block.spans for block in blocks)]
                ),
            )

    def judge(self, batches: Batches) -> Batches:
        """Find duplicates in ``BLOCKS_SCHEMA`` rows sorted by bucket; yield ``MATCHES_SCHEMA`` rows."""
        for _, blocks in groupby(
            self._unpacked(batches), key=lambda block: block.bucket
        ):
            yield from self._judge_bucket(blocks)

    def _unpacked(self, batches: Batches) -> Iterator[_Block]:
        for batch in batches:
            for bucket, runs, spans in zip(*batch.columns):
                yield _Block(
                    bucket.as_py(),
                    _decompress_rows(runs, self._run_type),
                    _decompress_rows(spans, _SPAN_DTYPE),
                )

    def _judge_bucket(self, blocks: Iterable[_Block]) -> Batches:
        """Buffer a bucket's runs and sort each unit to find duplicate windows.

        Runs are deduplicated as the buffer fills. Units that are still too large, because of a
        very common anchor, are deferred to a level with a longer anchor.
        """
        buffered_runs = []
        n_buffered = 0
        buffer_limit = self.max_runs or 0
        deferred_units = np.zeros(_UNITS, bool)
        for block in blocks:
            if len(block.spans):
                yield _build_matches_batch(block.spans)
            buffered_runs.append(block.runs)
            n_buffered += len(block.runs)
            if n_buffered > buffer_limit:
                runs, duplicate_spans = _split_duplicate_runs(
                    _concat_and_clear(buffered_runs)
                )
                yield _build_matches_batch(duplicate_spans)
                buffered_runs.append((yield from self._shed(runs, deferred_units)))
                n_buffered = len(buffered_runs[0])
                buffer_limit = max(buffer_limit, 2 * n_buffered)
        runs = yield from self._shed(_concat_and_clear(buffered_runs), deferred_units)
        if spans := [
            self._repeated_windows(unit_runs)
            for _, unit_runs in _group_by_key(runs, runs["unit"])
        ]:
            yield _build_matches_batch(_concat_and_clear(spans))

    def _pieces(self, batches: Batches) -> Iterator[_TextChunk]:
        """Split texts into chunks that overlap so that each window lies in exactly one chunk."""
        for batch in batches:
            metadata = (
                batch[name].to_pylist() for name in ("doc_id", "text_hash", "start")
            )
            for doc_id, text_hash, start, value in zip(*metadata, batch["bytes"]):
                text = value.as_py()
                for offset in range(0, len(text) - self.window + 1, _SLICE_BYTES):
                    chunk = text[offset : offset + _SLICE_BYTES + self.window - 1]
                    yield doc_id, text_hash, start + offset, chunk

    def _cut(self, chunks: list[_TextChunk]) -> np.ndarray:
        """Split chunks into runs of windows that share an anchor, zero-padding each run's bytes."""
        doc_ids, text_hashes, offsets, texts = zip(*chunks)
        width = self._run_type["bytes"].itemsize
        data = np.frombuffer(b"".join([*texts, bytes(width)]), np.uint8)
        lengths = np.array([len(text) for text in texts])
        chunk_starts = np.cumsum(lengths) - lengths
        window_stops = chunk_starts + lengths - self.window + 1

        anchors = self._anchors(data)
        is_boundary = change_mask(anchors)
        is_boundary[chunk_starts] = is_boundary[window_stops] = True
        boundaries = np.flatnonzero(is_boundary)
        segment_idx, run_in_segment = expand_counts(
            -(-np.diff(boundaries) // self._longest_run)
        )
        starts = boundaries[segment_idx] + run_in_segment * self._longest_run
        counts = np.minimum(boundaries[segment_idx + 1] - starts, self._longest_run)
        chunk_idx = np.searchsorted(chunk_starts, starts, side="right") - 1
        in_bounds = starts < window_stops[chunk_idx]
        starts = starts[in_bounds]
        counts = counts[in_bounds]
        chunk_idx = chunk_idx[in_bounds]

        runs = np.empty(len(starts), self._run_type)
        runs["unit"] = (anchors[starts] * _HASH_MULTIPLIER >> 20) % (
            self.n_buckets * _UNITS
        )
        runs["doc_id"] = np.array(doc_ids)[chunk_idx]
        runs["text_hash"] = np.array(text_hashes)[chunk_idx]
        runs["start"] = starts + (np.array(offsets) - chunk_starts)[chunk_idx]
        runs["windows"] = counts
        byte_masks = np.tri(self._longest_run + 1, width, self.window - 2, np.uint8)
        runs["bytes"] = sliding_window_view(data, width)[starts] * byte_masks[counts]
        return runs

    def _anchors(self, data: np.ndarray) -> np.ndarray:
        """Return each window's minimizer: the minimum hash of its ``anchor``-byte substrings."""
        words = uint64_view(data, "<").copy()
        hashes = np.zeros(len(data) - self.anchor + 1, np.uint64)
        for offset in [*range(0, self.anchor - 8, 8), self.anchor - 8]:
            hashes ^= hashes >> 29
            hashes += words[offset : offset + len(hashes)]
            hashes *= _HASH_MULTIPLIER
        covered = 1
        while covered < self._longest_run:
            step = min(covered, self._longest_run - covered)
            hashes = np.minimum(hashes[:-step], hashes[step:])
            covered += step
        return hashes

    def _blocks(
        self, runs: np.ndarray, spans: np.ndarray, group_size: int = 1
    ) -> pa.RecordBatch:
        """Build one row per bucket, including the spans found so far, partitioned by document."""
        group_starts = runs["unit"] // (_UNITS * group_size) * group_size
        group_offsets = runs["text_hash"].sum() % np.minimum(
            group_size, self.n_buckets - group_starts
        )
        span_buckets = (
            spans["doc_id"].astype(np.uint64) * _HASH_MULTIPLIER >> 20
        ) % self.n_buckets
        run_blocks = {
            bucket: _compress_rows(rows)
            for bucket, rows in _group_by_key(runs, group_starts + group_offsets)
        }
        span_blocks = {
            bucket: _compress_rows(rows)
            for bucket, rows in _group_by_key(spans, span_buckets)
        }
        buckets = sorted({*run_blocks, *span_blocks})
        return pa.record_batch(
            {
                "bucket": pa.array(buckets, pa.int32()),
                "runs": pa.array(map(run_blocks.get, buckets), pa.binary()),
                "spans": pa.array(map(span_blocks.get, buckets), pa.binary()),
            }
        )

    def _shed(
        self, runs: np.ndarray, deferred_units: np.ndarray
    ) -> Generator[pa.RecordBatch, None, np.ndarray]:
        """Flag oversized units in ``deferred_units``, yield their runs, and return the other runs."""
        if self.max_runs is None:
            return runs
        units = runs["unit"] % _UNITS
        sizes = np.bincount(units, minlength=_UNITS) * ~deferred_units
        size_order = np.argsort(sizes)
        deferred_units[size_order] |= (
            np.cumsum(sizes[size_order]) > self.max_runs * 3 // 4
        )
        deferred_units |= sizes > self.max_runs // 24
        is_deferred = deferred_units[units]
        if not is_deferred.any():
            return runs
        deferred_runs = runs.compress(is_deferred)
        lengths = deferred_runs["windows"] + self.window - 1
        yield _build_matches_batch(
            deferred_runs,
            [text[:n].tobytes() for text, n in zip(deferred_runs["bytes"], lengths)],
        )
        return runs.compress(~is_deferred)

    def _repeated_windows(self, runs: np.ndarray) -> np.ndarray:
        """Sort a unit's suffixes and return spans of windows that also occur in a lower ``doc_id``."""
        run_idx, offsets = expand_counts(runs["windows"])
        starts = run_idx * runs.itemsize + (offsets + runs.dtype.fields["bytes"][1])
        duplicate_idx = np.flatnonzero(
            duplicate_suffix_mask(runs, starts, self.window, runs["doc_id"][run_idx])
        )
        run_idx = run_idx[duplicate_idx]
        offsets = offsets[duplicate_idx]
        span_starts = np.flatnonzero(
            change_mask(run_idx) | change_mask(offsets - np.arange(len(duplicate_idx)))
        )
        spans = _runs_to_spans(runs.take(run_idx[span_starts]))
        spans["start"] += offsets[span_starts]
        spans["windows"] = np.diff(span_starts, append=len(duplicate_idx))
        return spans


def _split_duplicate_runs(runs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Remove runs that also occur in a lower ``doc_id``. Return (remaining runs, duplicate spans)."""
    offset = runs.dtype.fields["windows"][1]
    starts = np.arange(len(runs)) * runs.itemsize + offset
    is_duplicate = duplicate_suffix_mask(
        runs, starts, runs.itemsize - offset, runs["doc_id"]
    )
    return runs.compress(~is_duplicate), _merge_adjacent_spans(
        _runs_to_spans(runs.compress(is_duplicate))
    )


def _runs_to_spans(runs: np.ndarray) -> np.ndarray:
    return runs[list(_SPAN_DTYPE.names)].astype(_SPAN_DTYPE)


def _merge_adjacent_spans(spans: np.ndarray) -> np.ndarray:
    """Merge consecutive spans that are contiguous in the same text."""
    is_group_start = change_mask(spans["doc_id"]) | change_mask(spans["text_hash"])
    is_group_start[1:] |= spans["start"][1:] != (spans["start"] + spans["windows"])[:-1]
    merged = spans.compress(is_group_start)
    merged["windows"] = np.add.reduceat(
        spans["windows"], np.flatnonzero(is_group_start)
    )
    return merged


def _build_matches_batch(
    spans: np.ndarray, texts: list[bytes] | None = None
) -> pa.RecordBatch:
    deferred_bytes = (
        pa.nulls(len(spans), pa.binary())
        if texts is None
        else pa.array(texts, pa.binary())
    )
    return pa.record_batch(
        {
            **{name: spans[name].copy() for name in _SPAN_DTYPE.names},
            "bytes": deferred_bytes,
        }
    )


def _compress_rows(rows: np.ndarray) -> bytes:
    return zstandard.compress(
        b"".join(rows[name].tobytes() for name in rows.dtype.names), 3
    )


def _decompress_rows(compressed: pa.BinaryScalar, row_dtype: np.dtype) -> np.ndarray:
    column_bytes = (
        zstandard.decompress(compressed.as_py()) if compressed.is_valid else b""
    )
    rows = np.empty(len(column_bytes) // row_dtype.itemsize, row_dtype)
    for name, (field_dtype, offset) in row_dtype.fields.items():
        rows[name] = np.frombuffer(
            column_bytes, field_dtype, len(rows), offset * len(rows)
        )
    return rows


def _concat_and_clear(arrays: list[np.ndarray]) -> np.ndarray:
    """Concatenate ``arrays`` and clear the list, so the data is not kept in memory twice."""
    combined = np.concatenate([array.view(np.uint8) for array in arrays]).view(
        arrays[0].dtype
    )
    arrays.clear()
    return combined


def _group_by_key(
    rows: np.ndarray, keys: np.ndarray
) -> Iterator[tuple[int, np.ndarray]]:
    order = np.argsort(keys, stable=True)
    for indices in np.split(order, np.flatnonzero(change_mask(keys[order])))[1:]:
        yield int(keys[indices[0]]), rows.take(indices)


def _batch_by_size(
    items: Iterable, size_fn: Callable[..., int], target_size: int
) -> Iterator[list]:
    """Group items into batches, flushing each once its total size reaches ``target_size``."""
    batch, batch_size = [], 0
    for item in items:
        batch.append(item)
        batch_size += size_fn(item)
        if batch_size >= target_size:
            yield batch
            batch, batch_size = [], 0
    if batch:
        yield batch
