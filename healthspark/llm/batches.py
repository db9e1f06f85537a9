"""Executor-side helpers for Arrow batches and NumPy arrays."""

import math
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

Batches = Iterator[pa.RecordBatch]


def slice_by_bytes(texts: pa.Array, max_bytes: int) -> Iterator[slice]:
    """Yield slices of non-null texts up to roughly ``max_bytes`` each, never splitting a text."""
    if len(texts):
        end_offsets = np.cumsum(pc.binary_length(texts).to_numpy().astype(np.int64) + 1)
        target_offsets = np.linspace(
            0, end_offsets[-1], math.ceil(end_offsets[-1] / max_bytes) + 1
        )
        boundaries = np.unique(
            np.searchsorted(end_offsets, target_offsets, side="right")
        ).tolist()
        yield from (slice(start, stop) for start, stop in pairwise(boundaries))


def expand_counts(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Repeat each index ``i`` ``counts[i]`` times; return indices and 0-based in-group offsets."""
    counts = counts.astype(np.int64)
    parent_indices = np.repeat(np.arange(len(counts)), counts)
    return (
        parent_indices,
        np.arange(len(parent_indices)) - (np.cumsum(counts) - counts)[parent_indices],
    )


def change_mask(values: np.ndarray) -> np.ndarray:
    """Return a mask of values that differ from the previous one. The first is always true."""
    mask = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=mask[1:])
    return mask
