"""Depth-limited most-significant-digit (MSD) radix sort of suffixes."""

import numpy as np

from healthspark.llm.batches import change_mask

MIN_DEPTH = 8


def uint64_view(data: np.ndarray, byte_order: str) -> np.ndarray:
    """Return a strided view in which element ``i`` is the eight bytes at byte offset ``i``."""
    return np.ndarray(data.nbytes - 7, f"{byte_order}u8", data, strides=(1,))


def group_suffixes_by_prefix(
    data: np.ndarray, starts: np.ndarray, depth: int
) -> tuple[np.ndarray, np.ndarray]:
    """Group the suffixes of ``data`` that share their first ``depth`` bytes with another suffix.

    Returns indices into ``starts`` in suffix order, and a mask marking the start of each group.

    Each pass sorts the suffixes by their current group and their next digit, which is as many bytes
    as fit in 64 bits alongside the group id. Singleton groups are dropped after each pass, so later
    passes process mostly true duplicates. No hashing is involved.
    """
    indices = np.arange(len(starts))
    is_group_start = indices == 0
    sorted_depth = 0
    while sorted_depth < depth and len(indices):
        group_ids = np.cumsum(is_group_start, dtype=np.uint64) - np.uint64(1)
        digit_bytes = min(
            (64 - int(group_ids[-1]).bit_length()) // 8, depth - sorted_depth
        )
        # Read the last digit from an earlier offset to avoid reading past the end of the suffix.
        offset = min(sorted_depth, depth - 8)
        keys = uint64_view(data, ">")[starts[indices] + offset].astype(np.uint64)
        keys <<= 8 * (sorted_depth - offset)
        if digit_bytes < 8:
            keys >>= 64 - 8 * digit_bytes
            keys |= group_ids << 8 * digit_bytes
        # After a long common prefix the keys are nearly sorted, which makes the stable sort faster.
        order = np.argsort(keys, stable=sorted_depth > 16)
        is_group_start = change_mask(keys[order])
        non_singletons = np.flatnonzero(
            ~(is_group_start & np.append(is_group_start[1:], True))
        )
        indices = indices[order[non_singletons]]
        is_group_start = is_group_start[non_singletons]
        sorted_depth += digit_bytes
    return indices, is_group_start


def duplicate_suffix_mask(
    data: np.ndarray, starts: np.ndarray, depth: int, owner_ids: np.ndarray
) -> np.ndarray:
    """Flag each suffix that shares its first ``depth`` bytes with one whose owner id is smaller."""
    indices, is_group_start = group_suffixes_by_prefix(data, starts, depth)
    is_duplicate = np.zeros(len(starts), bool)
    if len(indices):
        grouped_owner_ids = owner_ids[indices]
        min_owner_ids = np.minimum.reduceat(
            grouped_owner_ids, np.flatnonzero(is_group_start)
        )
        is_duplicate[indices] = (
            grouped_owner_ids > min_owner_ids[np.cumsum(is_group_start) - 1]
        )
    return is_duplicate
