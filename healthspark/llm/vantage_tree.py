"""Find all pairs of 64-bit fingerprints within a Hamming distance using vantage-point trees.

A node splits its points by their distance to a vantage point (Yianilos, 1993). By the triangle
inequality, those distances differ by at most ``r`` for two points within ``r`` of each other. The
two branches therefore overlap by ``r`` at their boundary, so every near pair lies entirely in one
of them and no cross-branch comparison is needed.

Distances over all 64 bits concentrate around 32, where an overlap of 4 would put 69% of the points
in each branch and prune almost nothing. Instead there is one tree for each of a few disjoint bit
fields, with a radius of 1 or 0, chosen so that a near pair is within the radius in some field.

The top of each tree is a column expression that partitions the points into overlapping shards. Each
task builds the subtree for its shard and checks the full distance in the leaves.
"""

import math
from typing import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from healthspark.errors import InvalidArgumentError
from healthspark.llm.joins import staged
from healthspark.operators.skew import HotKeys

MAX_SHARD_POINTS = 20_000

_LEAF_SIZE = 192
_MAX_BRANCH_FRACTION = 0.6
_MAX_VANTAGE_ATTEMPTS = 4
_COMPARISONS_PER_STEP = 1 << 20

_Pairs = Iterator[tuple[np.ndarray, np.ndarray]]


def find_near_pairs(
    points: DataFrame,
    max_distance: int,
    spanning: bool = False,
    points_per_shard: int = MAX_SHARD_POINTS,
) -> DataFrame:
    """Return the distinct ``fingerprint`` pairs ``a`` < ``b`` within ``max_distance`` bits.

    With ``spanning``, each shard instead emits edges from each connected component's root to its
    other points. This preserves connectivity with fewer edges than points, however dense a cluster is.
    """
    if not 0 <= max_distance < 64:
        raise InvalidArgumentError("the distance must lie between 0 and 63 bits")

    def search_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard = pa.Table.from_batches(batches)
        fingerprints = np.unique(shard["fingerprint"].to_numpy())
        mask = np.uint64(shard["mask"][0].as_py() % 2**64)
        radius = shard["radius"][0].as_py()
        pairs = _search_tree(fingerprints.view(np.uint64), mask, radius, max_distance)
        for a, b in [_spanning_edges(pairs, len(fingerprints))] if spanning else pairs:
            yield pa.record_batch({"a": fingerprints[a], "b": fingerprints[b]})

    depth = math.ceil(
        math.log(max(1.0, points.count() / points_per_shard), 1 / _MAX_BRANCH_FRACTION)
    )
    tree_points = points.select("fingerprint", F.inline(_bit_fields(max_distance)))
    shards = _tile_oversized_shards(
        staged(tree_points.withColumn("node", F.explode(_node_ids_at_depth(depth)))),
        points_per_shard,
    )
    return (
        shards.groupBy("mask", "node", "tiles")
        .applyInArrow(search_shard, "a long, b long")
        .distinct()
    )


def _bit_fields(max_distance: int) -> Column:
    """Return each bit field's mask and radius. Exceeding every radius takes ``max_distance + 1`` bits."""
    n_fields = max_distance // 2 + 1
    fields = []
    for field_idx in range(n_fields):
        mask = np.uint64(sum(1 << bit for bit in range(field_idx, 64, n_fields))).view(
            np.int64
        )
        radius = min(1, max_distance - 2 * field_idx)
        fields.append(
            F.struct(F.lit(mask).alias("mask"), F.lit(radius).alias("radius"))
        )
    return F.array(*fields)


def _node_ids_at_depth(depth: int) -> Column:
    """Return the ids of the nodes at ``depth`` that contain a point, numbered as in a binary heap.

    A node's vantage point is the hash of its id. The mean distance to such a random point is half
    the field's bits for any input, so the top of the tree needs no sampling or extra pass.
    """
    mask, radius = F.col("mask"), F.col("radius")
    boundary = F.shiftright(F.bit_count(mask) + radius - 1, 1)

    def get_child_ids(node: Column) -> Column:
        differing_bits = F.col("fingerprint").bitwiseXOR(F.xxhash64(node))
        distance = F.bit_count(differing_bits.bitwiseAND(mask))
        first_branch = distance > boundary
        last_branch = distance > boundary - radius
        return F.sequence(
            2 * node + first_branch.cast("long"), 2 * node + last_branch.cast("long")
        )

    levels = F.array_repeat(F.lit(0), depth)
    root = F.array(F.lit(1).cast("long"))
    return F.aggregate(
        levels, root, lambda nodes, _: F.flatten(F.transform(nodes, get_child_ids))
    )


def _tile_oversized_shards(shards: DataFrame, points_per_shard: int) -> DataFrame:
    """Split shards skewed by a dense cluster into tiles, and assign each pair of tiles to one task."""
    n_tiles = F.ceil(F.coalesce("hot_rows", F.lit(1)) / points_per_shard)
    tile = F.pmod(F.xxhash64("fingerprint"), n_tiles)
    other_tiles = F.filter(
        F.sequence(F.lit(0), n_tiles - 1),
        lambda other: (other != tile) | (n_tiles == 1),
    )
    tile_pair_ids = F.transform(
        other_tiles,
        lambda other: F.least(tile, other) * n_tiles + F.greatest(tile, other),
    )
    flagged = HotKeys(shards, ["mask", "node"], more_than=2 * points_per_shard).mark(
        shards
    )
    return flagged.withColumn("tiles", F.explode(tile_pair_ids)).drop("hot_rows")


def _search_tree(
    fingerprints: np.ndarray, mask: np.uint64, radius: int, max_distance: int
) -> _Pairs:
    """Yield every leaf's near pairs as indices into ``fingerprints``, possibly with duplicates."""
    masked_values = fingerprints & mask
    stack = [np.arange(len(fingerprints))]
    while stack:
        node = stack.pop()
        if len(node) > _LEAF_SIZE and (
            branches := _split_by_vantage_point(masked_values[node], radius)
        ):
            stack.extend(node[branch] for branch in branches)
            continue
        leaf = fingerprints[node]
        step = max(1, _COMPARISONS_PER_STEP // len(node))
        for start in range(0, len(node), step):
            distances = np.bitwise_count(
                leaf[start : start + step, None] ^ leaf[start:]
            )
            a, b = np.divmod(
                np.flatnonzero(distances <= max_distance), len(node) - start
            )
            if (is_ordered := a < b).any():
                yield node[start + a[is_ordered]], node[start + b[is_ordered]]


def _split_by_vantage_point(
    masked_values: np.ndarray, radius: int
) -> tuple[np.ndarray, np.ndarray] | None:
    """Return the inner and outer branch masks, or None if no vantage point tried gives a good split."""
    for vantage_point in masked_values[:: len(masked_values) // _MAX_VANTAGE_ATTEMPTS]:
        distances = np.bitwise_count(masked_values ^ vantage_point).astype(np.int64)
        cum_counts = np.cumsum(np.bincount(distances, minlength=radius + 1))
        max_branch_sizes = np.maximum(
            cum_counts[radius:],
            len(masked_values) - cum_counts[: len(cum_counts) - radius],
        )
        threshold = max_branch_sizes.argmin()
        if max_branch_sizes[threshold] <= 0.7 * len(masked_values):
            return distances <= threshold + radius, distances > threshold
    return None


def _spanning_edges(pairs: _Pairs, n_points: int) -> tuple[np.ndarray, np.ndarray]:
    """Return edges from each connected component's first point to its others, using union-find."""
    roots = np.arange(n_points)
    for a, b in pairs:
        while (needs_union := roots[a] != roots[b]).any():
            a = roots[a[needs_union]]
            b = roots[b[needs_union]]
            np.minimum.at(roots, np.maximum(a, b), np.minimum(a, b))
            while ((grandparents := roots[roots]) != roots).any():
                roots = grandparents
    non_roots = np.flatnonzero(roots != np.arange(n_points))
    return roots[non_roots], non_roots
