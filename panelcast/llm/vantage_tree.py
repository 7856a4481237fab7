"""Find all pairs of 64-bit fingerprints within a Hamming distance using vantage-point trees (Yianilos, 1993).

Each node computes every fingerprint's distance to its vantage point. By the triangle inequality, these distances differ
by at most ``max_distance`` for two fingerprints within ``max_distance`` of each other. The outer branch takes those
beyond a radius and the inner branch those up to the radius plus ``max_distance``, so every close pair shares a branch.
Cross-branch pairs are pruned.

In a dense cluster of near-duplicates, all fingerprints are roughly equidistant from every vantage point, so no radius
prunes anything. Such nodes partition on subsets of the bits instead, which still spreads the cluster across tasks.

The top levels of the tree route fingerprints to overlapping shards, and each shard then builds its own subtree.
"""

from collections.abc import Iterable, Iterator
from functools import partial
from itertools import count
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelcast.llm.arrays import splitmix64
from panelcast.llm.frames import hash_partition_id, required_partition_count
from panelcast.llm.linking import Edges, build_spanning_edges
from panelcast.operators.partitions import task_count

_LEAF_SIZE = 256
_VANTAGE_TRIALS = 4
# A split must save at least 20% of the comparisons. Weaker splits replicate too many fingerprints for what they prune.
_MAX_SPLIT_COST_RATIO = 0.8
_COMPARISON_BATCH_SIZE = 1 << 20
_FEWEST_CELLS, _MOST_CELLS = 16, 256
# Sample size for building the routing tree: the approximate number of fingerprints per shard, and the overall cap.
_SAMPLE_PER_SHARD = 64
_MAX_SAMPLE_SIZE = 1 << 18


class RadiusSplit(NamedTuple):
    """A split around a vantage point into inner and outer branches that overlap by ``reach``."""

    vantage: np.uint64
    radius: int
    reach: int

    def branches(self, points: np.ndarray) -> list[np.ndarray]:
        distances = np.bitwise_count(points ^ self.vantage)
        return [
            points[distances <= self.radius + self.reach],
            points[distances > self.radius],
        ]


class BitmaskSplit(NamedTuple):
    """A split that hashes the masked bits into ``cell_cnt`` buckets for each of ``max_distance + 1`` disjoint masks.

    By the pigeonhole principle, a close pair is identical under at least one mask, so it shares a branch.
    """

    masks: np.ndarray
    cell_cnt: int

    def branches(self, points: np.ndarray) -> list[np.ndarray]:
        branches = []
        for mask in self.masks:
            buckets = (splitmix64(points & mask) % np.uint64(self.cell_cnt)).astype(
                np.uint16
            )
            order = np.argsort(buckets, kind="stable")
            branches += np.split(
                points[order],
                np.searchsorted(buckets[order], np.arange(1, self.cell_cnt)),
            )
        return branches


class Node(NamedTuple):
    """A routing tree node. Each branch is either a child node or a shard id."""

    split: RadiusSplit | BitmaskSplit
    branches: "list[Node | int]"


def find_close_pairs(
    df: DataFrame, max_distance: int, shard_size: int = 32_768, spanning: bool = False
) -> DataFrame:
    """Return all fingerprint pairs ``(left, right)``, ``left > right``, that differ in at most ``max_distance`` bits.

    ``df`` is a materialized table of distinct values in the bigint column ``fingerprint``. With ``spanning``, each
    shard emits only enough edges to preserve its connected components, so a dense cluster costs one row per member.
    """

    def search_shard(shard: pa.Table) -> pa.Table:
        edge_batches = iter_close_pairs(np.sort(_get_fingerprints(shard)), max_distance)
        endpoints = (
            build_spanning_edges(edge_batches)
            if spanning
            else map(np.concatenate, zip(*edge_batches))
        )
        return pa.table(list(endpoints), ["left", "right"])

    shards = assign_overlapping_shards(df, max_distance, shard_size).groupBy("shard")
    pairs = shards.applyInArrow(search_shard, "left bigint, right bigint")
    return pairs.select(
        F.greatest("left", "right").alias("left"),
        F.least("left", "right").alias("right"),
    ).distinct()


def assign_overlapping_shards(
    df: DataFrame, max_distance: int, shard_size: int
) -> DataFrame:
    """Return ``(shard, fingerprint)`` rows, up to about ``shard_size`` per shard, where each close pair shares a shard.

    Shard boundaries come from a sample, which affects load balance but never which pairs are found.
    """
    points = df.select("fingerprint")
    stride = max(
        required_partition_count(shard_size, _SAMPLE_PER_SHARD),
        required_partition_count(points.count(), _MAX_SAMPLE_SIZE),
    )
    sample = points.filter(hash_partition_id(stride, "fingerprint") == 0).toArrow()
    shard_ids = count()
    root = _build_routing_tree(
        np.sort(_get_fingerprints(sample)), max_distance, shard_ids
    )
    sharded_df = points.mapInArrow(
        partial(_route_to_shards, root), "shard int, fingerprint bigint"
    )
    return sharded_df.repartition(task_count(df.sparkSession, next(shard_ids)), "shard")


def iter_close_pairs(points: np.ndarray, max_distance: int) -> Iterator[Edges]:
    """Yield all close pairs of distinct fingerprints, leaf by leaf. Overlapping branches may yield duplicate pairs."""
    stack = [points]
    while stack:
        points = stack.pop()
        if split := _find_best_split(points, max_distance, _LEAF_SIZE):
            stack += filter(len, split.branches(points))
            continue
        block_size = max(1, _COMPARISON_BATCH_SIZE // len(points))
        for start in range(0, len(points), block_size):
            tail = points[start:]
            rows, cols = np.divmod(
                np.flatnonzero(
                    np.bitwise_count(tail[:block_size, None] ^ tail) <= max_distance
                ),
                len(tail),
            )
            yield tail[rows[rows < cols]].view(np.int64), tail[cols[rows < cols]].view(
                np.int64
            )


def _find_best_split(
    points: np.ndarray, max_distance: int, leaf_size: int
) -> RadiusSplit | BitmaskSplit | None:
    """Return a split, or None for a leaf: too few fingerprints, or too densely clustered to prune enough pairs."""
    if len(points) <= leaf_size:
        return None
    return _split_by_radius(points, max_distance) or _split_by_bitmask(
        points, max_distance, leaf_size
    )


def _split_by_radius(points: np.ndarray, max_distance: int) -> RadiusSplit | None:
    """Return the cheapest split over a few vantage points and all radii, or None if it saves too few comparisons."""
    best_split = None
    best_cost = _MAX_SPLIT_COST_RATIO * len(points) ** 2
    for vantage in points[:: required_partition_count(len(points), _VANTAGE_TRIALS)]:
        cumulative_counts = np.cumsum(
            np.bincount(np.bitwise_count(points ^ vantage), minlength=65 + max_distance)
        )
        comparisons = (
            cumulative_counts[max_distance:] ** 2
            + (len(points) - cumulative_counts[:65]) ** 2
        )
        if comparisons.min() < best_cost:
            best_split = RadiusSplit(vantage, int(comparisons.argmin()), max_distance)
            best_cost = comparisons.min()
    return best_split


def _split_by_bitmask(
    points: np.ndarray, max_distance: int, leaf_size: int
) -> BitmaskSplit | None:
    """Assign bits to masks round-robin, highest variance first, so that all masks are similarly selective."""
    bits = np.uint64(1) << np.arange(64, dtype=np.uint64)
    bits = bits[
        np.argsort(
            [abs(2 * np.count_nonzero(points & bit) - len(points)) for bit in bits],
            kind="stable",
        )
    ]
    masks = np.array(
        [bits[start :: max_distance + 1].sum() for start in range(max_distance + 1)]
    )
    split = BitmaskSplit(
        masks,
        min(
            max(required_partition_count(2 * len(points), leaf_size), _FEWEST_CELLS),
            _MOST_CELLS,
        ),
    )
    comparisons = sum(len(branch) ** 2 for branch in split.branches(points))
    return split if comparisons < _MAX_SPLIT_COST_RATIO * len(points) ** 2 else None


def _build_routing_tree(
    sample: np.ndarray, max_distance: int, shard_ids: Iterator[int]
) -> Node | int:
    if split := _find_best_split(sample, max_distance, _SAMPLE_PER_SHARD):
        return Node(
            split,
            [
                _build_routing_tree(branch, max_distance, shard_ids)
                for branch in split.branches(sample)
            ],
        )
    return next(shard_ids)


def _route_to_shards(
    top: Node | int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        stack = [(top, _get_fingerprints(batch))]
        while stack:
            node, points = stack.pop()
            if not len(points):
                continue
            if isinstance(node, int):
                yield pa.record_batch(
                    {
                        "shard": np.full(len(points), node, "i4"),
                        "fingerprint": points.view(np.int64),
                    }
                )
            else:
                stack += zip(node.branches, node.split.branches(points))


def _get_fingerprints(rows: pa.Table | pa.RecordBatch) -> np.ndarray:
    return rows["fingerprint"].to_numpy().view(np.uint64)
