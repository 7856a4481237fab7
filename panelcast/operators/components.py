"""Connected components of a graph with 64-bit integer node IDs.

Implements the alternating large-star and small-star steps of Kiveris et al., "Connected Components in
MapReduce and Beyond" (2014). They never increase the edge count, and shorten paths by a constant factor per
iteration. Each iteration also contracts the components within each partition, so most graphs converge in one pass.
"""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelcast.operators.grouping import with_group_totals
from panelcast.operators.joins import attach_aggregate, hint_sort_merge
from panelcast.sources.workspace import checkpoint

# Approximate limit on the edges a task contracts at once, which takes about 200 MB.
_MAX_EDGES_IN_MEMORY = 2_000_000


def with_components(
    nodes_df: DataFrame, node_col: str, edges_df: DataFrame
) -> DataFrame:
    """Add ``component``, the smallest node ID reachable through ``edges_df`` (two node ID columns).

    An isolated node is its own component.
    """
    contracted_df = _contract_within_partitions(
        edges_df.select(
            F.greatest(*edges_df.columns).alias("child"),
            F.least(*edges_df.columns).alias("parent"),
        )
    )
    while not _has_converged(contracted_df):
        contracted_df = _contract_within_partitions(
            _small_star(_large_star(contracted_df))
        )
    roots_df = contracted_df.select(
        F.col("child").alias(node_col), F.col("parent").alias("component")
    )
    return nodes_df.join(hint_sort_merge(roots_df), node_col, "left").withColumn(
        "component", F.coalesce("component", node_col)
    )


def _large_star(edges_df: DataFrame) -> DataFrame:
    """Reconnect each child to its parent's smallest parent, if there is one."""
    min_parents_df = edges_df.groupBy(F.col("child").alias("parent")).agg(
        F.min("parent").alias("smallest")
    )
    joined_df = attach_aggregate(edges_df, min_parents_df, ["parent"])
    return joined_df.select("child", F.coalesce("smallest", "parent").alias("parent"))


def _small_star(edges_df: DataFrame) -> DataFrame:
    """Keep only each child's smallest parent, and connect its other parents to that one."""
    new_child = F.when(F.col("parent") == F.col("smallest"), F.col("child")).otherwise(
        F.col("parent")
    )
    joined_df = with_group_totals(edges_df, ["child"], smallest=F.min("parent"))
    return joined_df.select(new_child.alias("child"), F.col("smallest").alias("parent"))


def _has_converged(edges_df: DataFrame) -> bool:
    """Return whether every child has exactly one edge, and so points directly to its component's smallest node."""
    endpoints_df = edges_df.select(
        F.posexplode(F.array("parent", "child")).alias("is_child", "node")
    )
    degrees_df = endpoints_df.groupBy("node").agg(
        F.max("is_child").alias("is_child"), F.count("*").alias("link_cnt")
    )
    return degrees_df.filter("is_child = 1 AND link_cnt > 1").isEmpty()


def _contract_within_partitions(edges_df: DataFrame) -> DataFrame:
    """Contract each partition's edges into star graphs. Range partitioning co-locates nodes with nearby IDs."""
    partitioned_df = edges_df.repartitionByRange("child", "parent")
    return checkpoint(
        partitioned_df.mapInArrow(_partition_to_stars, "child bigint, parent bigint")
    )


def _partition_to_stars(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    buffer, edge_cnt = [], 0
    for batch in batches:
        buffer.append(batch)
        edge_cnt += batch.num_rows
        if edge_cnt >= _MAX_EDGES_IN_MEMORY:
            yield _to_stars(pa.Table.from_batches(buffer))
            buffer, edge_cnt = [], 0
    if buffer:
        yield _to_stars(pa.Table.from_batches(buffer))


def _to_stars(edges: pa.Table) -> pa.RecordBatch:
    child, parent = spanning_stars(
        edges["child"].to_numpy(), edges["parent"].to_numpy()
    )
    return pa.record_batch({"child": child, "parent": parent})


def spanning_stars(src: np.ndarray, dst: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Connect each node to the smallest node in its component, preserving the components with the fewest edges."""
    nodes, node_indices = np.unique(
        np.concatenate([src, dst]).astype(np.int64), return_inverse=True
    )
    left, right = np.split(node_indices, 2)
    root = np.arange(len(nodes))
    while (left != right).any():
        np.minimum.at(root, np.maximum(left, right), np.minimum(left, right))
        while ((next_root := root[root]) != root).any():
            root = next_root
        left, right = root[left], root[right]
    is_child = nodes != nodes[root]
    return nodes[is_child], nodes[root][is_child]
