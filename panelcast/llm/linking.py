"""Cluster near-duplicates by finding connected components over groups of exact duplicates."""

from collections.abc import Iterable

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelcast.llm.frames import stage
from panelcast.operators.components import spanning_stars, with_components
from panelcast.operators.joins import hint_sort_merge

Edges = tuple[np.ndarray, np.ndarray]

_MAX_BUFFERED_EDGES = 500_000


def build_spanning_edges(edge_batches: Iterable[Edges]) -> Edges:
    """Reduce edges to at most one per node, preserving connected components without buffering the entire input."""
    buffer = [(np.empty(0, np.int64), np.empty(0, np.int64))]
    num_new_edges = 0
    for edges in edge_batches:
        buffer.append(edges)
        num_new_edges += len(edges[0])
        if num_new_edges >= _MAX_BUFFERED_EDGES:
            buffer = [spanning_stars(*map(np.concatenate, zip(*buffer)))]
            num_new_edges = 0
    return spanning_stars(*map(np.concatenate, zip(*buffer)))


def with_component_ids(
    duplicate_groups: DataFrame, node_column: str, edges: DataFrame, scratch_dir: str
) -> DataFrame:
    """Add ``component_id`` to each duplicate group: the minimum ``first_id`` in its connected component.

    ``edges`` holds staged pairs of values from the bigint ``node_column``. The result reads from ``scratch_dir``.
    """
    components = stage(
        with_components(duplicate_groups, node_column, edges), "connected", scratch_dir
    )
    component_ids = stage(
        components.groupBy("component").agg(F.min("first_id").alias("component_id")),
        "smallest",
        scratch_dir,
    )
    return components.join(hint_sort_merge(component_ids), "component").drop(
        "component"
    )
