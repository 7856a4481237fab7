"""Exact near-duplicate search over embeddings, using int8 dot products and a quantisation error bound.

A unit vector ``u`` is quantised as ``s * q``, with ``q`` in int8 and a residual of known norm ``e``. By Cauchy-Schwarz,
the cosine similarity of two vectors is at most ``s1 * s2 * (q1 . q2) + e1 + e2 + e1 * e2``. Only pairs whose bound
reaches the threshold are recomputed in double precision, so there are no false negatives or false positives.

Each label's vectors are partitioned into tiles, and each tile pair is one unit of work. Compute and shuffle costs are
quadratic in the number of distinct vectors per label but evenly distributed. Vector pairs are never materialized as rows.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelcast.llm.frames import is_finite_vector, hash_partition_id, stage
from panelcast.llm.linking import Edges, build_spanning_edges, with_component_ids
from panelcast.llm.shards import make_records
from panelcast.operators.joins import broadcast_if_small, hint_sort_merge
from panelcast.operators.partitions import task_count
from panelcast.sources.workspace import scratch_folder

# Tiles of high-dimensional vectors get fewer rows, to stay under 40 MB.
_TILE_COMPONENTS = 1 << 22
_MAX_BATCH_ELEMENTS = 1 << 20
# Well above the rounding error of a bound computed in single precision.
_ROUNDING_MARGIN = 1e-5


class QuantisedVectors(NamedTuple):
    """Unit vectors quantised as int8 ``codes`` times a ``scale``, with each residual's norm in ``error``."""

    codes: np.ndarray
    scale: np.ndarray
    error: np.ndarray


def find_near_duplicate_vectors(
    embeddings: DataFrame,
    threshold: float = 0.98,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    label_column: str | None = "label",
    tile_rows: int = 16_384,
) -> DataFrame:
    """Link vectors with the same label whose cosine similarity is at least ``threshold``.

    Returns, for each input row: ``vec_id``; ``n_links``, the number of other rows directly linked to it;
    ``component_id``, the smallest id in its connected component; and ``kept``, whether that id equals ``vec_id``.

    Without a ``label_column`` all vectors are compared. A row has no links if its label is null, or its vector is
    null, empty, zero, or has a null or non-finite element. Vectors of different dimensions are not compared. Identical
    vectors are always linked and are searched only once. Duplicate rows are linked to each other, and a row with a null
    id can be linked but is never kept.
    """
    label = F.col(label_column) if label_column else F.lit(0)
    vector = F.col(vector_column).cast("array<double>")
    vectors = embeddings.select(id_column, label, vector).toDF(
        "vec_id", "label", "vector"
    )
    is_valid = (
        F.col("label").isNotNull()
        & is_finite_vector("vector")
        & F.exists("vector", lambda value: value != 0)
    )

    with scratch_folder(embeddings.sparkSession, "embedding-dedup") as scratch_dir:
        grouped = vectors.filter(is_valid).groupBy("label", "vector")
        distinct_vectors = grouped.agg(
            F.min("vec_id").alias("first_id"), F.count("*").alias("copies")
        )
        nodes = stage(
            distinct_vectors.withColumn("node", F.monotonically_increasing_id()),
            "classes",
            scratch_dir,
        )
        matches = stage(
            _search_tiles(nodes, threshold, tile_rows, scratch_dir),
            "findings",
            scratch_dir,
        )
        degrees = matches.groupBy("node").agg(F.sum("linked_rows").alias("linked_rows"))
        edges = matches.filter(F.col("parent") != F.col("node")).select(
            "node", "parent"
        )
        components = with_component_ids(
            nodes.select("node", "first_id"), "node", edges, scratch_dir
        )
        n_links = F.col("copies") - 1 + F.coalesce("linked_rows", F.lit(0))
        node_stats = nodes.join(hint_sort_merge(degrees), "node", "left").join(
            hint_sort_merge(components), "node"
        )
        node_stats = node_stats.select(
            "label", "vector", n_links.alias("n_links"), "component_id"
        )
        linked_vectors = stage(
            node_stats.filter(F.col("n_links") > 0), "linked-vectors"
        )

    component_id = F.coalesce("component_id", "vec_id")
    return vectors.join(
        hint_sort_merge(linked_vectors), ["label", "vector"], "left"
    ).select(
        "vec_id",
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
        component_id.alias("component_id"),
        F.coalesce(component_id == F.col("vec_id"), F.lit(False)).alias("kept"),
    )


def quantise(vectors: np.ndarray) -> QuantisedVectors:
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    scale = (np.abs(unit_vectors).max(axis=1) / 127).astype(np.float32)
    codes = np.rint(unit_vectors / scale[:, None])
    error = np.linalg.norm(unit_vectors - codes * scale[:, None], axis=1)
    return QuantisedVectors(codes.astype(np.int8), scale, error.astype(np.float32))


def cosine_upper_bounds(left: QuantisedVectors, right: QuantisedVectors) -> np.ndarray:
    """Return an upper bound on the cosine similarity of every pair."""
    # NumPy has no fast integer matrix multiplication, but floats represent these integer sums exactly.
    exact_dtype = np.float32 if left.codes.shape[1] * 127**2 < 1 << 24 else np.float64
    upper_bounds = left.codes.astype(exact_dtype) @ right.codes.astype(exact_dtype).T
    upper_bounds *= left.scale[:, None] * right.scale
    upper_bounds += (1 + left.error[:, None]) * (1 + right.error) - (
        1 - _ROUNDING_MARGIN
    )
    return upper_bounds


def _search_tiles(
    nodes: DataFrame, threshold: float, tile_rows: int, scratch_dir: str
) -> DataFrame:
    """For each tile pair, return one row per matched node, with its linked row count and a parent in its component."""
    nodes = nodes.withColumn("width", F.size("vector"))
    tile_count = F.ceil(
        F.count("*") / F.least(F.lit(tile_rows), _TILE_COMPONENTS / F.col("width"))
    )
    group_sizes = nodes.groupBy("label", "width").agg(
        tile_count.cast("int").alias("tile_cnt")
    )
    groups = stage(
        group_sizes.withColumn("group", F.monotonically_increasing_id()),
        "groups",
        scratch_dir,
    )
    tile_pair_count = (
        groups.agg(F.sum(F.col("tile_cnt") / 2 * (F.col("tile_cnt") + 1))).first()[0]
        or 0
    )

    def compare_tile_pair(tiles: pa.Table) -> pa.Table:
        dtype = _tile_dtype(tiles["width"][0].as_py())
        return _compare_tiles(
            [np.frombuffer(tile, dtype) for tile in tiles["members"].to_pylist()],
            threshold,
        )

    tile_pair_keys = ["group", "low", "high"]
    return (
        nodes.join(broadcast_if_small(groups), ["label", "width"])
        .select("group", "width", "tile_cnt", "node", "copies", "vector")
        .withColumn("tile", hash_partition_id(F.col("tile_cnt"), "node"))
        .groupBy("group", "tile")
        .applyInArrow(
            _pack_tile,
            "group bigint, width int, tile_cnt int, tile int, members binary",
        )
        .withColumn("partner", F.explode(F.sequence(F.lit(0), F.col("tile_cnt") - 1)))
        .withColumns(
            {"low": F.least("tile", "partner"), "high": F.greatest("tile", "partner")}
        )
        .repartition(task_count(nodes.sparkSession, tile_pair_count), *tile_pair_keys)
        .groupBy(*tile_pair_keys)
        .applyInArrow(
            compare_tile_pair, "node bigint, linked_rows bigint, parent bigint"
        )
    )


def _tile_dtype(dim: int) -> np.dtype:
    exact_fields = [
        ("node", "i8"),
        ("copies", "i8"),
        ("norm", "f8"),
        ("vector", "f8", (dim,)),
    ]
    return np.dtype(
        [*exact_fields, ("scale", "f4"), ("error", "f4"), ("codes", "i1", (dim,))],
        align=True,
    )


def _pack_tile(rows: pa.Table) -> pa.Table:
    vectors = (
        rows["vector"].combine_chunks().flatten().to_numpy().reshape(rows.num_rows, -1)
    )
    # Scaling by a power of two preserves cosine similarity and avoids overflow when squaring extreme values.
    vectors = np.ldexp(
        vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1]
    )
    records = make_records(
        _tile_dtype(vectors.shape[1]),
        node=rows["node"].to_numpy(),
        copies=rows["copies"].to_numpy(),
        norm=np.linalg.norm(vectors, axis=1),
        vector=vectors,
        **quantise(vectors)._asdict(),
    )
    tile_metadata = rows.select(["group", "width", "tile_cnt", "tile"]).slice(0, 1)
    return tile_metadata.append_column("members", pa.array([records.tobytes()]))


def _compare_tiles(tiles: list[np.ndarray], threshold: float) -> pa.Table:
    """Compare two tiles, or a single tile with itself."""
    records = np.concatenate(tiles)
    linked_rows = np.zeros(len(records), np.int64)

    def verify_and_count_edges() -> Iterator[Edges]:
        for left, right in _iter_candidate_pairs(records, len(tiles[0]), threshold):
            dot_products = np.einsum(
                "ij,ij->i", records["vector"][left], records["vector"][right]
            )
            is_match = (
                dot_products / (records["norm"][left] * records["norm"][right])
                >= threshold
            )
            left, right = left[is_match], right[is_match]
            np.add.at(linked_rows, left, records["copies"][right])
            np.add.at(linked_rows, right, records["copies"][left])
            yield left, right

    children, roots = build_spanning_edges(verify_and_count_edges())
    parents = records["node"].copy()
    parents[children] = records["node"][roots]
    matches = pa.table(
        {"node": records["node"].copy(), "linked_rows": linked_rows, "parent": parents}
    )
    return matches.filter(linked_rows > 0)


def _iter_candidate_pairs(
    records: np.ndarray, first_tile_rows: int, threshold: float
) -> Iterator[Edges]:
    """Yield size-limited batches of index pairs whose cosine upper bound reaches the threshold."""
    quantised = [
        np.ascontiguousarray(records[name]) for name in QuantisedVectors._fields
    ]
    block_rows, pairs_per_batch = (
        max(1, _MAX_BATCH_ELEMENTS // size) for size in records["codes"].shape
    )
    for block_start in range(0, first_tile_rows, block_rows):
        left_slice = slice(block_start, min(block_start + block_rows, first_tile_rows))
        right_slice = slice(
            first_tile_rows if first_tile_rows < len(records) else block_start, None
        )
        upper_bounds = cosine_upper_bounds(
            *(
                QuantisedVectors(*(field[row_slice] for field in quantised))
                for row_slice in (left_slice, right_slice)
            )
        )
        rows, columns = np.divmod(
            np.flatnonzero(upper_bounds >= threshold), upper_bounds.shape[1]
        )
        pairs = np.stack([rows + left_slice.start, columns + right_slice.start])
        pairs = pairs[:, pairs[0] < pairs[1]]
        for offset in range(0, pairs.shape[1], pairs_per_batch):
            yield tuple(pairs[:, offset : offset + pairs_per_batch])
