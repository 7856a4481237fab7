"""Exact top-k inner-product search, evaluated score-at-a-time over impact-ordered postings (Anh and Moffat, 2006).

Each dimension has a posting list of all vectors, split into segments of equal *impact*: the component's magnitude,
quantised to seven bits. A query accumulates segments in descending order of impact times query weight. The score error
from unread segments and quantisation has an upper bound, so the query terminates early once that bound prunes all but
a few candidates. The remaining candidates are rescored exactly.

Spark partitions the vectors into shards and the queries into blocks, searches every (block, shard) pair, and merges
the results.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelcast.llm.arrays import enumerate_counts
from panelcast.llm.frames import hash_partition_id, required_partition_count, stage
from panelcast.operators.partitions import task_count
from panelcast.operators.ranking import top_k_per_group
from panelcast.session import available_cores

_IMPACT_BITS = 7
_LEVELS = 1 << _IMPACT_BITS
# Check for early termination each time the segment contribution threshold drops by this factor.
_DESCENT_STEP = 4
# Rescoring this fraction of a shard exactly is cheaper than scanning more postings.
_RESCORE_FRACTION = 1 / 16
# Indexing a shard costs about as much as running this many queries.
_MIN_QUERIES = 32
# Inner products of vectors below this squared norm always fit in 64 bits.
_MAX_SQUARED_NORM = 9.2e18


def to_fixed_point(vector: str | Column, scale: float) -> Column:
    """Convert each component ``x`` to ``floor(scale * x)``.

    Returns null if the vector is null, has a null or non-finite component, or has a norm that could overflow a score.
    """
    scaled = F.transform(vector, lambda value: value.cast("double") * scale)
    return F.when(
        _has_bounded_norm(scaled), F.transform(scaled, lambda value: F.floor(value))
    )


def top_inner_products(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    id_column: str = "vec_id",
    vector_column: str = "vector",
    shard_rows: int = 16_384,
    block_rows: int = 16_384,
) -> DataFrame:
    """Return the top ``k`` candidates by inner product for each query, as ``(query_id, rank, vec_id, score)``.

    Both inputs hold integer vectors, such as those from :func:`to_fixed_point`. A query never matches its own id. Ties
    go to the smaller id, and a query with fewer than ``k`` candidates returns them all. Shorter vectors are zero-padded.
    Rows are dropped if their id, vector or any component is null, or if their scores could overflow. Rows are
    deduplicated by id, keeping the lexicographically smallest vector.
    """
    if k < 1:
        raise ValueError("k must be at least 1.")
    queries = stage(
        _deduplicate_by_id(queries, id_column, vector_column), "search-queries"
    )
    candidates = stage(
        _deduplicate_by_id(candidates, id_column, vector_column), "search-candidates"
    )
    num_queries = queries.count()
    num_shards = required_partition_count(candidates.count(), shard_rows)
    # All candidates are replicated to every block, so add extra blocks only to use otherwise idle cores.
    blocks_to_fill_cores = required_partition_count(
        available_cores(candidates.sparkSession), num_shards
    )
    num_blocks = max(
        required_partition_count(num_queries, block_rows),
        min(blocks_to_fill_cores, required_partition_count(num_queries, _MIN_QUERIES)),
    )

    def search_group(table: pa.Table) -> pa.Table:
        return _search_shard(table, k)

    hits = (
        _partition_and_replicate(queries, "block", num_blocks, "shard", num_shards)
        .withColumn("is_query", F.lit(True))
        .unionByName(
            _partition_and_replicate(
                candidates, "shard", num_shards, "block", num_blocks
            ).withColumn("is_query", F.lit(False))
        )
        .repartition(
            task_count(candidates.sparkSession, 4 * num_blocks * num_shards),
            "block",
            "shard",
        )
        .groupBy("block", "shard")
        .applyInArrow(search_group, "query_id bigint, vec_id bigint, score bigint")
    )
    ranked = top_k_per_group(hits, ["query_id"], [F.desc("score"), "vec_id"], k)
    return ranked.select("query_id", "rank", "vec_id", "score")


class ImpactIndex:
    """An impact-ordered inverted index over the rows of an integer matrix."""

    def __init__(self, vectors: np.ndarray):
        self._vectors = vectors
        self._unit = 1 << max(0, int(np.abs(vectors).max()).bit_length() - _IMPACT_BITS)
        levels = (np.abs(vectors.T) // self._unit).astype(np.int8, order="C")
        self._postings = np.argsort(-levels, axis=1, kind="stable")
        self._impacts = np.take_along_axis(
            levels * np.sign(vectors.T).astype(np.int8), self._postings, axis=1
        )
        # For each posting list, the end offset of the segments at or above each impact level.
        self._ends = np.array(
            [
                np.bincount(row, minlength=_LEVELS + 1)[::-1].cumsum()[::-1]
                for row in levels
            ]
        )
        self._top_levels = levels.max(axis=1).astype(np.int64)
        self.postings_read = 0

    def search(self, query: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the top ``k`` row indices and their scores, highest score first. Ties go to the lower index."""
        num_rows = len(self._vectors)
        query_dims = np.flatnonzero(query)
        k = min(k, num_rows)
        weights = np.abs(query[query_dims]).astype(float)
        partial_scores = np.zeros(num_rows, np.int64)
        read_offsets = np.zeros(len(query_dims), np.int64)
        threshold = (weights * self._top_levels[query_dims]).max(initial=0)
        while True:
            threshold /= _DESCENT_STEP
            min_levels = np.clip(
                np.ceil(threshold / weights), 1, self._top_levels[query_dims] + 1
            ).astype(np.int64)
            ends = self._ends[query_dims, min_levels]
            for dim, start, end in zip(
                query_dims.tolist(), read_offsets.tolist(), ends.tolist()
            ):
                np.add.at(
                    partial_scores,
                    self._postings[dim, start:end],
                    query[dim] * self._impacts[dim, start:end],
                )
            read_offsets = ends

            # Each component's error is less than the lowest level scanned, whether or not its posting was read.
            max_error = sum(
                map(
                    int.__mul__,
                    np.abs(query[query_dims]).tolist(),
                    (min_levels * self._unit - 1).tolist(),
                )
            )
            top_k_lower_bound = int(
                (self._vectors[np.argpartition(partial_scores, -k)[-k:]] @ query).min()
            )
            candidates = np.flatnonzero(
                partial_scores >= (top_k_lower_bound - max_error) // self._unit
            )
            if (
                len(candidates) <= max(k, _RESCORE_FRACTION * num_rows)
                or (min_levels == 1).all()
            ):
                break
        self.postings_read += int(read_offsets.sum())
        scores = self._vectors[candidates] @ query
        top_k = np.argsort(-scores, kind="stable")[:k]
        return candidates[top_k], scores[top_k]


def _has_bounded_norm(vector: str | Column) -> Column:
    """Check that the squared norm is below the overflow limit. Never true if a component is null or non-finite."""
    return (
        F.aggregate(vector, F.lit(0.0), lambda acc, value: acc + F.pow(value, 2))
        < _MAX_SQUARED_NORM
    )


def _deduplicate_by_id(df: DataFrame, id_column: str, vector_column: str) -> DataFrame:
    vector = F.col(vector_column).cast("array<bigint>")
    vectors = df.select(
        F.col(id_column).cast("bigint").alias("id"), vector.alias("vector")
    )
    min_valid_vector = F.min(F.when(_has_bounded_norm("vector"), F.col("vector")))
    return vectors.groupBy("id").agg(min_valid_vector.alias("vector")).dropna()


def _partition_and_replicate(
    df: DataFrame,
    partition_column: str,
    num_partitions: int,
    replica_column: str,
    num_replicas: int,
) -> DataFrame:
    """Assign each row a hash partition by id, then replicate it once per partition of the other input."""
    partitioned = df.withColumn(
        partition_column, hash_partition_id(num_partitions, "id")
    )
    return partitioned.withColumn(
        replica_column, F.explode(F.sequence(F.lit(0), F.lit(num_replicas - 1)))
    )


def _search_shard(table: pa.Table, k: int) -> pa.Table:
    table = table.sort_by("id")
    vector_array = table["vector"].combine_chunks()
    lengths = vector_array.value_lengths().to_numpy()
    vectors = np.zeros((len(lengths), max(1, lengths.max())), np.int64)
    vectors[enumerate_counts(lengths)] = vector_array.flatten().to_numpy()
    ids = table["id"].to_numpy()
    is_query = table["is_query"].to_numpy()

    hits = []
    if not is_query.all():
        index = ImpactIndex(vectors[~is_query])
        candidate_ids = ids[~is_query]
        for query_id, query in zip(ids[is_query], vectors[is_query]):
            hit_indices, scores = index.search(query, k + 1)
            hits += [
                (query_id, *hit)
                for hit in zip(candidate_ids[hit_indices], scores)
                if hit[0] != query_id
            ][:k]
    return pa.table(
        list(np.array(hits, np.int64).reshape(-1, 3).T.copy()),
        ["query_id", "vec_id", "score"],
    )
