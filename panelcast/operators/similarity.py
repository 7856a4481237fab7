"""Exact search for highly correlated series, without materializing rejected pairs as rows.

Series are hash-partitioned into tiles of about ``TILE_SIZE``. Each tile pair is one shuffle group, scored by matrix
multiplication, so a task holds at most two tiles at a time regardless of the number of series.
"""

import math
from collections.abc import Callable, Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelcast.functions.statistics import DECIMALS
from panelcast.operators.joins import attach_aggregate
from panelcast.operators.partitions import task_count
from panelcast.operators.ranking import top_k_per_group
from panelcast.sources.workspace import checkpoint

TILE_SIZE = 2048
_COMPARISONS_PER_TASK = 2 * TILE_SIZE**2

# Takes a correlation matrix and yields the row indices, column indices and rounded values of the selected entries.
_Selector = Callable[[np.ndarray], Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]]

_ROUNDING_SCALE = 10.0**DECIMALS


def assign_tile(member: str, num_tiles: Column) -> Column:
    return F.pmod(F.xxhash64(member), num_tiles).cast("int")


def build_sparse_series(
    counts: DataFrame, keys: Sequence[str], period: str, value: str, span: range
) -> DataFrame:
    """Collect each key's positive counts within ``span`` into ``cells``, with their ``total`` and a ``varies`` flag.

    Periods without a row are treated as 0. ``varies`` is true if the series is not constant.
    """
    count = F.when(F.col(period).between(span.start, span.stop - 1), F.col(value))
    cell = F.when(
        count.isNotNull(),
        F.struct(F.col(period).alias("period"), F.col(value).alias("value")),
    )
    min_count = F.when(F.count(count) < len(span), 0).otherwise(F.min(count))
    return counts.groupBy(*keys).agg(
        F.collect_list(cell).alias("cells"),
        F.zeroifnull(F.sum(count)).alias("total"),
        (min_count < F.zeroifnull(F.max(count))).alias("varies"),
    )


def find_top_k_correlated(
    series: DataFrame,
    member: str,
    span: range,
    k: int,
    groups: Sequence[str] = (),
    tile_size: int = TILE_SIZE,
) -> DataFrame:
    """For each non-constant series, find the ``k`` others in its group with the highest signed correlation.

    Expects the output of :func:`build_sparse_series`. Returns the group and member columns with ``total``,
    ``candidate_cnt``, ``partner``, ``corr`` and ``rank``. Ties are broken by ascending partner.
    """
    candidates = _search_correlations(
        series, member, span, groups, partial(_select_top_k_per_row, k), tile_size
    )
    return top_k_per_group(
        candidates, [*groups, member], [F.desc("corr"), "partner"], k
    )


def find_correlated_pairs(
    series: DataFrame,
    member: str,
    span: range,
    at_least: float,
    tile_size: int = TILE_SIZE,
) -> DataFrame:
    """Find all pairs of series with ``corr >= at_least``.

    Expects the output of :func:`build_sparse_series`. Each pair is returned once, with the greater key as ``partner``.
    """
    pairs = _search_correlations(
        series, member, span, (), partial(_select_by_threshold, at_least), tile_size
    )
    return pairs.filter(F.col(member) < F.col("partner")).select(
        member, "partner", "corr"
    )


def _search_correlations(
    series: DataFrame,
    member: str,
    span: range,
    groups: Sequence[str],
    select: _Selector,
    tile_size: int,
) -> DataFrame:
    non_constant = checkpoint(
        series.filter("varies").select(*groups, member, "total", "cells")
    )
    candidate_counts = non_constant.groupBy(*groups).agg(
        (F.count("*") - 1).alias("candidate_cnt")
    )
    # The fixed overhead per series is roughly the cost of comparing it with a full tile.
    cost = (F.col("candidate_cnt") + 1.0) * F.greatest(
        "candidate_cnt", F.lit(tile_size)
    )
    max_candidates, comparisons = (
        candidate_counts.agg(F.max("candidate_cnt"), F.sum(cost)).fillna(0).first()
    )
    if groups:
        with_counts = attach_aggregate(non_constant, candidate_counts, groups)
    else:
        with_counts = non_constant.withColumn(
            "candidate_cnt", F.lit(max_candidates).cast("bigint")
        )

    tile_pair_key = [*groups, "low_tile", "high_tile"]
    carried = [*groups, member, "total", "candidate_cnt"]
    schema = with_counts.select(
        *carried, F.col(member).alias("partner"), F.lit(0.0).alias("corr")
    ).schema.toNullable()
    num_tiles = F.ceil((F.col("candidate_cnt") + 1) / tile_size).cast("int")
    return (
        with_counts.withColumn("tile", assign_tile(member, num_tiles))
        .withColumn("other_tile", F.explode(F.sequence(F.lit(0), num_tiles - 1)))
        .withColumns(
            {
                "low_tile": F.least("tile", "other_tile"),
                "high_tile": F.greatest("tile", "other_tile"),
            }
        )
        .repartition(
            task_count(series.sparkSession, comparisons / _COMPARISONS_PER_TASK),
            *tile_pair_key
        )
        .groupBy(*tile_pair_key)
        .applyInArrow(
            lambda tile_pair: _search_tile_pair(
                tile_pair, member, carried, len(span), select
            ),
            schema,
        )
    )


def _search_tile_pair(
    tile_pair: pa.Table,
    member: str,
    carried: list[str],
    period_cnt: int,
    select: _Selector,
) -> pa.Table:
    """Return each member's selected partners from the other tile, or from its own if the tile is paired with itself."""
    tile_pair = tile_pair.sort_by(member)
    vectors = _build_unit_vectors(tile_pair["cells"].combine_chunks(), period_cnt)
    tile = tile_pair["tile"].to_numpy()
    other_tile = tile_pair["other_tile"].to_numpy()

    matches = [(np.empty(0, int), np.empty(0, int), np.empty(0))]
    for target_tile in np.intersect1d(tile, other_tile):
        query_idx, candidate_idx = np.flatnonzero(
            other_tile == target_tile
        ), np.flatnonzero(tile == target_tile)
        scores = vectors[query_idx] @ vectors[candidate_idx].T
        if query_idx[0] == candidate_idx[0]:
            np.fill_diagonal(scores, -np.inf)
        matches += [
            (query_idx[rows], candidate_idx[columns], corr)
            for rows, columns, corr in select(scores)
        ]

    member_idx, partner_idx, corr = map(np.concatenate, zip(*matches))
    result = tile_pair.select(carried).take(member_idx)
    return result.append_column(
        "partner", tile_pair[member].take(partner_idx)
    ).append_column("corr", pa.array(corr))


def _build_unit_vectors(cells: pa.ListArray, period_cnt: int) -> np.ndarray:
    """Mean-center and L2-normalize the series so that their dot products equal their correlations.

    Periods in which every series is 0 are collapsed into one weighted column, so a long, sparse time range
    adds no overhead.
    """
    flat = cells.flatten()
    periods, columns = np.unique(flat.field("period").to_numpy(), return_inverse=True)
    vectors = np.zeros((len(cells), len(periods) + 1))
    vectors[cells.value_parent_indices().to_numpy(), columns] = flat.field(
        "value"
    ).to_numpy()
    vectors -= vectors.sum(axis=1, keepdims=True) / period_cnt
    vectors[:, -1] *= math.sqrt(period_cnt - len(periods))
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _select_top_k_per_row(
    k: int, scores: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield the top ``k`` rounded scores per row, one rank at a time, breaking ties by lowest column index."""
    for _ in range(k):
        row_max = scores.max(axis=1)
        corr = _round_scores(row_max)
        columns = (
            scores >= np.minimum(corr - 0.5 / _ROUNDING_SCALE, row_max)[:, None]
        ).argmax(axis=1)
        rows = np.flatnonzero(np.isfinite(row_max))
        scores[rows, columns[rows]] = -np.inf
        yield rows, columns[rows], corr[rows]


def _select_by_threshold(
    at_least: float, scores: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    corr = _round_scores(scores)
    rows, columns = np.nonzero(corr >= at_least)
    yield rows, columns, corr[rows, columns]


def _round_scores(scores: np.ndarray) -> np.ndarray:
    return np.floor(scores * _ROUNDING_SCALE + 0.5) / _ROUNDING_SCALE
