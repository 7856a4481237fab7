"""Single-pass means and co-moments: the sufficient statistics for a correlation matrix or a linear regression."""

from collections.abc import Iterable, Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_SCHEMA = "group int, row_cnt bigint, means array<double>, products array<double>"

# Tree aggregation: partial results are first merged in this many branches, so no single task receives them all.
_MERGE_BRANCHES = 256


class _Moments(NamedTuple):
    row_cnt: int
    means: np.ndarray
    products: np.ndarray


def compute_comoments(
    df: DataFrame, values: Column, group: Column | None = None
) -> DataFrame:
    """Compute ``row_cnt``, ``means`` and ``products`` of the array column ``values`` for each integer ``group``.

    ``products`` is the flattened co-moment matrix: the summed products of deviations from the means. The arrays
    must have equal length and no nulls. Each task aggregates its rows with matrix products and emits one row per
    group. The products of a constant column are exactly 0.
    """
    group = F.lit(0) if group is None else group
    values_df = df.select(
        group.cast("int").alias("group"), values.cast("array<double>").alias("values")
    )
    return (
        values_df.mapInArrow(_reduce_partition, _SCHEMA)
        .withColumn("branch", F.spark_partition_id() % _MERGE_BRANCHES)
        .groupBy("group", "branch")
        .applyInArrow(_merge_partials, _SCHEMA)
        .groupBy("group")
        .applyInArrow(_merge_partials, _SCHEMA)
    )


def _reduce_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    totals: dict[int, _Moments] = {}
    for batch in batches:
        groups = batch["group"].to_numpy()
        matrix = batch["values"].flatten().to_numpy().reshape(len(groups), -1)
        for group in np.unique(groups).tolist():
            moments = _compute_moments(matrix[groups == group])
            totals[group] = (
                _merge_moments(totals[group], moments) if group in totals else moments
            )
    for group, moments in totals.items():
        yield _as_batch(group, moments)


def _merge_partials(partials: pa.Table) -> pa.Table:
    moments = map(_Moments, *(partials[name].to_numpy() for name in _Moments._fields))
    return pa.Table.from_batches(
        [_as_batch(partials["group"][0].as_py(), reduce(_merge_moments, moments))]
    )


def _compute_moments(matrix: np.ndarray) -> _Moments:
    shifted = matrix - matrix[0]
    shifted_means = shifted.mean(axis=0)
    deviations = shifted - shifted_means
    return _Moments(
        len(matrix), matrix[0] + shifted_means, (deviations.T @ deviations).ravel()
    )


def _merge_moments(left: _Moments, right: _Moments) -> _Moments:
    """Merge moments with the pairwise update of Chan, Golub and LeVeque (1979), numerically stable for large means."""
    row_cnt = left.row_cnt + right.row_cnt
    delta = right.means - left.means
    right_weight = right.row_cnt / row_cnt
    products = (
        left.products
        + right.products
        + np.outer(delta, delta).ravel() * (left.row_cnt * right_weight)
    )
    return _Moments(row_cnt, left.means + delta * right_weight, products)


def _as_batch(group: int, moments: _Moments) -> pa.RecordBatch:
    columns = {name: [value] for name, value in moments._asdict().items()}
    return pa.record_batch({"group": pa.array([group], pa.int32()), **columns})
