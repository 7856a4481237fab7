"""Window calculations over ordered sequences that may be too long for a single task.

A sequence has at most one row per 32-bit position. It is split into segments of ``SEGMENT_LENGTH`` positions,
so both the rows per window partition and the segments per sequence are bounded by ``SEGMENT_LENGTH``.
"""

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SEGMENT_LENGTH = 2**16


class RangeAggregate(NamedTuple):
    """An aggregate over the range frame from ``first`` to ``last``, relative to the current row's position."""

    aggregate: Column
    first: int
    last: int


def with_range_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    position: str,
    aggregates: Mapping[str, RangeAggregate],
    segment_length: int = SEGMENT_LENGTH,
) -> DataFrame:
    """Add rolling aggregates over a range of positions around each row.

    Rows near a segment boundary are replicated to every segment whose window frames can include them. The
    replicas are dropped after aggregation.
    """
    look_back = max(0, *(-spec.first for spec in aggregates.values()))
    look_ahead = max(0, *(spec.last for spec in aggregates.values()))

    def get_segment_id(offset: int) -> Column:
        return F.floor((F.col("_at") + offset) / segment_length)

    window = Window.partitionBy(*keys, "_segment").orderBy("_at")
    agg_cols = {
        name: spec.aggregate.over(window.rangeBetween(spec.first, spec.last))
        for name, spec in aggregates.items()
    }
    return (
        df.withColumn("_at", F.col(position).cast("bigint"))
        .withColumn(
            "_segment",
            F.explode(
                F.sequence(get_segment_id(-look_ahead), get_segment_id(look_back))
            ),
        )
        .withColumns(agg_cols)
        .filter(F.col("_segment") == get_segment_id(0))
        .drop("_at", "_segment")
    )


def path_summaries(
    df: DataFrame,
    keys: Sequence[str],
    position: str,
    value: str,
    segment_length: int = SEGMENT_LENGTH,
) -> DataFrame:
    """Compute ``length``, ``final``, ``low``, ``high``, ``peak_at`` and ``drawdown`` for each sequence.

    ``peak_at`` is the first position of the maximum value. ``drawdown`` is the largest peak-to-trough decline:
    either within a segment, or from the maximum of all preceding segments to a segment's minimum.
    """
    segment_window = Window.partitionBy(*keys, "_segment").orderBy(position)
    drawdown = F.max(value).over(
        segment_window.rowsBetween(Window.unboundedPreceding, 0)
    ) - F.col(value)
    segment_stats = (
        df.withColumn("_segment", F.floor(F.col(position) / segment_length))
        .withColumn("_fall", drawdown)
        .groupBy(*keys, "_segment")
        .agg(
            F.count("*").alias("length"),
            F.max_by(value, position).alias("final"),
            F.min(value).alias("low"),
            F.max(value).alias("high"),
            F.min(F.struct(-F.col(value), position)).alias("peak"),
            F.max("_fall").alias("drawdown"),
        )
    )
    prior_window = (
        Window.partitionBy(*keys)
        .orderBy("_segment")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        segment_stats.withColumn(
            "drawdown",
            F.greatest("drawdown", F.max("high").over(prior_window) - F.col("low")),
        )
        .groupBy(*keys)
        .agg(
            F.sum("length").alias("length"),
            F.max_by("final", "_segment").alias("final"),
            F.min("low").alias("low"),
            F.max("high").alias("high"),
            F.min("peak")[position].alias("peak_at"),
            F.max("drawdown").alias("drawdown"),
        )
    )
