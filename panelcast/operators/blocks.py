"""Summary statistics over fixed-size blocks of a numbered sequence.

Summaries are built in two steps. :func:`block_totals` computes partial aggregates that can be merged in any order,
so the same code supports batch jobs, stateful streaming and incrementally stored totals.
:func:`summarize_closed_blocks` then converts the totals into the final statistics.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelcast.functions.statistics import to_fixed_point_parts, from_fixed_point_parts
from panelcast.operators.joins import hint_sort_merge

SUMMARY_COLUMNS = ("p_last", "p_mean", "p_min", "p_max")

_ENDING_PREFIX = "ending_"


def block_index(position: Column, block_size: int) -> Column:
    """Return the index of the block containing ``position``.

    Positions 1 to ``block_size`` form block 0. The division truncates toward zero, so position 0 is also in block 0.
    """
    return ((position.cast("bigint") - 1) / block_size).cast("int")


def block_totals(
    df: DataFrame,
    keys: Sequence[str],
    position_col: str,
    value_col: str,
    block_size: int,
    extra_aggs: Sequence[Column] = (),
) -> DataFrame:
    """Compute mergeable partial aggregates per key and ``block_index``, along with any ``extra_aggs``."""
    value = F.col(value_col)
    position = F.col(position_col)
    units, remainder = to_fixed_point_parts(value)
    # A max over (position, value) structs would force a sort-based aggregation, so use a separate max for each offset
    # at which a closed block can end. Only blocks with index <= 0 can end before the last offset.
    offset = f"{position_col} - ({position_col} - 1L) DIV {block_size} * {block_size}"
    end_conditions = [
        f"{position_col} < {block_size} AND {offset} = {i}" for i in range(block_size)
    ] + [f"{offset} = {block_size}"]
    return df.groupBy(
        *keys, block_index(position, block_size).alias("block_index")
    ).agg(
        F.count("*").alias("row_cnt"),
        F.bool_or(position % block_size == 0).alias("closed"),
        *(
            F.expr(f"max(if({cond}, {value_col}, NULL)) AS {_ENDING_PREFIX}{i}")
            for i, cond in enumerate(end_conditions)
        ),
        F.sum(units).alias("units"),
        F.sum(remainder).alias("remainder"),
        F.min(value).alias("p_min"),
        F.max(value).alias("p_max"),
        *extra_aggs,
    )


def combine_block_totals(totals_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge :func:`block_totals` results computed over disjoint subsets of the rows."""
    return totals_df.groupBy(*keys, "block_index").agg(
        *(F.sum(name).alias(name) for name in ("row_cnt", "units", "remainder")),
        *(
            F.max(name).alias(name)
            for name in ("closed", *_ending_columns(totals_df), "p_max")
        ),
        F.min("p_min").alias("p_min"),
    )


def summarize_closed_blocks(totals_df: DataFrame) -> DataFrame:
    """Return ``row_cnt`` and the ``SUMMARY_COLUMNS`` for blocks that contain a position divisible by the block size.

    ``p_last`` is the value at the highest position, with ties broken by the greatest value. An integer-valued mean is
    exact, regardless of row order.
    """
    mean = from_fixed_point_parts(F.col("units"), F.col("remainder")) / F.col("row_cnt")
    return (
        totals_df.filter("closed")
        .withColumns(
            {
                "p_last": F.coalesce(*reversed(_ending_columns(totals_df))),
                "p_mean": mean,
            }
        )
        .drop("closed", "units", "remainder", *_ending_columns(totals_df))
    )


def attach_previous_block(
    df: DataFrame, summaries_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Left-join each row to the summary of the block preceding its ``block_index``, with nulls if there is none.

    The join key includes the block, so a long sequence is distributed across all tasks. If duplicate positions skew
    one block, adaptive query execution splits its partition.
    """
    previous_df = summaries_df.select(
        *keys, (F.col("block_index") + 1).alias("block_index"), *SUMMARY_COLUMNS
    )
    return df.join(hint_sort_merge(previous_df), [*keys, "block_index"], "left")


def _ending_columns(totals_df: DataFrame) -> list[str]:
    return [name for name in totals_df.columns if name.startswith(_ENDING_PREFIX)]
