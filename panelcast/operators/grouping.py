"""Per-group counts and aggregates that tolerate data skew."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelcast.operators.joins import attach_aggregate


def count_by(
    rows: DataFrame, keys: Sequence[str | Column], count_col: str
) -> DataFrame:
    """Return the row count for each key in a column named ``count_col``."""
    return rows.groupBy(*keys).agg(F.count("*").alias(count_col))


def seasonal_profile(
    counts_df: DataFrame, bucket_cols: Sequence[str], value_col: str
) -> DataFrame:
    """Average the counts (one row per bucket and year) over only the years in which each bucket occurs.

    Returns the bucket columns with ``total_cnt``, ``year_cnt`` and ``avg_count``.
    """
    return (
        counts_df.groupBy(*bucket_cols)
        .agg(F.sum(value_col).alias("total_cnt"), F.count("*").alias("year_cnt"))
        .withColumn("avg_count", F.col("total_cnt") / F.col("year_cnt"))
    )


def with_group_totals(
    rows: DataFrame, groups: Sequence[str], **aggs: Column
) -> DataFrame:
    """Add group-level aggregates to each row using a join, since a window would process each group in a single task.

    ``rows`` is read twice, so it should be checkpointed. Group columns must not be null.
    """
    aggregate_df = rows.groupBy(*groups).agg(
        *(agg.alias(name) for name, agg in aggs.items())
    )
    return attach_aggregate(rows, aggregate_df, groups)
