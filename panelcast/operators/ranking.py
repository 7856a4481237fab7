"""Top-k selection and row numbering. Sort keys must define a total order so results do not depend on partitioning."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelcast.sources.workspace import checkpoint

Order = Sequence[str | Column]


def top_k(df: DataFrame, order_by: Order, k: int) -> DataFrame:
    """Return the top ``k`` rows with a 1-based ``rank``. Each task emits only its local top ``k``."""
    top_rows = (
        df.orderBy(*order_by).limit(k).coalesce(1).sortWithinPartitions(*order_by)
    )
    return top_rows.withColumn(
        "rank", (F.monotonically_increasing_id() + 1).cast("int")
    )


def top_k_per_group(
    df: DataFrame, groups: Sequence[str], order_by: Order, k: int
) -> DataFrame:
    """Return the top ``k`` rows of each group with a 1-based ``rank``.

    Spark also applies the limit before the shuffle, so a skewed group is not sent to a single task in full.
    """
    rank = F.row_number().over(Window.partitionBy(*groups).orderBy(*order_by))
    return df.withColumn("rank", rank).filter(F.col("rank") <= k)


def number_rows(df: DataFrame, order_by: Order, output_col: str) -> DataFrame:
    """Add a global 1-based row number as a bigint column, without shuffling all rows to a single partition.

    Rows are range-partitioned, sorted and numbered within each partition, then offset using per-partition row
    counts. The checkpoint keeps the sampled range boundaries stable between the two steps.
    """
    sorted_df = checkpoint(
        df.orderBy(*order_by).withColumns(
            {"_part": F.spark_partition_id(), "_id": F.monotonically_increasing_id()}
        )
    )
    partition_stats = (
        sorted_df.groupBy("_part").agg(F.count("*"), F.max("_id")).collect()
    )
    offsets, cumulative_cnt = {}, 0
    for partition_id, row_cnt, max_id in sorted(partition_stats):
        cumulative_cnt += row_cnt
        offsets[partition_id] = cumulative_cnt - max_id
    offsets_sql = ", ".join(
        f"{offsets.get(partition_id, 0)}L"
        for partition_id in range(max(offsets, default=0) + 1)
    )
    return sorted_df.select(
        *df.columns, F.expr(f"_id + get(array({offsets_sql}), _part)").alias(output_col)
    )
