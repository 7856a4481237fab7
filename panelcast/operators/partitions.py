"""Partition sizing for compute-intensive work on small inputs.

Spark sizes partitions by compressed bytes, so work with a high per-row cost would otherwise run as a few long tasks.
"""

import math

from pyspark.sql import DataFrame, SparkSession

from panelcast.session import available_cores

_TASKS_PER_CORE = 4


def task_count(spark: SparkSession, desired_tasks: float) -> int:
    """Return the desired task count, capped at the larger of a few tasks per core and the shuffle partition count."""
    max_tasks = max(
        _TASKS_PER_CORE * available_cores(spark),
        int(spark.conf.get("spark.sql.shuffle.partitions")),
    )
    return max(1, min(math.ceil(desired_tasks), max_tasks))


def is_underpartitioned(df: DataFrame, num_tasks: int) -> bool:
    """Check whether stored data, such as a compressed file or small table, has at most ``num_tasks / 2`` partitions."""
    return num_tasks >= 2 and num_tasks >= 2 * df.rdd.getNumPartitions()
