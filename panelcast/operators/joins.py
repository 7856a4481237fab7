"""Join strategy selection based on actual row counts.

Spark chooses a strategy from an estimate: compressed file size, scaled by nominal column widths. After parsing, that
estimate can be 100x too low, causing Spark to broadcast a join side that grows with the data.
"""

from collections.abc import Callable, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelcast.sources.workspace import checkpoint

# For narrow rows, the default limit produces a hash table of about 100 MB.
BROADCAST_ROWS_SETTING = "spark.panelcast.maxBroadcastRows"
_DEFAULT_BROADCAST_ROWS = 2_000_000

_MAX_KEY_RANGES = 32

KeyFilter = Callable[[DataFrame], DataFrame]


def hint_sort_merge(df: DataFrame) -> DataFrame:
    """Hint a sort-merge join, which can spill to disk and lets Spark split skewed partitions."""
    return df.hint("merge")


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Count a narrow DataFrame and broadcast it if within the row limit; otherwise apply :func:`hint_sort_merge`."""
    max_rows = int(
        df.sparkSession.conf.get(BROADCAST_ROWS_SETTING, str(_DEFAULT_BROADCAST_ROWS))
    )
    return F.broadcast(df) if df.count() <= max_rows else hint_sort_merge(df)


def attach_aggregate(
    df: DataFrame, aggregate_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Left-join an aggregate grouped by ``keys``, without sending all rows of a skewed key to one task.

    A small aggregate is broadcast. For a large one, Spark splits the skewed partitions of ``df``, but only if there is
    no aggregation between the other side's shuffle and the join, which the checkpoint ensures.
    """
    return df.join(broadcast_if_small(checkpoint(aggregate_df)), list(keys), "left")


def build_key_filter(keys_df: DataFrame) -> KeyFilter:
    """Build a semi-join filter that keeps the rows matching ``keys_df``, without a shuffle if the key set is small.

    The first key column must be an integer. A few tight range predicates on it are pushed down to the scan, so files
    sorted by that column are mostly skipped. An outlier key adds its own range instead of widening another.
    """
    first_key = F.col(keys_df.columns[0])
    min_key, max_key = keys_df.agg(F.min(first_key), F.max(first_key)).first()
    bucket_width = 1 if min_key is None else (max_key - min_key) // _MAX_KEY_RANGES + 1
    key_ranges = (
        keys_df.groupBy(F.floor(first_key / bucket_width))
        .agg(F.min(first_key), F.max(first_key))
        .collect()
    )
    in_key_ranges = reduce(
        or_,
        (first_key.between(start, end) for _, start, end in sorted(key_ranges)),
        F.lit(False),
    )
    lookup_df = broadcast_if_small(keys_df)
    return (
        lambda df: df.filter(in_key_ranges)
        .join(lookup_df, keys_df.columns, "left_semi")
        .select(*df.columns)
    )
