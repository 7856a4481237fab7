"""Deduplicate a change feed that may contain late, duplicate or out-of-order records."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelcast.operators.joins import hint_sort_merge


def latest_per_key(
    changes_df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the latest row for each key according to ``order_by``.

    Partial aggregation means each task shuffles one row per key, however many changes that key has.
    """
    payload = F.struct(*(name for name in changes_df.columns if name not in keys))
    latest_df = changes_df.groupBy(*keys).agg(
        F.max_by(payload, F.struct(*order_by)).alias("_latest")
    )
    return latest_df.select(*keys, "_latest.*")


def unapplied_changes(
    changes_df: DataFrame,
    applied_df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
) -> DataFrame:
    """Return the latest change per key, unless ``applied_df`` (one row per key) has the same or a later version."""
    versions_df = hint_sort_merge(
        applied_df.select(*keys, F.struct(*order_by).alias("_applied"))
    )
    is_newer = F.col("_applied").isNull() | (F.struct(*order_by) > F.col("_applied"))
    return (
        latest_per_key(changes_df, keys, order_by)
        .join(versions_df, list(keys), "left")
        .filter(is_newer)
        .drop("_applied")
    )
