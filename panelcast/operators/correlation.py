"""Exhaustive Pearson correlations: all-pairs correlation of short series, and lagged cross-correlation."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelcast.functions.statistics import pearson, round_statistic
from panelcast.operators.joins import hint_sort_merge
from panelcast.operators.partitions import task_count
from panelcast.operators.similarity import assign_tile
from panelcast.sources.workspace import checkpoint


def pair_correlations(
    df: DataFrame,
    member_col: str,
    series_col: str,
    period_cnt: int,
    sort_key: Column,
    tile_size: int = 1024,
) -> DataFrame:
    """Return ``(member_a, member_b, corr)`` for every pair of members, with ``member_a`` first by ``sort_key``.

    ``series_col`` is a short array of ``period_cnt`` values. Constant series are excluded, as their correlation is
    undefined. The output size is quadratic, so use :mod:`panelcast.operators.similarity` unless every pair is needed.
    The series are bucketed into tiles and each pair of tiles is joined once, which balances the work across tasks.
    """
    periods = range(period_cnt)
    values = [f"CAST({series_col}[{period}] AS DOUBLE)" for period in periods]
    # Scale deviations from the mean by the series length, so they stay exact for integer values.
    total = " + ".join(values)
    deviations = [
        F.expr(f"{period_cnt} * {values[period]} - ({total}) AS d{period}")
        for period in periods
    ]
    centred_df = checkpoint(
        df.filter(F.array_min(series_col) < F.array_max(series_col))
        .select(F.col(member_col).alias("member"), sort_key.alias("place"), *deviations)
        .withColumn(
            "spread", F.expr(" + ".join(f"d{period} * d{period}" for period in periods))
        )
    )
    tile_cnt = max(1, math.ceil(centred_df.count() / tile_size))
    partition_cnt = task_count(df.sparkSession, tile_cnt * (tile_cnt + 1) / 2)
    tile = assign_tile("member", F.lit(tile_cnt))

    def build_join_side(alias: str, other_alias: str, other_tiles: Column) -> DataFrame:
        columns = F.struct(*centred_df.columns), tile, F.explode(other_tiles)
        side_df = centred_df.select(*columns).toDF(
            alias, f"tile_{alias}", f"tile_{other_alias}"
        )
        return side_df.repartition(partition_cnt, "tile_a", "tile_b")

    dot_product = " + ".join(f"a.d{period} * b.d{period}" for period in periods)
    return (
        build_join_side("a", "b", F.sequence(tile, F.lit(tile_cnt - 1)))
        .join(
            hint_sort_merge(build_join_side("b", "a", F.sequence(F.lit(0), tile))),
            ["tile_a", "tile_b"],
        )
        .filter("tile_a < tile_b OR a.place < b.place")
        .select(
            F.expr("if(a.place < b.place, a.member, b.member) AS member_a"),
            F.expr("if(a.place < b.place, b.member, a.member) AS member_b"),
            round_statistic(
                F.expr(f"({dot_product}) / sqrt(a.spread * b.spread)")
            ).alias("corr"),
        )
    )


def shifted_correlations(
    df: DataFrame,
    keys: Sequence[str],
    leading_col: str,
    lagging_col: str,
    shifts: range,
) -> DataFrame:
    """Correlate the arrays ``leading_col[t]`` and ``lagging_col[t + shift]`` for each key and ``shift``.

    ``pair_cnt`` is the number of overlapping positions. ``corr`` is null if either series is constant over the overlap.
    """
    shift = F.col("shift")
    overlap = F.greatest(
        F.least(F.size(leading_col), F.size(lagging_col) - shift), F.lit(0)
    )
    pairs = F.arrays_zip(
        F.slice(leading_col, 1, overlap).alias("x"),
        F.slice(lagging_col, shift + 1, overlap).alias("y"),
    )
    return (
        df.withColumn(
            "shift",
            F.explode(
                F.sequence(F.lit(shifts[0]), F.lit(shifts[-1]), F.lit(shifts.step))
            ),
        )
        .select(*keys, "shift", F.inline_outer(pairs))
        .groupBy(*keys, "shift")
        .agg(
            F.count("x").alias("pair_cnt"),
            round_statistic(pearson(F.col("x"), F.col("y"))).alias("corr"),
        )
    )
