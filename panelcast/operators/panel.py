"""Panels: counts with one row per series and period, where periods are consecutive integers.

Everything here works on counts that are already aggregated. A series is therefore never longer than the
calendar, however many raw rows it stands for.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def period_span(counts: DataFrame, period: str) -> range:
    """Every period from the first to the last that occurs. This runs a job, so pass checkpointed counts."""
    first, last = counts.agg(F.min(period), F.max(period)).first()
    return range(0) if first is None else range(first, last + 1)


def zero_filled_series(
    counts: DataFrame,
    keys: Sequence[str],
    period: str,
    value: str,
    span: range,
    name: str = "series",
) -> DataFrame:
    """One array per key, with a count for every period of ``span`` and 0 where the key has none.

    A key whose rows all lie outside the span, or have no period, gets an array of zeros. The gaps are filled
    inside the array, so no grid of keys and periods has to be built and joined.
    """
    in_span = F.col(period).between(span.start, span.stop - 1)
    cell = F.struct(
        (F.col(period) - span.start).alias("at"), F.col(value).alias("value")
    )
    sparse = counts.groupBy(*keys).agg(
        F.sort_array(F.collect_list(F.when(in_span, cell))).alias("_cells")
    )

    def zeros_between(cell_index: Column, stop: Column) -> Column:
        filled_to = F.coalesce(F.get("_cells", cell_index)["at"], F.lit(-1))
        return F.array_repeat(F.lit(0).cast("bigint"), stop - filled_to - 1)

    runs = F.transform(
        "_cells", lambda c, i: F.array_append(zeros_between(i - 1, c["at"]), c["value"])
    )
    tail = zeros_between(F.size("_cells") - 1, F.lit(len(span)))
    return sparse.select(*keys, F.concat(F.flatten(runs), tail).alias(name))


def densify(
    counts: DataFrame, keys: Sequence[str], period: str, value: str, span: range
) -> DataFrame:
    """One row for every key and period of ``span``, with 0 where ``counts`` has none."""
    cells = zero_filled_series(counts, keys, period, value, span).select(
        *keys, F.posexplode("series")
    )
    return cells.select(
        *keys, (F.col("pos") + span.start).alias(period), F.col("col").alias(value)
    )


def period_vectors(
    panel: DataFrame, member: str, period: str, value: str, order: Column
) -> DataFrame:
    """Per period, the aligned arrays ``members`` and ``values`` of a dense panel, sorted by ``order``.

    An array has one element per member, which suits areas or categories, but not keys that grow with the data.
    """
    cells = F.sort_array(F.collect_list(F.struct(order.alias("_order"), member, value)))
    return panel.groupBy(period).agg(
        cells[member].alias("members"), cells[value].alias("values")
    )


def lag_names(lags: int) -> list[str]:
    return [f"lag{step}" for step in range(1, lags + 1)]


def add_lags_and_target(
    panel: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    value: str,
    lags: int,
    target: str,
    horizon: int = 1,
) -> DataFrame:
    """Add ``lag1``... with the values of a series' earlier rows, and ``target``, the value ``horizon`` rows on.

    Steps count rows. Apply :func:`densify` first to make them count periods.
    """
    series = Window.partitionBy(*keys).orderBy(*order)
    earlier = {
        name: F.lag(value, step).over(series)
        for step, name in enumerate(lag_names(lags), start=1)
    }
    return panel.withColumns({**earlier, target: F.lead(value, horizon).over(series)})
