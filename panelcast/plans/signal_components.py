"""PCA of the trading signals, which are so highly correlated that a few components explain nearly all the variance."""

from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.catalog import job, query
from panelcast.functions.parsing import parse_numbers
from panelcast.functions.statistics import dot
from panelcast.operators.comoments import compute_comoments
from panelcast.operators.projection import drop_null_rows, with_columns_once
from panelcast.sources.readers import create_local_dataframe, read_table
from panelcast.sources.schemas import SIGNALS, TRADE_BARS
from panelcast.sources.workspace import new_temp_path, scratch_folder
from panelcast.sources.writers import write_parquet, write_table

_COMPONENTS_SCHEMA = "component int, row_cnt bigint, variance_share double, cumulative_share double, loadings array<double>"
_SHARE_DECIMALS = 6


class Components(NamedTuple):
    """A fitted PCA: the signal ``means``, ``variances`` in descending order, and one ``loadings`` row per component."""

    row_cnt: int
    means: np.ndarray
    variances: np.ndarray
    loadings: np.ndarray

    def needed_for(self, variance_share: float) -> int:
        """Return the minimum number of components that explain ``variance_share``, or 0 if there is no variance."""
        preceding_variance = np.cumsum(self.variances) - self.variances
        return int(
            np.count_nonzero(preceding_variance < variance_share * self.variances.sum())
        )


def parse_valid_signals(bars: DataFrame) -> DataFrame:
    """Parse the signals into the array ``signals``, dropping bars with a null field or an unparseable signal."""
    parsed = with_columns_once(
        drop_null_rows(bars, TRADE_BARS.columns), signals=parse_numbers(SIGNALS)
    )
    valid_bars = parsed.filter(~F.exists("signals", lambda value: value.isNull()))
    return valid_bars.select("trade_id", "bar_num", "time_stamp", "signals")


def fit_principal_components(rows: DataFrame) -> Components:
    """Fit PCA by eigendecomposition of the covariance matrix of ``signals``, computed in a single pass.

    Returns no components for fewer than two rows. Each component's sign makes its largest-magnitude loading positive.
    """
    moments = compute_comoments(rows, F.col("signals")).first()
    if moments is None or moments.row_cnt < 2:
        return Components(0, np.empty(0), np.empty(0), np.empty((0, 0)))
    signal_cnt = len(moments.means)
    variances, eigenvectors = np.linalg.eigh(
        np.reshape(moments.products, (signal_cnt, signal_cnt)) / (moments.row_cnt - 1)
    )
    eigenvectors *= np.sign(
        eigenvectors[np.abs(eigenvectors).argmax(axis=0), range(signal_cnt)]
    )
    return Components(
        moments.row_cnt,
        np.array(moments.means),
        np.maximum(variances[::-1], 0),
        eigenvectors.T[::-1],
    )


def project_onto_components(
    rows: DataFrame, components: Components, component_cnt: int
) -> DataFrame:
    """Replace ``signals`` with ``scores``, their projection onto the first ``component_cnt`` components."""
    means = F.lit(components.means.tolist()).cast("array<double>")
    loadings = F.lit(components.loadings[:component_cnt].tolist()).cast(
        "array<array<double>>"
    )
    centered = with_columns_once(
        rows, signals=F.zip_with("signals", means, lambda value, mean: value - mean)
    )
    return centered.withColumn(
        "scores", F.transform(loadings, lambda row: dot(row, F.col("signals")))
    ).drop("signals")


@job
def reduce_signals(
    spark: SparkSession,
    bars_path: str,
    output_path: str,
    input_format: str | None = None,
    variance_percent: int = 99,
) -> DataFrame:
    """Write the PCA ``means``, ``components`` and per-bar ``scores``, truncated to explain ``variance_percent``."""
    with scratch_folder(spark, "signals") as staging_dir:
        rows = write_table(
            parse_valid_signals(read_table(spark, bars_path, TRADE_BARS, input_format)),
            staging_dir,
        )
        pca = fit_principal_components(rows)
        write_parquet(
            project_onto_components(rows, pca, pca.needed_for(variance_percent / 100)),
            f"{output_path}/scores",
        )

    means = [{"signal": name, "mean": mean} for name, mean in zip(SIGNALS, pca.means)]
    write_parquet(
        create_local_dataframe(spark, means, "signal string, mean double").coalesce(1),
        f"{output_path}/means",
    )

    def compute_variance_share(variance: float) -> float | None:
        return (
            round(variance / pca.variances.sum(), _SHARE_DECIMALS)
            if pca.variances.any()
            else None
        )

    components = [
        {
            "component": component_num,
            "row_cnt": pca.row_cnt,
            "variance_share": compute_variance_share(variance),
            "cumulative_share": compute_variance_share(
                pca.variances[:component_num].sum()
            ),
            "loadings": loadings,
        }
        for component_num, (variance, loadings) in enumerate(
            zip(pca.variances, pca.loadings), start=1
        )
    ]
    return write_table(
        create_local_dataframe(spark, components, _COMPONENTS_SCHEMA).coalesce(1),
        f"{output_path}/components",
    )


@query
def bar_signal_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Principal components of the 28 signals, with the explained variance ratio of each."""
    return reduce_signals(
        spark, TRADE_BARS.path(data_dir), new_temp_path(spark, "signal-components")
    )
