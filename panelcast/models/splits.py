"""Train/test splits: a deterministic random holdout and half-yearly walk-forward folds."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.sources.readers import create_local_dataframe

FOLD_LABEL_SCHEMA = "train_year int, train_month string, test_year int, test_month int"

_HASH_BUCKETS = 2**32

Number = Column | int


def is_training_row(keys: Sequence[str], fraction: float, seed: int) -> Column:
    """Return a predicate that is true with probability ``fraction``, based on a hash of the seed and the row's key.

    Unlike ``randomSplit``, this assigns a row to the same split regardless of partitioning or task retries.
    """
    return F.pmod(F.xxhash64(F.lit(seed), *keys), F.lit(_HASH_BUCKETS)) < int(
        fraction * _HASH_BUCKETS
    )


def with_half_year(df: DataFrame) -> DataFrame:
    """Add ``half``, a sequential half-year index derived from ``year`` and ``month``."""
    return df.withColumn("half", F.col("year") * 2 + (F.col("month") > 6).cast("int"))


def split_at_year(df: DataFrame, year: int) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Split the output of :func:`with_half_year` into the rows before, in and after ``year``."""
    half = F.col("half")
    first_half = 2 * year
    second_half = 2 * year + 1
    return (
        df.filter(half < first_half),
        df.filter(half.between(first_half, second_half)),
        df.filter(half > second_half),
    )


@dataclass(frozen=True)
class Fold:
    """A walk-forward fold that trains on one half-year and tests on the following month.

    Its predicates take ``half`` (see :func:`with_half_year`) and ``month`` as integers or columns. Column predicates
    enable partition pruning on a table partitioned by ``half``.
    """

    half: int

    @property
    def name(self) -> str:
        """The training half-year, such as ``2008-H1``."""
        return f"{self.half // 2}-H{self.half % 2 + 1}"

    @property
    def labels(self) -> dict[str, int | str]:
        """This fold's values for the ``FOLD_LABEL_SCHEMA`` columns."""
        year, is_second_half = divmod(self.half, 2)
        if is_second_half:
            return {
                "train_year": year,
                "train_month": "7-12",
                "test_year": year + 1,
                "test_month": 1,
            }
        return {
            "train_year": year,
            "train_month": "1-6",
            "test_year": year,
            "test_month": 7,
        }

    def trains_on(self, half: Number, month: Number) -> Column | bool:
        return (half == self.half) & (month >= 1) & (month <= 12)

    def comes_after(self, half: Number, month: Number) -> Column | bool:
        """Return whether the given month precedes the test month, and so falls in an expanding training window."""
        return (half <= self.half) | (
            (half == self.half + 1) & (month < self.labels["test_month"])
        )

    def tests_on(self, half: Number, month: Number) -> Column | bool:
        return (half == self.half + 1) & (month == self.labels["test_month"])


def half_year_folds(years: range) -> tuple[Fold, ...]:
    """Return two folds for each training year."""
    return tuple(Fold(half) for year in years for half in (2 * year, 2 * year + 1))


def build_fold_table(spark: SparkSession, folds: Sequence[Fold]) -> DataFrame:
    """Return one row per fold, with its ``fold`` number and the ``FOLD_LABEL_SCHEMA`` columns."""
    return create_local_dataframe(
        spark,
        ({"fold": fold.half, **fold.labels} for fold in folds),
        f"fold int, {FOLD_LABEL_SCHEMA}",
    )


def assign_folds(
    df: DataFrame, folds: Sequence[Fold], tests_only: bool = False
) -> DataFrame:
    """Emit each row once per ``fold`` that uses it for training or testing, as flagged by ``is_test``.

    ``df`` must have the ``half`` column added by :func:`with_half_year`.
    """
    is_test_month = F.col("month").isin(1, 7)
    train_fold = F.struct(F.col("half").alias("fold"), F.lit(False).alias("is_test"))
    test_fold = F.struct(
        F.when(is_test_month, F.col("half") - 1).alias("fold"),
        F.lit(True).alias("is_test"),
    )
    if tests_only:
        assigned_df = df.filter(is_test_month).select("*", F.inline(F.array(test_fold)))
    else:
        assigned_df = df.filter(F.col("month").between(1, 12)).select(
            "*", F.inline(F.array(train_fold, test_fold))
        )
    return assigned_df.filter(F.col("fold").isin([fold.half for fold in folds]))
