"""DataFrame helpers shared by the corpus operators."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelcast.session import temporary_settings
from panelcast.sources.workspace import new_temp_path

# Words are delimited by ASCII whitespace: space and the control characters from tab to carriage return.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"
WHITESPACE_PATTERN = r"[\x20\x09-\x0D]+"

_STAGING_SETTINGS = {
    # Once a table is written, its upstream shuffle files are no longer needed, even after executor loss.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.execution.arrow.maxBytesPerBatch": "8m",
}


def stage(df: DataFrame, name: str, scratch_dir: str | None = None) -> DataFrame:
    """Materialize ``df`` as Parquet in shared storage and return a DataFrame that reads it back.

    Pass the operator's ``scratch_dir`` for intermediate tables. Without it, the table outlives the operator, so a
    DataFrame returned to the caller can still read it.
    """
    spark = df.sparkSession
    path = f"{scratch_dir}/{name}" if scratch_dir else new_temp_path(spark, name)
    with temporary_settings(spark, _STAGING_SETTINGS):
        df.write.parquet(path, compression="zstd")
    return spark.read.schema(df.schema).parquet(path)


def unused_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column in ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def utf8(text: str | Column) -> Column:
    """Encode text as UTF-8 bytes, treating null as empty."""
    return F.coalesce(text, F.lit("")).cast("binary")


def word_count(text: str | Column) -> Column:
    """Count the words in a text, returning 0 for null."""
    return F.regexp_count(F.coalesce(text, F.lit("")), F.lit(WORD_PATTERN)).cast(
        "bigint"
    )


def is_finite_vector(vector: str | Column) -> Column:
    """Check that all components are finite. NaN fails the comparison because Spark orders it above infinity."""
    return F.coalesce(
        F.forall(vector, lambda value: F.abs(value) < math.inf), F.lit(False)
    )


def required_partition_count(total_size: float | None, partition_size: int) -> int:
    """Return the number of partitions of at most ``partition_size`` needed for ``total_size``, with a minimum of 1."""
    return max(1, math.ceil((total_size or 0) / partition_size))


def hash_partition_id(num_partitions: int | Column, *keys: str | Column) -> Column:
    """Return a partition id below ``num_partitions``. It depends only on the keys, so it is stable across retries."""
    return F.pmod(F.xxhash64(*keys), F.lit(num_partitions)).cast("int")
