"""Write Parquet tables, CSV and text reports. All writes run on executors, so they support any size and file system."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, DataFrameWriter

# Multiline CSV files are not splittable, so each one has to be read by a single task.
_MAX_ROWS_PER_CSV_FILE = 100_000


def write_parquet(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> None:
    """Overwrite the Parquet table at ``path`` with ``df``, without repartitioning."""
    _create_writer(df, "overwrite").parquet(
        path, partitionBy=list(partition_by) or None
    )


def write_table(
    df: DataFrame, path: str, partition_by: Sequence[str] = (), rebalance: bool = True
) -> DataFrame:
    """Overwrite the Parquet table at ``path`` and read it back.

    A partitioned table is rebalanced first: Spark splits skewed partitions across tasks and coalesces small ones,
    instead of every task opening a file in every partition. Disable ``rebalance`` when nearly all rows belong to a
    single partition anyway.
    """
    if partition_by and rebalance:
        df = df.hint("rebalance", *partition_by)
    write_parquet(df, path, partition_by)
    return df.sparkSession.read.schema(df.schema).parquet(path).selectExpr(*df.columns)


def write_csv(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Write CSV with a header, preserving quotes, line breaks and surrounding whitespace; ``mode`` may be ``append``.

    A task with many rows writes several files, each with its own header.
    """
    _create_writer(df, mode).option("maxRecordsPerFile", _MAX_ROWS_PER_CSV_FILE).csv(
        path,
        header=True,
        escape='"',
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
    )


def write_ordered_csv(
    df: DataFrame, path: str, order_by: Sequence[str | Column]
) -> None:
    """Overwrite ``path`` with a single sorted CSV file. Intended for fixed-size tables, such as one row per month."""
    write_csv(df.coalesce(1).sortWithinPartitions(*order_by), path)


def write_report(lines: DataFrame, path: str, order_by: Sequence[str]) -> None:
    """Overwrite the text report at ``path`` with the ``line`` column, sorted by the ``order_by`` columns.

    A long report spans several part files, which should be read in file name order.
    """
    _create_writer(lines.orderBy(*order_by).select("line"), "overwrite").text(path)


def _create_writer(df: DataFrame, mode: str) -> DataFrameWriter:
    # Reruns rely on an overwrite replacing every partition, and restarts rely on the _SUCCESS marker.
    return (
        df.write.mode(mode)
        .option("partitionOverwriteMode", "static")
        .option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "true")
    )
