"""Store intermediate results in the cluster's shared folder so that they survive executor loss."""

import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from panelcast.sources.filesystem import remove_own_folder

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

_local_folder: str | None = None


def set_local_folder(folder: str) -> None:
    """Name the folder for those local sessions of this process that leave ``spark.checkpoint.dir`` unset."""
    global _local_folder
    _local_folder = folder


def get_shared_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``.

    Only a local session may leave the setting out. It then uses the folder that its program gave to
    :func:`use_local_folder`, or else one in its warehouse.
    """
    sc = spark.sparkContext
    folder = spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    if folder is None:
        if not re.fullmatch(r"local(\[.*\])?", sc.master):
            raise ValueError(
                f"Set {SHARED_FOLDER_SETTING} to a folder that every executor can reach."
            )
        folder = (
            _local_folder or f"{spark.conf.get('spark.sql.warehouse.dir')}/_scratch"
        )
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(folder)
    return folder


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly materialize ``rows`` and truncate the lineage, for results reused by several downstream steps."""
    get_shared_folder(rows.sparkSession)
    return rows.checkpoint()


def new_temp_path(spark: SparkSession, label: str) -> str:
    """Return a unique path in the shared folder."""
    return (
        f"{get_shared_folder(spark).rstrip('/')}/panelcast/{label}-{uuid.uuid4().hex}"
    )


@contextmanager
def scratch_folder(spark: SparkSession, label: str) -> Iterator[str]:
    """Yield a path from :func:`new_temp_path` and delete it on exit."""
    folder = new_temp_path(spark, label)
    try:
        yield folder
    finally:
        remove_own_folder(spark, folder)
