"""Hadoop file system operations that Spark's readers and writers do not provide."""

from pyspark.sql import SparkSession

_SUCCESS_MARKER = "_SUCCESS"


def is_file(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.isFile(hadoop_path)


def is_write_complete(spark: SparkSession, folder: str) -> bool:
    """Check whether ``folder`` contains the ``_SUCCESS`` marker of a completed Spark write."""
    return is_file(spark, f"{folder}/{_SUCCESS_MARKER}")


def list_child_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names of the direct children of ``folder``, or an empty list if it does not exist."""
    fs, hadoop_path = _resolve_hadoop_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def find_first_data_file(spark: SparkSession, path: str) -> str | None:
    """Return the name of the first data file found at or under ``path`` (which may be a glob), or None."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    for match in fs.globStatus(hadoop_path) or []:
        root = match.getPath().toString()
        files = fs.listFiles(match.getPath(), True)
        while files.hasNext():
            file = files.next().getPath()
            parts = file.toString().removeprefix(root).split("/")
            if not any(part.startswith(("_", ".")) for part in parts):
                return file.getName()
    return None


def get_size_in_bytes(spark: SparkSession, folder: str) -> int:
    fs, hadoop_path = _resolve_hadoop_path(spark, folder)
    return fs.getContentSummary(hadoop_path).getLength()


def compute_listing_digest(spark: SparkSession, path: str) -> str:
    """Hash the recursive listing of ``path`` to detect added, removed or rewritten data files without opening them."""
    files = spark.read.format("binaryFile").load(path, recursiveFileLookup=True)
    return str(
        files.selectExpr(
            "hex(bit_xor(xxhash64(path, length, modificationTime)))"
        ).first()[0]
    )


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return ``path`` as a fully qualified URI, resolved against Spark's default file system and working directory."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.makeQualified(hadoop_path).toUri().toASCIIString()


def remove_own_folder(spark: SparkSession, folder: str) -> None:
    """Recursively delete ``folder``. Only use this on a folder that the caller named and wrote in the current run."""
    fs, hadoop_path = _resolve_hadoop_path(spark, folder)
    fs.delete(hadoop_path, True)


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
