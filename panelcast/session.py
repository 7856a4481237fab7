"""SparkSession helpers: session creation, temporary config overrides and concurrent job submission."""

from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

PARALLELISM_SETTING = "spark.panelcast.parallelism"
_DEFAULT_PARALLELISM = 8

_SESSION_DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Capturing the Python call site of every expression doubles the time it takes to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # A single session does not need an isolated class loader, which would slow down compilation of every plan.
    "spark.sql.artifact.isolation.enabled": "false",
}


def get_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session, with ``settings`` overriding the defaults. The library works with any session."""
    builder = SparkSession.builder.appName("panelcast").config(
        map={**_SESSION_DEFAULTS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


@contextmanager
def temporary_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily override SQL settings, restoring the original values on exit."""
    original_settings = {name: spark.conf.get(name, None) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in original_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def available_cores(spark: SparkSession) -> int:
    return spark.sparkContext.defaultParallelism


def map_concurrently(
    spark: SparkSession, func: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Apply ``func``, which submits Spark jobs, to ``items`` in a thread pool and return results in input order.

    Fitting a model runs a sequence of short jobs and leaves most of the cluster idle between them, so other fits can
    use that capacity. ``spark.panelcast.parallelism`` limits concurrency, and therefore how many training sets are
    cached at once. The threads inherit the caller's job group and scheduler pool.
    """
    items = list(items)
    num_threads = max(
        1,
        min(
            len(items),
            int(spark.conf.get(PARALLELISM_SETTING, str(_DEFAULT_PARALLELISM))),
        ),
    )
    pool = ThreadPoolExecutor(num_threads)
    try:
        futures = [
            pool.submit(inheritable_thread_target(spark)(func), item) for item in items
        ]
        return [future.result() for future in futures]
    finally:
        pool.shutdown(cancel_futures=True)
