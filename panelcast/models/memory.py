"""Limit concurrent model fits to the executors' available storage memory.

A tree learner scans its cached rows once per tree level. Concurrent fits that evict each other's cached rows must
reread them from disk on every scan, which is slower than running sequentially.
"""

from collections.abc import Iterator
from contextlib import contextmanager
from threading import Condition

from pyspark.sql import SparkSession

_reservations: list[int] = []
_released = Condition()


def cache_room(spark: SparkSession) -> int:
    """Return the bytes of storage memory on the current executors that sorts and joins cannot evict."""
    sizes = sorted(
        info.totalOnHeapStorageMemory()
        for info in spark._jsc.sc().statusTracker().getExecutorInfos()
    )
    # One entry is the driver, which runs tasks only when there are no other executors. It may be the largest.
    return int(
        sum(sizes[:-1] or sizes)
        * float(spark.conf.get("spark.memory.storageFraction", "0.5"))
    )


@contextmanager
def reserved_cache(spark: SparkSession, size: int) -> Iterator[None]:
    """Block until ``size`` bytes of cache can be reserved. A request that exceeds the total capacity runs alone."""
    with _released:
        _released.wait_for(
            lambda: not _reservations or sum(_reservations) + size <= cache_room(spark)
        )
        _reservations.append(size)
    try:
        yield
    finally:
        with _released:
            _reservations.remove(size)
            _released.notify_all()
