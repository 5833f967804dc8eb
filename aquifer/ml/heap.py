"""Driver heap budgeting for models that are built concurrently."""

from collections.abc import Iterator
from contextlib import contextmanager
from threading import Condition

from pyspark.sql import SparkSession

from aquifer.settings import MAX_CONCURRENT_ACTIONS

# Driver heap reserved for Spark itself.
RESERVED_BYTES = 256 * 1024 * 1024


def spare_heap(spark: SparkSession) -> int:
    """Return the driver heap available to models, in bytes."""
    return spark._jvm.java.lang.Runtime.getRuntime().maxMemory() - RESERVED_BYTES


class HeapBudget:
    """A fraction of the available driver heap allotted to one type of work, shared across threads and jobs."""

    def __init__(self, share: float) -> None:
        self._share = share
        self._taken = []
        self._released = Condition()

    @contextmanager
    def reserve(self, spark: SparkSession, n_bytes: int) -> Iterator[None]:
        """Reserve ``n_bytes``, blocking until they are free and under ``MAX_CONCURRENT_ACTIONS`` reservations exist.

        A request larger than the entire budget runs alone.
        """
        max_bytes = self._share * spare_heap(spark)
        max_active = MAX_CONCURRENT_ACTIONS.read(spark)
        active = self._taken
        with self._released:
            self._released.wait_for(
                lambda: not active
                or (len(active) < max_active and sum(active) + n_bytes <= max_bytes)
            )
            active.append(n_bytes)
        try:
            yield
        finally:
            with self._released:
                active.remove(n_bytes)
                self._released.notify_all()
