"""Share driver heap memory between concurrent tree fits."""

import logging
from collections.abc import Iterator
from contextlib import contextmanager
from threading import Condition

from pyspark.sql import SparkSession

log = logging.getLogger(__name__)

# Estimated heap usage in bytes of Spark itself, each running fit and each tree node in training.
_RESERVED_BYTES = 2**29
_BYTES_PER_FIT = 2**26
_BYTES_PER_NODE = 1500


class HeapBudget:
    """A memory budget in bytes. Fits block until they can reserve memory and release it when done."""

    def __init__(self, size: int) -> None:
        self._size = self._free = size
        self._changed = Condition()

    @classmethod
    def of(cls, spark: SparkSession) -> "HeapBudget":
        """Create a budget from the driver JVM's maximum heap, less the memory reserved for Spark."""
        return cls(
            max(
                spark._jvm.java.lang.Runtime.getRuntime().maxMemory() - _RESERVED_BYTES,
                _BYTES_PER_FIT,
            )
        )

    @contextmanager
    def for_trees(self, num_trees: int, max_leaves: int) -> Iterator[None]:
        """Reserve worst-case memory for the trees. A fit that needs the whole budget runs alone."""
        required_bytes = _BYTES_PER_FIT + 2 * num_trees * max_leaves * _BYTES_PER_NODE
        if required_bytes > self._size:
            log.warning(
                "%d trees may need %d MiB; give the application more memory or grow fewer at once",
                num_trees,
                required_bytes >> 20,
            )
        acquired_bytes = min(required_bytes, self._size)
        with self._changed:
            self._changed.wait_for(lambda: self._free >= acquired_bytes)
            self._free -= acquired_bytes
        try:
            yield
        finally:
            with self._changed:
                self._free += acquired_bytes
                self._changed.notify_all()
