"""Tuning thresholds set through the Spark configuration. They affect execution plans, never results."""

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class Setting:
    """An integer setting and its default."""

    key: str
    default: int

    def get(self, spark: SparkSession) -> int:
        """Return the session's configured value, or the default if unset."""
        return int(spark.conf.get(self.key, str(self.default)))


# Message files larger than this are split and read by multiple tasks.
SPLIT_BYTES = Setting("spark.plimsoll.splitBytes", 16 << 20)

# Minimum rows per slice when a group is split for sorting.
MIN_SLICE_ROWS = Setting("spark.plimsoll.minSliceRows", 8192)

# An as-of join uses more tasks than there are shuffle partitions if each would sort more rows than this on average.
MAX_SORTED_ROWS_PER_TASK = Setting("spark.plimsoll.maxSortedRowsPerTask", 250_000)

# A graph is contracted in parallel until it has at most this many edges.
MAX_EDGES_PER_TASK = Setting("spark.plimsoll.maxEdgesPerTask", 500_000)

# A track segment is simplified in parallel until it has at most this many position fixes.
MAX_FIXES_PER_TASK = Setting("spark.plimsoll.maxFixesPerTask", 200_000)

# Maximum in-memory size for broadcasting the weather grid or a vessel table. Larger tables are shuffled.
MAX_BROADCAST_BYTES = Setting("spark.plimsoll.maxBroadcastBytes", 128 << 20)

# Enriched messages are repartitioned by day before writing only if a task could span more days than this.
MAX_DAYS_PER_TASK = Setting("spark.plimsoll.maxDaysPerTask", 16)


@contextmanager
def overriding(spark: SparkSession, settings: dict[str, str]) -> Iterator[None]:
    """Temporarily override session settings, restoring the previous values on exit."""
    previous_settings = {key: spark.conf.get(key, None) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in previous_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
