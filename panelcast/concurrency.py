"""Parallelism helpers: run independent Spark actions concurrently and repartition small inputs."""

from collections.abc import Callable, Hashable, Iterable
from concurrent.futures import ThreadPoolExecutor
from functools import partial
from threading import Lock

from pyspark import inheritable_thread_target
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

# Spark's file splits are at least 4 MB, so an input below this size gets very few tasks.
SMALL_INPUT_BYTES = 16 * 1024**2
# Partitions smaller than this are not worth the task overhead.
MIN_BYTES_PER_TASK = 16 * 1024


class SharedResults:
    """Thread-safe cache. The first caller computes a result while other callers block."""

    def __init__(self) -> None:
        self._results, self._making = {}, Lock()

    def get(self, key: Hashable, compute: Callable):
        """Return the cached result for ``key``, calling ``compute`` on a cache miss."""
        with self._making:
            if key not in self._results:
                self._results[key] = compute()
            return self._results[key]


def spread(df: DataFrame) -> DataFrame:
    """Repartition a small input evenly across cores before expensive per-row work.

    A few compressed megabytes can hold a million rows and still be read by one task. Larger inputs
    are returned unchanged. Parquet rows are hash-partitioned by row index, which distributes
    duplicates and is deterministic on retry, without the sort that round-robin partitioning needs.
    """
    size_bytes = df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    n_partitions = min(
        df.sparkSession.sparkContext.defaultParallelism,
        size_bytes // MIN_BYTES_PER_TASK,
    )
    if n_partitions < 2 or size_bytes >= SMALL_INPUT_BYTES:
        return df
    try:
        return df.repartition(n_partitions, df.metadataColumn("_metadata")["row_index"])
    except AnalysisException:
        return df.repartition(n_partitions)


def run_concurrently(
    spark: SparkSession, *actions: Callable, at_once: int | None = None
) -> list:
    """Run the actions in up to ``at_once`` threads and return their results in input order.

    On failure, running actions finish, pending ones are cancelled and the error is re-raised.
    """
    pool = ThreadPoolExecutor(at_once or max(len(actions), 1))
    try:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
    finally:
        pool.shutdown(cancel_futures=True)


def map_concurrently(
    spark: SparkSession, func: Callable, items: Iterable, at_once: int | None = None
) -> list:
    """Apply ``func`` to every item using :func:`run_concurrently`."""
    return run_concurrently(
        spark, *(partial(func, item) for item in items), at_once=at_once
    )
