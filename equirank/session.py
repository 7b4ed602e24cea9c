"""SparkSession setup and shuffle sizing. Jobs also accept an externally created session."""

import math
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import AbstractContextManager, contextmanager

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    # Batch jobs checkpoint frequently, and streaming jobs do so in every micro-batch.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # One workflow generates several hundred classes, many of them more than once.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Capturing the Python call site costs several JVM calls per column expression.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

_HEAVY_TASK_BYTES = 1_000_000

# Session config key. The default is about 100 MB of feature rows in memory.
ROWS_PER_TASK = "spark.equirank.rowsPerTask"
_DEFAULT_ROWS_PER_TASK = "250000"


def build_session(
    cores: int | None = None, conf: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session on the spark-submit master, or locally with `cores` threads."""
    builder = SparkSession.builder.appName("equirank").config(map=_SETTINGS)
    if cores is not None:
        builder = (
            builder.master(f"local[{cores}]")
            .config("spark.sql.shuffle.partitions", cores)
            .config("spark.sql.sources.parallelPartitionDiscovery.parallelism", cores)
        )
    return builder.config(map=dict(conf or {})).getOrCreate()


@contextmanager
def with_setting(spark: SparkSession, name: str, value: str | int) -> Iterator[None]:
    """Temporarily override a Spark SQL config value, restoring it on exit."""
    previous_value = spark.conf.get(name, None)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        if previous_value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, previous_value)


def shuffle_cleanup(spark: SparkSession) -> AbstractContextManager[None]:
    """Return a context manager in which each action deletes its shuffle files on completion.

    Otherwise the files stay on disk until the JVM garbage-collects the plans that created them.
    """
    return with_setting(
        spark, "spark.sql.classic.shuffleDependency.fileCleanup.enabled", "true"
    )


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the shuffle partition count, which is the useful limit for splitting a skewed key."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def compute_bound_partitions(df: DataFrame) -> int:
    """Return a partition count for work that is compute-heavy relative to the size of `df`.

    Adaptive query execution would coalesce partitions by input size alone. This allocates one per
    core, and more as the estimated size grows, up to the session's shuffle partition count.
    """
    spark = df.sparkSession
    cores = spark.sparkContext.defaultParallelism
    estimated_bytes = df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    n_waves = 1 + estimated_bytes // (cores * _HEAVY_TASK_BYTES)
    return min(cores * n_waves, shuffle_partitions(spark))


def rows_per_task(spark: SparkSession) -> int:
    """Return the target number of feature rows per sort task."""
    return int(spark.conf.get(ROWS_PER_TASK, _DEFAULT_ROWS_PER_TASK))


def sorting_partitions(spark: SparkSession, n_rows: int) -> int:
    """Return the partition count needed to sort `n_rows` feature rows in memory.

    The count is rounded up to full task waves. It may exceed the session's shuffle partition
    count, because a sort that spills writes all its rows to disk again.
    """
    tasks_per_wave = min(
        spark.sparkContext.defaultParallelism, shuffle_partitions(spark)
    )
    return tasks_per_wave * max(
        1, math.ceil(n_rows / (tasks_per_wave * rows_per_task(spark)))
    )


def run_concurrently(spark: SparkSession, *actions: Callable[[], object]) -> None:
    """Run independent writes concurrently so that straggler tasks do not leave cores idle.

    Waits for all actions to finish before returning or raising the first failure.
    """
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    for future in futures:
        future.result()
