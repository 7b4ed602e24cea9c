"""Checkpointing for intermediate tables far smaller than the corpus that shuffles are sized for."""

import math

from pyspark.sql import DataFrame

from equirank.sources.workspace import checkpoint

_BYTES_PER_TASK = 32_000_000


def checkpoint_and_compact(df: DataFrame) -> DataFrame:
    """Checkpoint `df` and coalesce its partitions based on size on disk, as a file scan would.

    A plain checkpoint is read by one task per shuffle partition, however small, and the number of
    blocks in the next shuffle is then quadratic in the partition count.
    """
    sc = df.sparkSession.sparkContext
    checkpointed_df = checkpoint(df)
    checkpoint_dir = checkpointed_df._jdf.logicalPlan().rdd().getCheckpointFile().get()
    path = sc._jvm.org.apache.hadoop.fs.Path(checkpoint_dir)
    fs = path.getFileSystem(sc._jsc.hadoopConfiguration())
    n_partitions = math.ceil(fs.getContentSummary(path).getLength() / _BYTES_PER_TASK)
    return checkpointed_df.coalesce(max(n_partitions, sc.defaultParallelism))
