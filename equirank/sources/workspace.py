"""Checkpoints and default output folders on the shared storage set by spark.checkpoint.dir."""

import atexit
import shutil
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

from equirank.session import with_setting

CHECKPOINT_SETTING = "spark.checkpoint.dir"


def shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint folder, which is shared by all executors and survives executor loss.

    It must be configured on a cluster. Only local sessions fall back to a temporary folder.
    """
    sc = spark.sparkContext
    configured_dir = spark.conf.get(CHECKPOINT_SETTING, None)
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(configured_dir or _local_folder(sc.master))
    return (configured_dir or sc.getCheckpointDir()).rstrip("/")


def _local_folder(master: str) -> str:
    if master != "local" and not master.startswith("local["):
        raise RuntimeError(
            f"set {CHECKPOINT_SETTING} to a folder that all executors share"
        )
    folder = tempfile.mkdtemp(prefix="equirank-")
    atexit.register(shutil.rmtree, folder, ignore_errors=True)
    return folder


def output_folder(spark: SparkSession, output_dir: str | None, job_name: str) -> str:
    """Return `output_dir` if given, otherwise a unique path for this run in the shared folder."""
    if output_dir is not None:
        return str(output_dir).rstrip("/")
    return f"{shared_folder(spark)}/{job_name}-{uuid.uuid4().hex}"


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint `df` to shared storage so that it survives executor loss."""
    shared_folder(df.sparkSession)
    return df.checkpoint()


def partitioned_checkpoint(df: DataFrame) -> DataFrame:
    """Checkpoint `df`, preserving partitioning and sort order to avoid another shuffle and sort.

    Adaptive query execution is disabled because adaptive plans do not propagate these properties.
    """
    with with_setting(df.sparkSession, "spark.sql.adaptive.enabled", "false"):
        return checkpoint(df.select("*"))
