"""Shared checkpoint directory for intermediate results that must survive executor loss."""

import posixpath
import tempfile
import uuid
from urllib.parse import urlparse

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_SETTING = "spark.checkpoint.dir"


def get_shared_folder(spark: SparkSession) -> str:
    """This application's folder under ``spark.checkpoint.dir``.

    A local session without the setting gets a temporary folder. On a cluster such a folder would
    exist on one machine only, so there the setting is required.
    """
    sc = spark.sparkContext
    configured_dir = spark.conf.get(CHECKPOINT_SETTING, None)
    current_dir = sc.getCheckpointDir()
    if configured_dir:
        if (
            current_dir is None
            or posixpath.normpath(urlparse(configured_dir).path) not in current_dir
        ):
            sc.setCheckpointDir(configured_dir)
    elif current_dir is None:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"Set {CHECKPOINT_SETTING} to a folder that all executors share."
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="reelwise-"))
    return sc.getCheckpointDir()


def new_temp_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared directory."""
    return f"{get_shared_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


def checkpointed(rows: DataFrame, free_shuffles: bool = False) -> DataFrame:
    """Eagerly checkpoint ``rows`` to the shared directory, truncating the lineage.

    Spark retains upstream shuffle files until garbage collection runs. Set ``free_shuffles`` to
    delete them immediately so they do not accumulate over many steps.
    """
    get_shared_folder(rows.sparkSession)
    checkpointed_df = rows.checkpoint()
    if free_shuffles:
        rows.rdd.cleanShuffleDependencies(blocking=True)
    return checkpointed_df


def task_count(spark: SparkSession, max_tasks: int | None = None) -> int:
    """Return the larger of shuffle partitions and default parallelism, capped at ``max_tasks``."""
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    num_tasks = max(shuffle_partitions, spark.sparkContext.defaultParallelism)
    return num_tasks if max_tasks is None else max(1, min(max_tasks, num_tasks))
