"""Checkpoint and stage intermediate results in shared storage so they survive executor loss."""

import functools
import re
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"


@functools.cache
def _local_folder() -> tempfile.TemporaryDirectory:
    """Return the per-process temporary directory, which is removed on exit."""
    return tempfile.TemporaryDirectory(prefix="tillbook-", ignore_cleanup_errors=True)


def _is_local(spark: SparkSession) -> bool:
    """Return whether Spark is in local mode, where all tasks run in the driver JVM."""
    return re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master) is not None


def shared_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may go without one."""
    checkpoint_dir = (
        spark.conf.get(SHARED_FOLDER_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not _is_local(spark):
        raise RuntimeError(
            f"Set {SHARED_FOLDER_SETTING} to a folder that all executors can reach"
        )
    return _local_folder().name


def new_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared folder."""
    return f"{shared_folder(spark).rstrip('/')}/{prefix}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Materialize the DataFrame and truncate its lineage with a reliable checkpoint."""
    sc = rows.sparkSession.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(shared_folder(rows.sparkSession))
    return rows.checkpoint()


def stage(
    rows: DataFrame, *partition_by: str, compression: str | None = None
) -> DataFrame:
    """Write the DataFrame to a Parquet staging table and read it back.

    Unlike a checkpoint, the table is compressed, has size statistics, and supports column and
    partition pruning. ``compression`` overrides the session's codec.
    """
    staging_dir = new_folder(rows.sparkSession, "stage")
    rows.write.partitionBy(*partition_by).parquet(staging_dir, compression=compression)
    return rows.sparkSession.read.schema(rows.schema).parquet(staging_dir)
