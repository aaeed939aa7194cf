"""Intermediate results in the shared folder named by ``spark.checkpoint.dir``, where they outlive any executor."""

import atexit
import logging
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

from tallymill.session import is_local_mode


def get_scratch_root(spark: SparkSession) -> str:
    """Return the shared scratch directory, falling back to a temporary directory only in local mode."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not is_local_mode(spark):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    temp_dir = tempfile.TemporaryDirectory(
        prefix="tallymill-", ignore_cleanup_errors=True
    )
    atexit.register(temp_dir.cleanup)
    sc.setCheckpointDir(temp_dir.name)
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared scratch directory."""
    return f"{get_scratch_root(spark).rstrip('/')}/{prefix}-{uuid.uuid4().hex}"


def resolve_output_folder(
    spark: SparkSession, output_dir: str | None, prefix: str
) -> str:
    """Return the directory for auxiliary reports and models: ``output_dir``, or a new scratch path that is logged."""
    if output_dir is None:
        output_dir = new_scratch_path(spark, prefix)
        logging.getLogger("tallymill").warning(
            "no output folder was given, so side outputs go to %s", output_dir
        )
    return output_dir


def durable(frame: DataFrame) -> DataFrame:
    """Materialize ``frame`` to a reliable checkpoint and return the checkpointed DataFrame."""
    sc = frame.sparkSession.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(get_scratch_root(frame.sparkSession))
    return frame.checkpoint()
