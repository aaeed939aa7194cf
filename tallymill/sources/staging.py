"""Intermediate Parquet tables in the shared scratch directory, for multi-step jobs that benefit from column pruning."""

import contextlib
import itertools
from collections.abc import Callable, Iterator

from pyspark.sql import DataFrame, SparkSession

from tallymill.sources.scratch import new_scratch_path

Stage = Callable[[DataFrame], DataFrame]

SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


@contextlib.contextmanager
def staging(spark: SparkSession, label: str) -> Iterator[Stage]:
    """Yield a function that materializes a DataFrame as a Parquet table and reads it back.

    The first table is assumed to be the largest, so later tables are capped at its file count or the default
    parallelism, whichever is greater. The staging directory is deleted on exit, so checkpoint any result that is
    needed afterwards.
    """
    staging_dir, table_ids, max_files = (
        new_scratch_path(spark, label),
        itertools.count(),
        0,
    )

    def materialize(df: DataFrame) -> DataFrame:
        nonlocal max_files
        table_path, output_df = f"{staging_dir}/{next(table_ids)}", (
            df.coalesce(max_files) if max_files else df
        )
        with _shuffle_cleanup(spark):
            output_df.write.option("parquet.enable.dictionary", "false").parquet(
                table_path
            )
        staged_df = spark.read.schema(df.schema).parquet(table_path)
        max_files = max_files or max(
            len(staged_df.inputFiles()), spark.sparkContext.defaultParallelism
        )
        return staged_df

    try:
        yield materialize
    finally:
        path = spark._jvm.org.apache.hadoop.fs.Path(staging_dir)
        path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()).delete(
            path, True
        )


@contextlib.contextmanager
def _shuffle_cleanup(spark: SparkSession) -> Iterator[None]:
    """Temporarily enable shuffle file cleanup at the end of each query, unless the session already configures it.

    Shuffle files are not needed once the table is written. Waiting for garbage collection would let the files from
    every step accumulate on the executors' disks.
    """
    if spark.conf.get(SHUFFLE_CLEANUP, None) is not None:
        yield
        return
    spark.conf.set(SHUFFLE_CLEANUP, "true")
    try:
        yield
    finally:
        spark.conf.unset(SHUFFLE_CLEANUP)
