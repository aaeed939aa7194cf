"""Directory operations missing from Spark's readers and writers, for any Hadoop-compatible file system."""

from pyspark.sql import SparkSession


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """The paths that match a glob; none if its folder does not exist."""
    fs, path = _get_filesystem_and_path(spark, pattern)
    return [status.getPath().toString() for status in fs.globStatus(path) or []]


def publish(spark: SparkSession, draft: str, name: str) -> None:
    """Rename the staging directory ``draft`` to its final path ``name``, which must not already exist."""
    fs, target_path = _get_filesystem_and_path(spark, name)
    if fs.exists(target_path) or not fs.rename(
        _get_filesystem_and_path(spark, draft)[1], target_path
    ):
        raise FileExistsError(f"{name} was taken by another run")


def _get_filesystem_and_path(spark: SparkSession, location: str) -> tuple:
    path = spark._jvm.org.apache.hadoop.fs.Path(location)
    return path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()), path
