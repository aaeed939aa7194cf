"""Build a SparkSession with the configuration the jobs are tuned for. The jobs also run on any other session."""

import re
from collections.abc import Mapping

from pyspark.sql import SparkSession

# Static configuration that must be set before the session starts.
STARTUP_SETTINGS = {
    "spark.checkpoint.compress": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Iterative jobs reuse generated classes that the default 100-entry codegen cache would already have evicted.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}
# Defaults that the caller, spark-submit or the cluster configuration can override.
SQL_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Use the JVM's case mappings, since loading the ICU tables takes seconds on every executor.
    "spark.sql.icu.caseMappings.enabled": "false",
}
# On a cluster, keep streaming state on disk: the open windows of a large backlog can exceed executor memory.
CLUSTER_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. Omit ``master`` when running under ``spark-submit``."""
    settings = settings or {}
    builder = SparkSession.builder.appName("tallymill").config(
        map={**STARTUP_SETTINGS, **settings}
    )
    spark = (builder.master(master) if master else builder).getOrCreate()
    spark_conf = spark.sparkContext.getConf()
    for key, value in (
        SQL_DEFAULTS if is_local_mode(spark) else SQL_DEFAULTS | CLUSTER_DEFAULTS
    ).items():
        if key not in settings and not spark_conf.contains(key):
            spark.conf.set(key, value)
    return spark


def is_local_mode(spark: SparkSession) -> bool:
    return re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master) is not None
