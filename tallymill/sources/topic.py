"""Streaming sources of raw antenna records. Every source exposes the JSON payload in a ``value`` column."""

from pyspark.sql import DataFrame, SparkSession

from tallymill.operators.parallel import ensure_parallelism
from tallymill.sources.tables import TOPIC_RECORDS_SCHEMA, read_table


def read_kafka_stream(
    spark: SparkSession, bootstrap_servers: str, topic: str, **options: str
) -> DataFrame:
    """Subscribe to a Kafka topic. Requires Spark's Kafka connector on the classpath.

    Records are keyed by antenna, so partitions can be heavily skewed; ``minPartitions`` lets Spark split a large
    partition across several tasks.
    """
    defaults = {"minPartitions": str(spark.sparkContext.defaultParallelism)}
    kafka_options = {
        **defaults,
        **options,
        "kafka.bootstrap.servers": bootstrap_servers,
        "subscribe": topic,
    }
    return (
        spark.readStream.format("kafka")
        .options(**kafka_options)
        .load()
        .select("partition", "offset", "value")
    )


def read_folder_stream(spark: SparkSession, path: str, **options: str) -> DataFrame:
    """Stream topic records from Parquet files arriving in a directory or matching a glob."""
    return (
        spark.readStream.schema(TOPIC_RECORDS_SCHEMA).options(**options).parquet(path)
    )


def replay_stored_topic(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Replay the ``antenna_messages`` table as a stream. Using a glob lets the path be a file or a directory."""
    records_df = read_folder_stream(spark, f"{tables_dir}/{{antenna_messages}}.parquet")
    return ensure_parallelism(
        records_df,
        "message_id",
        stored=read_table(spark, tables_dir, "antenna_messages"),
    )
