"""The message archive, stored as Parquet partitioned by year/month/day/hour.

Compaction never modifies files committed by the stream. It writes compacted files under ``_compactions``, then
atomically commits a log entry listing the files they replace. ``read_archive`` applies this compaction log.
"""

import datetime
import re
import urllib.parse
import uuid
from collections.abc import Iterator, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from tallymill.functions.dates import (
    SECONDS_PER_HOUR,
    hour_fields,
    period_start,
    truncate_to_utc_hour,
)
from tallymill.operators.columns import union_by_name
from tallymill.operators.joins import Lookup, lookup_join
from tallymill.sources import folders
from tallymill.sources.inline import create_inline_dataframe
from tallymill.sources.scratch import durable
from tallymill.sources.tables import ARCHIVED_MESSAGES_SCHEMA

MESSAGE_FIELDS = ("timestamp", "id", "antenna_id", "bytes", "app")
PARTITION_COLUMNS = ("year", "month", "day", "hour")

# A partition needs no compaction if it has at most one file per this many bytes, plus one extra file.
# The target size of a compacted file is four times this value.
COMPACT_FILE_BYTES = 64 << 20
HOURS_PER_BATCH = 1000

_EPOCH = datetime.datetime(1970, 1, 1, tzinfo=datetime.UTC)
_COMPACTION_LOG_SCHEMA = "file string, is_replaced boolean"


def read_archive(spark: SparkSession, archive_path: str) -> DataFrame:
    """Read the committed messages, using compacted files where available."""
    return _read_snapshot(spark, archive_path, _list_compactions(spark, archive_path))


def filter_hour_partitions(
    archive_df: DataFrame, hours: Sequence[datetime.datetime]
) -> DataFrame:
    """Filter to the given hourly partitions. The predicate uses only partition columns to allow partition pruning."""
    hour_key = (
        (F.col("year").cast("bigint") * 100 + F.col("month")) * 100 + F.col("day")
    ) * 100 + F.col("hour")
    return archive_df.filter(
        hour_key.isin([int(f"{truncate_to_utc_hour(hour):%Y%m%d%H}") for hour in hours])
    )


def iter_hour_batches(
    df: DataFrame, size: int = HOURS_PER_BATCH
) -> Iterator[list[datetime.datetime]]:
    """Yield the distinct UTC hours of ``timestamp`` in sorted batches of ``size``, as bad clocks can produce many."""
    hour_start = F.unix_seconds(
        period_start(F.col("timestamp"), SECONDS_PER_HOUR)
    ).alias("start")
    remaining_df = hours_df = durable(df.select(hour_start).dropna().distinct())
    while batch := [row.start for row in remaining_df.orderBy("start").take(size)]:
        yield [_EPOCH + datetime.timedelta(seconds=seconds) for seconds in batch]
        remaining_df = hours_df.filter(F.col("start") > batch[-1])


def replace_hours(archive_df: DataFrame, archive_path: str) -> None:
    """Overwrite the hourly partitions present in ``archive_df``, leaving all others unchanged.

    Rebalancing writes a small partition as one file and splits a large one across many tasks.
    """
    writer = archive_df.hint("rebalance", *PARTITION_COLUMNS).write.partitionBy(
        *PARTITION_COLUMNS
    )
    writer.option("partitionOverwriteMode", "dynamic").mode("overwrite").parquet(
        archive_path
    )


def build_archive_sink(messages_df: DataFrame, archive_path: str) -> DataStreamWriter:
    """Build a sink for decoded messages, partitioned by event time. Its commit log ensures exactly-once output."""
    archive_df = messages_df.select(*MESSAGE_FIELDS).withColumns(
        hour_fields(F.col("timestamp"))
    )
    return (
        archive_df.writeStream.format("parquet")
        .partitionBy(*PARTITION_COLUMNS)
        .option("path", archive_path)
    )


def get_partition_file_stats(spark: SparkSession, archive_path: str) -> DataFrame:
    """Return ``row_count``, ``total_bytes``, ``file_count`` and ``stored_size`` for each hourly partition."""
    return _aggregate_file_stats(
        _read_snapshot(
            spark, archive_path, _list_compactions(spark, archive_path), "_metadata"
        )
    )


def compact_archive(
    spark: SparkSession, archive_path: str, min_file_bytes: int = COMPACT_FILE_BYTES
) -> None:
    """Compact every hourly partition that has too many small files. Safe to run while the stream is writing.

    A run interrupted before committing its log entry has no effect on readers. Replaced files stay on disk for
    in-flight readers and for streams that consume the archive; ``list_replaced_files`` lists them.
    """
    while True:
        compactions = _list_compactions(spark, archive_path)
        archive_df = _read_snapshot(
            spark, archive_path, compactions, "_metadata"
        ).withColumn("filed_under", F.struct(*PARTITION_COLUMNS))
        fragmented_df = _aggregate_file_stats(archive_df).filter(
            F.col("file_count") > 1 + F.col("stored_size") / min_file_bytes
        )
        target_file_count = F.greatest(
            F.floor(F.col("stored_size") / (4 * min_file_bytes)), F.lit(1)
        ).alias("files")
        partition_lookup = Lookup.of(
            fragmented_df.select(
                F.struct(*PARTITION_COLUMNS).alias("filed_under"), target_file_count
            )
        )
        if not partition_lookup.count:
            return
        _write_compaction(
            lookup_join(archive_df, partition_lookup, "filed_under"),
            archive_path,
            len(compactions),
        )


def list_replaced_files(spark: SparkSession, archive_path: str) -> list[str]:
    """List the files replaced by compaction, relative to the archive root, for a retention job to delete."""
    return sorted(
        _read_compaction_log(spark, _list_compactions(spark, archive_path))[1]
    )


def _write_compaction(df: DataFrame, archive_path: str, version: int) -> None:
    spark = df.sparkSession
    run_path = f"{archive_path}/_compactions/run={uuid.uuid4().hex}"
    bucket = F.pmod(F.xxhash64("_metadata.file_path", "_metadata.row_index"), "files")
    compacted_df = df.select(
        *MESSAGE_FIELDS, *PARTITION_COLUMNS, bucket.alias("piece")
    ).repartition(*PARTITION_COLUMNS, "piece")
    compacted_df.drop("piece").write.partitionBy(*PARTITION_COLUMNS).parquet(run_path)

    source_files = [
        path for (path,) in df.select("_metadata.file_path").distinct().collect()
    ]
    compacted_files = (
        spark.read.schema(ARCHIVED_MESSAGES_SCHEMA).parquet(run_path).inputFiles()
    )
    changes = [(_name(path), True) for path in source_files] + [
        (_name(path), False) for path in compacted_files
    ]
    create_inline_dataframe(spark, changes, _COMPACTION_LOG_SCHEMA).write.parquet(
        f"{run_path}/_record"
    )
    # Optimistic concurrency: if two runs start from the same snapshot, only one can commit this version.
    folders.publish(
        spark, f"{run_path}/_record", f"{archive_path}/_compactions/record-{version}"
    )


def _aggregate_file_stats(archive_df: DataFrame) -> DataFrame:
    by_file = archive_df.groupBy(
        *PARTITION_COLUMNS, "_metadata.file_path", "_metadata.file_size"
    )
    file_stats_df = by_file.agg(
        F.count("*").alias("rows"), F.sum("bytes").alias("bytes")
    )
    return file_stats_df.groupBy(*PARTITION_COLUMNS).agg(
        F.sum("rows").alias("row_count"),
        F.sum("bytes").alias("total_bytes"),
        F.count("*").cast("int").alias("file_count"),
        F.sum("file_size").alias("stored_size"),
    )


def _list_compactions(spark: SparkSession, archive_path: str) -> list[str]:
    return folders.glob_paths(spark, f"{archive_path}/_compactions/record-*")


def _read_compaction_log(
    spark: SparkSession, compactions: Sequence[str]
) -> tuple[set[str], set[str]]:
    """Return the relative paths of the active compacted files and of all replaced files."""
    changes = (
        spark.read.schema(_COMPACTION_LOG_SCHEMA).parquet(*compactions).collect()
        if compactions
        else []
    )
    replaced_files = {change.file for change in changes if change.is_replaced}
    return {change.file for change in changes} - replaced_files, replaced_files


def _read_snapshot(
    spark: SparkSession,
    archive_path: str,
    compactions: Sequence[str],
    *metadata_columns: str,
) -> DataFrame:
    """Read the archive as of the given ``compactions``, including any hidden file source ``metadata_columns``."""
    committed_df = spark.read.schema(ARCHIVED_MESSAGES_SCHEMA).parquet(archive_path)
    dfs = [committed_df]
    compacted_files, replaced_files = _read_compaction_log(spark, compactions)
    if compacted_files:
        files_by_base_path = {
            archive_path: [
                urllib.parse.unquote(path)
                for path in committed_df.inputFiles()
                if _name(path) not in replaced_files
            ],
            f"{archive_path}/_compactions": [
                f"{archive_path}/{relative_path}" for relative_path in compacted_files
            ],
        }
        reader = spark.read.schema(ARCHIVED_MESSAGES_SCHEMA)
        dfs = [
            reader.option("basePath", base).parquet(*files)
            for base, files in files_by_base_path.items()
            if files
        ]
    return union_by_name(
        df.select(*MESSAGE_FIELDS, *PARTITION_COLUMNS, *metadata_columns) for df in dfs
    )


def _name(path: str) -> str:
    """Return a data file's path relative to the archive root."""
    return re.search(
        r"(_compactions/run=\w+/)?year=[^/]+/month=[^/]+/day=[^/]+/hour=[^/]+/[^/]+$",
        path,
    )[0]
