"""Parquet backend for the traffic store."""

import datetime
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallymill.functions.dates import hour_fields, truncate_to_utc_hour
from tallymill.operators.columns import conform_to_schema
from tallymill.sources import folders
from tallymill.sources.inline import create_inline_dataframe
from tallymill.sources.scratch import durable
from tallymill.sources.tables import STANDARD_TABLES

_HOUR_PARTITION_FORMAT = "%04d-%02d-%02dT%02d"
# Rows from messages archived under the wrong hour go to a partition named <event hour>_from_<archive hour>.
_SOURCE_SEPARATOR = "_from_"


class FolderStore:
    def __init__(self, spark: SparkSession, base_path: str):
        self._spark, self._folder = spark, base_path

    def table(self, name: str, schema: str | None = None) -> "FolderTable":
        return FolderTable(
            self._spark, f"{self._folder}/{name}", schema or STANDARD_TABLES[name]
        )


class FolderTable:
    """A Parquet table partitioned by ``part``. Partition names derive from the data, so overwrites are idempotent."""

    def __init__(self, spark: SparkSession, path: str, schema: str):
        self._spark = spark
        self._path = path
        self._schema = schema

    def create_if_absent(self) -> None:
        self._write_part(
            create_inline_dataframe(self._spark, [], self._schema), "all", "ignore"
        )

    def read(self) -> DataFrame:
        return (
            self._spark.read.schema(f"{self._schema}, part string")
            .parquet(self._path)
            .drop("part")
        )

    def append(self, rows: DataFrame) -> None:
        self._write_part(rows, "all", "append")

    def replace(self, rows: DataFrame) -> None:
        self._write_part(rows, "all", "overwrite")

    def append_windows(self, rows: DataFrame) -> None:
        rows = durable(rows)
        window_start = F.unix_seconds("timestamp")
        min_start, max_start = rows.agg(
            F.min(window_start), F.max(window_start)
        ).first()
        if min_start is not None:
            self._write_part(rows, f"{min_start}_{max_start}", "overwrite")

    def replace_hours(
        self, rows: DataFrame, hours: Sequence[datetime.datetime] = ()
    ) -> None:
        output_df = self._by_stamp(rows)
        requested_hours = set(map(_format_hour_partition, hours))
        event_hour_by_partition = {
            partition: partition.partition(_SOURCE_SEPARATOR)[0]
            for partition in self._parts(f"*{_SOURCE_SEPARATOR}*")
        }
        if requested_hours or event_hour_by_partition:
            output_df = durable(output_df)
            non_empty_hours = _find_non_empty_partitions(
                output_df, requested_hours | set(event_hour_by_partition.values())
            )
            stale_partitions = {
                partition
                for partition, hour in event_hour_by_partition.items()
                if hour in requested_hours | non_empty_hours
            }
            self._clear(stale_partitions | (requested_hours - non_empty_hours))
        self._overwrite_parts(output_df)

    def replace_report(self, rows: DataFrame, hour: datetime.datetime) -> None:
        report_hour = _format_hour_partition(hour)
        event_hour = F.col("part")
        partition = F.when(event_hour == report_hour, event_hour).otherwise(
            F.concat(event_hour, F.lit(_SOURCE_SEPARATOR + report_hour))
        )
        output_df = self._by_stamp(rows).withColumn("part", partition)
        existing_partitions = self._parts(f"*{report_hour}")
        if existing_partitions:
            output_df = durable(output_df)
            self._clear(
                existing_partitions
                - _find_non_empty_partitions(output_df, existing_partitions)
            )
        self._overwrite_parts(output_df)

    def _by_stamp(self, rows: DataFrame) -> DataFrame:
        event_hour = F.format_string(
            _HOUR_PARTITION_FORMAT, *hour_fields(F.col("timestamp")).values()
        )
        return conform_to_schema(rows, self._schema).withColumn("part", event_hour)

    def _parts(self, pattern: str) -> set[str]:
        return {
            path.rpartition("part=")[2]
            for path in folders.glob_paths(self._spark, f"{self._path}/part={pattern}")
        }

    def _clear(self, partitions: Iterable[str]) -> None:
        for partition in partitions:
            self._write_part(
                create_inline_dataframe(self._spark, [], self._schema),
                partition,
                "overwrite",
            )

    def _overwrite_parts(self, df: DataFrame) -> None:
        writer = df.hint("rebalance", "part").write.partitionBy("part")
        writer.option("partitionOverwriteMode", "dynamic").mode("overwrite").parquet(
            self._path
        )

    def _write_part(self, rows: DataFrame, partition: str, mode: str) -> None:
        conform_to_schema(rows, self._schema).write.mode(mode).parquet(
            f"{self._path}/part={partition}"
        )


def _format_hour_partition(hour: datetime.datetime) -> str:
    return _HOUR_PARTITION_FORMAT % truncate_to_utc_hour(hour).timetuple()[:4]


def _find_non_empty_partitions(df: DataFrame, partitions: set[str]) -> set[str]:
    """Return the subset of ``partitions`` that have rows in ``df``."""
    return {
        row.part
        for row in df.filter(F.col("part").isin(partitions))
        .select("part")
        .distinct()
        .collect()
    }
