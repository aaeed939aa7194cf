"""Batch jobs for antenna traffic: provisioning, validation, hourly reports and archive maintenance."""

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallymill.operators import traffic
from tallymill.operators.parallel import run_concurrently, ensure_parallelism
from tallymill.sources import archive
from tallymill.sources.archive import PARTITION_COLUMNS, MESSAGE_FIELDS
from tallymill.sources.scratch import durable, new_scratch_path
from tallymill.sources.store import Table, open_store, provision
from tallymill.sources.tables import USER_TABLE, read_table

REPORT_HOUR = datetime.datetime(2022, 2, 27, 1, tzinfo=datetime.UTC)
QUARANTINE_SCHEMA = "message_id bigint, value string, status string"


def run_hourly_job(
    hour: datetime.datetime,
    archive_path: str,
    users: DataFrame,
    totals_table: Table,
    breaches_table: Table,
    copy_path: str,
) -> DataFrame:
    """Publish the report for one archived hour and copy its raw rows to the matching partition of ``copy_path``.

    Only this partition's earlier results are overwritten, so reruns are idempotent. Returns the published rows:
    the totals by antenna and by email, and the emails over quota with type 'OverQuota'.
    """
    if copy_path.rstrip("/") == archive_path.rstrip("/"):
        raise ValueError("the hour cannot be copied into the archive it is read from")
    messages = archive.filter_hour_partitions(
        archive.read_archive(users.sparkSession, archive_path), [hour]
    )
    report = durable(traffic.build_hourly_report(messages, users))
    hourly_totals = report.drop("quota")
    breaches = traffic.filter_over_quota(report)
    write_tasks = [
        lambda: totals_table.replace_report(hourly_totals, hour),
        lambda: breaches_table.replace_report(breaches, hour),
        lambda: archive.replace_hours(messages, copy_path),
    ]
    run_concurrently(lambda task: task(), write_tasks)
    labelled_breaches = breaches.withColumnsRenamed(
        {"email": "id", "usage": "value"}
    ).withColumn("type", F.lit("OverQuota"))
    return hourly_totals.unionByName(labelled_breaches, allowMissingColumns=True)


def run_backfill(messages: DataFrame, users: DataFrame, totals_table: Table) -> None:
    """Rebuild the hourly totals for every hour in which ``messages`` has rows from known users."""
    totals_table.create_if_absent()
    totals_table.replace_hours(traffic.compute_hourly_totals(messages, users))


def run_validation(
    records: DataFrame, valid_table: Table, quarantine_table: Table
) -> DataFrame:
    """Store valid messages, quarantine invalid ones with their raw payload, and return each message's status."""
    is_valid = F.col("status") == "valid"
    validated_df = traffic.validate_messages(records)
    validated_df = durable(
        validated_df.select(
            "message_id",
            *MESSAGE_FIELDS,
            "status",
            F.when(~is_valid, F.col("value")).alias("value")
        )
    )
    valid_table.append(validated_df.filter(is_valid))
    quarantine_table.append(validated_df.filter(~is_valid))
    return validated_df.drop("value")


def summarise_partitions(archive_df: DataFrame) -> DataFrame:
    """Return the row count, total bytes and timestamp range of each hourly partition."""
    return archive_df.groupBy(*PARTITION_COLUMNS).agg(
        F.count("*").alias("row_count"),
        F.sum("bytes").alias("total_bytes"),
        F.min("timestamp").alias("first_timestamp"),
        F.max("timestamp").alias("last_timestamp"),
    )


def traffic_store_provisioning(spark: SparkSession, tables: str) -> DataFrame:
    """Provision a new store twice and return its user table. The second run must not duplicate rows."""
    store = open_store(spark, new_scratch_path(spark, "store"))
    for _ in range(2):
        provision(store, read_table(spark, tables, USER_TABLE))
    return store.table(USER_TABLE).read()


def antenna_message_validation(spark: SparkSession, tables: str) -> DataFrame:
    """Parse each raw message and mark it as valid, incomplete or unreadable."""
    store = open_store(spark, new_scratch_path(spark, "store"))
    records = ensure_parallelism(
        read_table(spark, tables, "antenna_messages"), "message_id"
    )
    return run_validation(
        records, store.table("metadata"), store.table("quarantine", QUARANTINE_SCHEMA)
    )


def antenna_hourly_backfill(spark: SparkSession, tables: str) -> DataFrame:
    """Backfill hourly byte totals by antenna and by email for the whole archive, and return the stored rows."""
    totals_table = open_store(spark, new_scratch_path(spark, "store")).table(
        "bytes_hourly"
    )
    run_backfill(*_read_archive_and_users(spark, tables), totals_table)
    return totals_table.read()


def user_quota_breaches(spark: SparkSession, tables: str) -> DataFrame:
    """Return each email and archived hour for which byte usage exceeded the quota."""
    return traffic.find_quota_breaches(*_read_archive_and_users(spark, tables))


def antenna_window_totals_replay(spark: SparkSession, tables: str) -> DataFrame:
    """Recompute the 90-second window totals from the archive, including late messages the live stream dropped."""
    return traffic.compute_window_totals(*_read_archive_and_users(spark, tables))


def antenna_archive_hour_rewrite(
    spark: SparkSession, tables: str, hour: datetime.datetime = REPORT_HOUR
) -> DataFrame:
    """Write the archive partitioned by hour, overwrite one hour, and return a summary of each partition."""
    archive_path = new_scratch_path(spark, "archive")
    archive_df = read_table(spark, tables, "antenna_archive")
    archive.replace_hours(archive_df, archive_path)
    archive.replace_hours(
        archive.filter_hour_partitions(archive_df, [hour]), archive_path
    )
    return summarise_partitions(archive.read_archive(spark, archive_path))


def _read_archive_and_users(
    spark: SparkSession, tables: str
) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, tables, "antenna_archive"), read_table(
        spark, tables, USER_TABLE
    )
