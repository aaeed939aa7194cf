"""Replay a stored topic through the streaming jobs as a single backlog, writing to a new store."""

from pyspark.sql import DataFrame, SparkSession

from tallymill.sources.scratch import new_scratch_path
from tallymill.sources.store import Store, open_store
from tallymill.sources.tables import USER_TABLE, read_table
from tallymill.sources.topic import replay_stored_topic
from tallymill.streaming import jobs

# user_quota_limit stores quotas in whole bytes; this log stores the unrounded mean quota per email.
ALERT_LOG_SCHEMA = "email string, usage bigint, quota double, timestamp timestamp"


def create_store_with_users(spark: SparkSession, tables: str, base_dir: str) -> Store:
    """Create a file-based store and load its user table from ``tables``."""
    store = open_store(spark, f"{base_dir}/store")
    store.table(USER_TABLE).replace(read_table(spark, tables, USER_TABLE))
    return store


def antenna_stream_job(spark: SparkSession, tables: str) -> DataFrame:
    """Replay and archive the traffic stream; return the finalized 90-second byte totals by user, antenna and app."""
    base_dir = new_scratch_path(spark, "traffic-stream")
    store = create_store_with_users(spark, tables, base_dir)
    totals = store.table("bytes")
    jobs.run_traffic_stream(
        replay_stored_topic(spark, tables),
        store.table(USER_TABLE),
        totals,
        f"{base_dir}/archive",
        f"{base_dir}/checkpoint",
    )
    return totals.read()


def antenna_stream_enrichment(spark: SparkSession, tables: str) -> DataFrame:
    """Return the streamed messages of known users, enriched with name, email and quota."""
    base_dir = new_scratch_path(spark, "enrichment")
    users = create_store_with_users(spark, tables, base_dir).table(USER_TABLE)
    records = replay_stored_topic(spark, tables).select("message_id", "value")
    return jobs.run_enrichment(
        records, users, f"{base_dir}/enriched", f"{base_dir}/checkpoint"
    )


def antenna_stream_quota_alerts(spark: SparkSession, tables: str) -> DataFrame:
    """Return the over-quota alerts that the stream emits for finalized hourly windows."""
    base_dir = new_scratch_path(spark, "quota-alerts")
    store = create_store_with_users(spark, tables, base_dir)
    alert_log = store.table("quota_alert_log", ALERT_LOG_SCHEMA)
    alerts = [store.table("user_quota_limit"), alert_log]
    jobs.run_quota_alerts(
        replay_stored_topic(spark, tables),
        store.table(USER_TABLE),
        alerts,
        f"{base_dir}/checkpoint",
    )
    return alert_log.read()
