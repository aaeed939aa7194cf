"""Structured Streaming jobs.

Each job takes a stream of topic records, its sinks and a checkpoint directory. With a ``trigger_interval`` such as
"30 seconds" it runs until it is stopped; without one it processes the backlog and returns. Calling it again with the
same checkpoint directory resumes from the saved offsets and restores the state of open windows.

Jobs join against a snapshot of the user table, with a join plan based on that table's size and on skewed user ids.
Long-running jobs therefore restart every ``REPLAN_SECONDS`` to refresh the snapshot and the plan.
"""

import math
import time
from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tallymill.operators import traffic
from tallymill.operators.columns import union_by_name
from tallymill.operators.joins import KEY_SAMPLE_FRACTION, KeySampler
from tallymill.sources.archive import (
    build_archive_sink,
    iter_hour_batches,
    filter_hour_partitions,
    read_archive,
)
from tallymill.sources.inline import create_inline_dataframe
from tallymill.sources.scratch import durable
from tallymill.sources.store import Table
from tallymill.sources.tables import ARCHIVED_MESSAGES_SCHEMA

Sinks = Mapping[str, DataStreamWriter]

REPLAN_SECONDS = 600
_POLL_SECONDS = 1


def run_sinks(
    sinks: Sinks,
    checkpoint: str,
    trigger_interval: str | None = None,
    seconds: float = math.inf,
) -> bool:
    """Run one query per sink concurrently, each with its own checkpoint. If one fails, the others are stopped.

    Return True if all queries terminate. Once ``seconds`` have elapsed and every active query has reported progress,
    stop them and return False instead.
    """
    trigger = (
        {"processingTime": trigger_interval}
        if trigger_interval
        else {"availableNow": True}
    )
    queries: list[StreamingQuery] = []
    deadline = time.monotonic() + seconds
    try:
        for name, sink in sinks.items():
            queries.append(
                sink.option("checkpointLocation", f"{checkpoint}/{name}")
                .trigger(**trigger)
                .start()
            )
        running = queries
        while running and not (
            time.monotonic() > deadline and all(query.lastProgress for query in running)
        ):
            running = [
                query for query in running if not query.awaitTermination(_POLL_SECONDS)
            ]
        return not running
    finally:
        for query in queries:
            query.stop()


def run_traffic_stream(
    records: DataFrame,
    users: Table,
    totals: Table,
    archive: str,
    checkpoint: str,
    trigger_interval: str | None = None,
) -> None:
    """Write totals by user, antenna and app for finalized 90-second windows, and archive every message."""
    messages = traffic.decode_messages(records)

    def build_sinks(users_df: DataFrame, sampler: KeySampler) -> Sinks:
        return {
            "totals": _foreach_batch(
                traffic.compute_window_totals(messages, users_df, probe=sampler),
                totals.append_windows,
            ),
            "archive": build_archive_sink(messages, archive),
        }

    totals.create_if_absent()
    _run_with_users(build_sinks, records, users, checkpoint, trigger_interval)


def run_archiver(
    records: DataFrame,
    archive: str,
    checkpoint: str,
    trigger_interval: str | None = None,
) -> None:
    """Archive every message in hourly partitions, including late and malformed ones."""
    run_sinks(
        {"archive": build_archive_sink(traffic.decode_messages(records), archive)},
        checkpoint,
        trigger_interval,
    )


def run_enrichment(
    records: DataFrame,
    users: Table,
    output: str,
    checkpoint: str,
    trigger_interval: str | None = None,
) -> DataFrame:
    """Enrich known users' messages with name, email and quota, write them to Parquet, and return the output."""
    messages = traffic.decode_messages(records).drop("value")

    def build_sinks(users_df: DataFrame, sampler: KeySampler) -> Sinks:
        return _build_parquet_sinks(
            traffic.enrich_messages(messages, users_df, sampler), output
        )

    _run_with_users(build_sinks, records, users, checkpoint, trigger_interval)
    schema = f"{messages.schema.toDDL()}, {users.read().drop('id').schema.toDDL()}"
    return records.sparkSession.read.schema(schema).parquet(output)


def run_antenna_activity(
    records: DataFrame,
    output: str,
    checkpoint: str,
    trigger_interval: str | None = None,
) -> DataFrame:
    """Write each antenna's 90-second totals once, after a 15-second watermark delay; later messages are dropped."""
    activity = traffic.aggregate_activity(
        traffic.decode_messages(records), ["antenna_id"], traffic.WINDOW_SECONDS
    )
    run_sinks(_build_parquet_sinks(activity, output), checkpoint, trigger_interval)
    return records.sparkSession.read.schema(activity.schema).parquet(output)


def run_quota_alerts(
    records: DataFrame,
    users: Table,
    alerts: list[Table],
    checkpoint: str,
    trigger_interval: str | None = None,
) -> None:
    """Write over-quota emails to each of the ``alerts`` tables when an hourly window is finalized.

    The streaming state holds one sum per user and hour. All sums for an hour are emitted in the same micro-batch,
    where they are aggregated by email.
    """

    def write_alerts(hourly_usage: DataFrame) -> None:
        hourly_usage = durable(hourly_usage)
        if not hourly_usage.isEmpty():
            breaches = durable(
                traffic.filter_over_quota(
                    traffic.compute_email_totals(hourly_usage, users.read())
                )
            )
            for table in alerts:
                table.replace_hours(breaches)

    def build_sinks(users_df: DataFrame, sampler: KeySampler) -> Sinks:
        messages = traffic.filter_known_users(
            traffic.decode_messages(records), users_df, sampler
        )
        return {
            "alerts": _foreach_batch(
                traffic.aggregate_activity(messages, ["id"], traffic.SECONDS_PER_HOUR),
                write_alerts,
            )
        }

    for table in alerts:
        table.create_if_absent()
    _run_with_users(build_sinks, records, users, checkpoint, trigger_interval)


def run_hourly_refresh(
    archive: str,
    users: Table,
    totals: Table,
    checkpoint: str,
    trigger_interval: str | None = None,
) -> None:
    """Stream from the archive and recompute the totals of every hour with new messages. Late data is never dropped."""
    spark = users.read().sparkSession

    def refresh_totals(batch_df: DataFrame) -> None:
        archived = read_archive(spark, archive)
        for hours in iter_hour_batches(batch_df):
            totals.replace_hours(
                traffic.compute_hourly_totals(
                    filter_hour_partitions(archived, hours), users.read()
                ),
                hours,
            )

    totals.create_if_absent()
    timestamps = (
        spark.readStream.schema(ARCHIVED_MESSAGES_SCHEMA)
        .parquet(archive)
        .select("timestamp")
    )
    run_sinks(
        {"hourly": _foreach_batch(timestamps, refresh_totals)},
        checkpoint,
        trigger_interval,
    )


def catch_up_hourly_reports(
    records: DataFrame, users: Table, totals: Table, archive: str, checkpoint: str
) -> None:
    """Archive the backlog, then refresh the affected hourly totals, in a single scheduled run."""
    run_archiver(records, archive, checkpoint)
    run_hourly_refresh(archive, users, totals, checkpoint)


def _run_with_users(
    build_sinks: Callable[[DataFrame, KeySampler], Sinks],
    records: DataFrame,
    users: Table,
    checkpoint: str,
    interval: str | None,
) -> None:
    def sample_user_ids() -> DataFrame:
        """Sample user ids from the records received since the join was last planned, including any backlog."""
        samples = [create_inline_dataframe(records.sparkSession, [], "id string")]

        def sample_batch(batch_df: DataFrame) -> None:
            samples.append(
                durable(
                    traffic.decode_messages(
                        batch_df.sample(KEY_SAMPLE_FRACTION, seed=0)
                    ).select("id")
                )
            )

        run_sinks({"senders": _foreach_batch(records, sample_batch)}, checkpoint)
        return union_by_name(samples)

    done = False
    while not done:
        done = run_sinks(
            build_sinks(users.read(), sample_user_ids),
            checkpoint,
            interval,
            REPLAN_SECONDS if interval else math.inf,
        )


def _foreach_batch(
    stream: DataFrame, write_batch: Callable[[DataFrame], None]
) -> DataStreamWriter:
    return stream.writeStream.foreachBatch(lambda batch_df, _: write_batch(batch_df))


def _build_parquet_sinks(stream: DataFrame, output_path: str) -> Sinks:
    return {"files": stream.writeStream.format("parquet").option("path", output_path)}
