"""Tests for streaming query shutdown, restarts and late data. All subscribers and payloads are synthetic."""

import datetime
import json
from pathlib import Path
from unittest.mock import MagicMock

import pytest
from pyspark.errors import StreamingQueryException

from tallymill.session import CLUSTER_DEFAULTS
from tallymill.sources import archive
from tallymill.sources.store import open_store
from tallymill.sources.tables import USER_TABLE
from tallymill.sources.topic import read_folder_stream, read_kafka_stream
from tallymill.streaming import jobs
from tests.support import assert_rows, collect_rows, make_input_table

START = datetime.datetime(2022, 3, 1)


def timestamp_after(seconds):
    return START + datetime.timedelta(seconds=seconds)


@pytest.fixture
def deliver(spark, tmp_path):
    """Return a function that appends messages to a file-backed topic and returns its streaming DataFrame.

    Messages are ``(seconds after START, bytes)`` tuples. Each call also appends one malformed record.
    """

    def produce_messages(*messages):
        base_ts = int(START.replace(tzinfo=datetime.UTC).timestamp())
        payloads = [
            {
                "timestamp": base_ts + seconds,
                "id": "u",
                "antenna_id": "a",
                "bytes": size,
                "app": "p",
            }
            for seconds, size in messages
        ]
        records = [
            {"value": value} for value in [*map(json.dumps, payloads), "garbled"]
        ]
        make_input_table(spark, "antenna_messages", records).write.mode(
            "append"
        ).parquet(str(tmp_path / "topic"))
        return read_folder_stream(spark, str(tmp_path / "topic"))

    return produce_messages


@pytest.fixture
def store(spark, tmp_path):
    store = open_store(spark, str(tmp_path / "store"))
    store.table(USER_TABLE).replace(
        make_input_table(spark, USER_TABLE, [{"id": "u", "email": "mail", "quota": 10}])
    )
    return store


@pytest.fixture(params=["in memory", "on disk"])
def either_state_store(request, spark):
    settings = CLUSTER_DEFAULTS if request.param == "on disk" else {}
    for key, value in settings.items():
        spark.conf.set(key, value)
    yield
    for key in settings:
        spark.conf.unset(key)


def test_windows_are_emitted_once_and_late_messages_are_dropped(
    deliver, tmp_path, either_state_store
):
    def run(*messages):
        return jobs.run_antenna_activity(
            deliver(*messages), str(tmp_path / "out"), str(tmp_path / "checkpoint")
        )

    assert_rows(run((0, 1), (89, 2), (104, 4)), [])
    assert_rows(run((5, 8), (105, 16)), [(START, "a", 3, 11)])
    closed_windows = [(START, "a", 3, 11), (timestamp_after(90), "a", 3, 52)]
    assert_rows(run((89, 999), (90, 32), (400, 64)), closed_windows)
    assert_rows(
        run((200, 999), (465, 1)), [*closed_windows, (timestamp_after(360), "a", 1, 64)]
    )


def test_backlog_retains_messages_with_pre_epoch_timestamps(deliver, tmp_path):
    pre_epoch_time = datetime.datetime(1969, 7, 20)
    stream_df = deliver((int((pre_epoch_time - START).total_seconds()), 5), (0, 1))
    result_df = jobs.run_antenna_activity(
        stream_df, str(tmp_path / "out"), str(tmp_path / "checkpoint")
    )
    assert_rows(result_df, [(pre_epoch_time, "a", 1, 5)])


def test_output_is_exactly_once_after_crash_before_commit(
    spark, deliver, store, tmp_path, monkeypatch
):
    totals = store.table("bytes")
    paths = (str(tmp_path / "archive"), str(tmp_path / "checkpoint"))
    original_append = totals.append_windows

    def append_then_crash(df):
        original_append(df)
        if not totals.read().isEmpty():
            raise OSError("crash before the batch is committed")

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="crash"
    ):
        patch.setattr(totals, "append_windows", append_then_crash)
        jobs.run_traffic_stream(
            deliver((1, 5), (200, 7)), store.table(USER_TABLE), totals, *paths
        )
    assert not spark.streams.active

    stream_df = deliver((201, 1), (4000, 2))
    for _ in range(2):
        jobs.run_traffic_stream(stream_df, store.table(USER_TABLE), totals, *paths)
    metrics = {"u": "TotalById", "a": "TotalByAntenna_id", "p": "TotalByApp"}
    assert_rows(
        totals.read(),
        [
            (timestamp_after(seconds), key, size, metric)
            for seconds, size in ((0, 5), (180, 8))
            for key, metric in metrics.items()
        ],
    )
    archived_rows = collect_rows(archive.read_archive(spark, paths[0]), "hour", "bytes")
    assert_rows(
        archived_rows, [(0, 5), (0, 7), (0, 1), (1, 2), (None, None), (None, None)]
    )


def test_quota_alert_is_emitted_after_hourly_window_closes(deliver, store, tmp_path):
    alerts = store.table("user_quota_limit")
    for messages, expected in (
        ([(1, 6), (3614, 99)], []),
        ([(3599, 6), (3615, 1)], [("mail", 12, 10, START)]),
    ):
        jobs.run_quota_alerts(
            deliver(*messages),
            store.table(USER_TABLE),
            [alerts],
            str(tmp_path / "checkpoint"),
        )
        assert_rows(alerts.read(), expected)


def test_late_message_rewrites_only_its_hourly_partition(
    deliver, store, tmp_path, either_join
):
    totals = store.table("bytes_hourly")
    paths = (str(tmp_path / "archive"), str(tmp_path / "checkpoint"))
    jobs.catch_up_hourly_reports(deliver(), store.table(USER_TABLE), totals, *paths)
    jobs.catch_up_hourly_reports(
        deliver((1, 5), (7200, 7)), store.table(USER_TABLE), totals, *paths
    )
    original_files = set((tmp_path / "store").rglob("*.parquet"))
    jobs.catch_up_hourly_reports(
        deliver((2, 100)), store.table(USER_TABLE), totals, *paths
    )
    changed_files = original_files ^ set((tmp_path / "store").rglob("*.parquet"))
    assert {file.parent.name for file in changed_files} == {"part=2022-03-01T00"}
    assert_rows(
        collect_rows(totals.read(), "timestamp", "value"),
        [(START, 105), (timestamp_after(7200), 7)] * 2,
    )


def test_running_stream_is_replanned_with_updated_users(
    spark, deliver, store, tmp_path, monkeypatch, either_join
):
    users_table = store.table(USER_TABLE)
    original_run_sinks = jobs.run_sinks
    run_results = []

    def run_then_reload(sinks, *args):
        if "senders" in sinks:
            return original_run_sinks(sinks, *args)
        run_results.append(original_run_sinks(sinks, *args))
        users_table.replace(
            make_input_table(spark, USER_TABLE, [{"id": "u", "email": "new"}])
        )
        deliver((2, 7))
        return len(run_results) == 2

    monkeypatch.setattr(jobs, "REPLAN_SECONDS", 0)
    monkeypatch.setattr(jobs, "run_sinks", run_then_reload)
    result_df = jobs.run_enrichment(
        deliver((1, 5)),
        users_table,
        f"{tmp_path}/out",
        f"{tmp_path}/checkpoint",
        "1 hour",
    )
    assert run_results == [False, False]
    assert_rows(result_df.select("bytes", "email"), [(5, "mail"), (7, "new")])


def test_compaction_preserves_rows_and_stream_resumes(
    spark, deliver, store, tmp_path, monkeypatch, either_join
):
    archive_dir = f"{tmp_path}/an archive"
    totals = store.table("bytes_hourly")

    def catch_up(*messages):
        jobs.catch_up_hourly_reports(
            deliver(*messages),
            store.table(USER_TABLE),
            totals,
            archive_dir,
            f"{tmp_path}/state",
        )

    def get_partition_stats():
        return collect_rows(
            archive.get_partition_file_stats(spark, archive_dir),
            "hour",
            "row_count",
            "total_bytes",
            "file_count",
        )

    catch_up((1, 1), (3600, 2))
    catch_up((1, 1))
    with monkeypatch.context() as patch, pytest.raises(OSError, match="stopped"):
        patch.setattr(
            archive.folders, "publish", MagicMock(side_effect=OSError("stopped"))
        )
        archive.compact_archive(spark, archive_dir)
    assert_rows(get_partition_stats(), [(0, 2, 2, 2), (1, 1, 2, 1), (None, 2, None, 2)])

    archive.compact_archive(spark, archive_dir)
    assert_rows(get_partition_stats(), [(0, 2, 2, 1), (1, 1, 2, 1), (None, 2, None, 1)])
    replaced_files = archive.list_replaced_files(spark, archive_dir)
    assert len(replaced_files) == 4 and not any(
        "hour=1" in name for name in replaced_files
    )
    # Corrupt the replaced files so that any attempt to read them fails.
    for name in replaced_files:
        Path(archive_dir, name).write_bytes(b"not parquet")

    catch_up((2, 4))
    archive.compact_archive(spark, archive_dir)
    assert_rows(get_partition_stats(), [(0, 3, 6, 1), (1, 1, 2, 1), (None, 3, None, 1)])
    assert_rows(
        collect_rows(totals.read(), "timestamp", "value"),
        [(START, 6), (timestamp_after(3600), 2)] * 2,
    )


def test_kafka_source_subscribes_to_the_topic():
    mock_spark = MagicMock()
    read_kafka_stream(
        mock_spark, "broker.example.org:9092", "devices", minPartitions="64"
    )
    mock_spark.readStream.format.assert_called_once_with("kafka")
    options = mock_spark.readStream.format().options.call_args.kwargs
    assert options == {
        "kafka.bootstrap.servers": "broker.example.org:9092",
        "subscribe": "devices",
        "minPartitions": "64",
    }
