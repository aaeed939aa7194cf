"""All subscribers and payloads in these tests are synthetic."""

import datetime

import pytest
from pyspark.sql import functions as F

from tallymill.functions.dates import hour_fields
from tallymill.operators import traffic
from tallymill.plans.traffic import (
    QUARANTINE_SCHEMA,
    run_backfill,
    run_hourly_job,
    run_validation,
)
from tallymill.sources import archive
from tallymill.sources.inline import create_inline_dataframe
from tallymill.sources.store import open_store
from tallymill.sources.tables import (
    ARCHIVED_MESSAGES_SCHEMA,
    MESSAGES_SCHEMA,
    USERS_SCHEMA,
)
from tests.support import assert_rows, get_query_plan, collect_rows, session_setting

ONE = datetime.datetime(2022, 2, 27, 1)
TWO = datetime.datetime(2022, 2, 27, 2)
EVENT_TIMESTAMP = datetime.datetime(1970, 1, 1, 0, 1)
NULL_FIELDS = (None,) * 5
REORDERED_PAYLOAD = ' {"app":"\\u00d1 ","x":{"id":"z"},\n"bytes":0,"antenna_id":7,"id":"U","timestamp":60}\n'
OVERFLOW_PAYLOAD = (
    '{"timestamp":9000000000000000000,"bytes":9223372036854775808,"id":"u"}'
)
COMPLETE_PAYLOAD = '{"timestamp":60,"id":"u","antenna_id":"a","bytes":-1,"app":""}'
PAYLOADS = {
    COMPLETE_PAYLOAD: (EVENT_TIMESTAMP, "u", "a", -1, "", "valid"),
    REORDERED_PAYLOAD: (EVENT_TIMESTAMP, "U", "7", 0, "Ñ ", "valid"),
    '{"timestamp":"60","id":"u","bytes":1.5,"app":"p"}': (
        None,
        "u",
        None,
        None,
        "p",
        "incomplete",
    ),
    OVERFLOW_PAYLOAD: (None, "u", None, None, None, "incomplete"),
    '{"ID":"u","bytes":"n/a"}': (*NULL_FIELDS, "incomplete"),
    '{"id":1.50,"antenna_id" : 1e3,"\\u0061pp":-0}': (
        None,
        "1.50",
        "1e3",
        None,
        "-0",
        "incomplete",
    ),
    '{"id":"\\"app\\":1.50","x":{"app":2.50}}': (
        None,
        '"app":1.50',
        None,
        None,
        None,
        "incomplete",
    ),
    '{"x":1,"x":2}': (*NULL_FIELDS, "incomplete"),
    f"{COMPLETE_PAYLOAD} junk}}": (*NULL_FIELDS, "unreadable"),
    f'{COMPLETE_PAYLOAD}{{"x":1}}': (*NULL_FIELDS, "unreadable"),
    f'{COMPLETE_PAYLOAD},{{"x":1}}': (*NULL_FIELDS, "unreadable"),
    f"{COMPLETE_PAYLOAD}]}}": (*NULL_FIELDS, "unreadable"),
    '{"id":01}': (*NULL_FIELDS, "unreadable"),
    '{"id":"u","bytes":NaN}': (*NULL_FIELDS, "unreadable"),
    '{"bytes":"n/a","id":"u"} junk}': (*NULL_FIELDS, "unreadable"),
    "5": (*NULL_FIELDS, "unreadable"),
    "{}": (*NULL_FIELDS, "incomplete"),
    '{"timestamp":60,"id":"u"': (*NULL_FIELDS, "unreadable"),
    '{"id":"u","x":{"y":1}': (*NULL_FIELDS, "unreadable"),
    '{"id":"u"} and more': (*NULL_FIELDS, "unreadable"),
    "{'id':'u'}": (*NULL_FIELDS, "unreadable"),
    '[{"id":"u"}]': (*NULL_FIELDS, "unreadable"),
    "null": (*NULL_FIELDS, "unreadable"),
    "": (*NULL_FIELDS, "unreadable"),
    None: (*NULL_FIELDS, "unreadable"),
}


@pytest.fixture
def users(spark):
    shared_email_users = [("s1", None, "shared", 10), ("s2", None, "shared", 41)]
    return create_inline_dataframe(
        spark,
        [
            ("at", None, "exact", 50),
            *shared_email_users,
            *[("twice", None, None, None)] * 2,
        ],
        USERS_SCHEMA,
    )


@pytest.fixture
def messages(spark):
    last_second = TWO - datetime.timedelta(seconds=1)
    rows = [
        (ONE, "at", "a", 50, "p"),
        (ONE, "s1", "a", 15, "p"),
        (ONE, "s1", None, None, "p"),
        (last_second, "s2", "a", 6, "p"),
        (TWO, "twice", "a", 7, None),
        (TWO, "AT", "a", 1000, "p"),
        (None, "at", "a", 1000, "p"),
    ]
    return create_inline_dataframe(spark, rows, MESSAGES_SCHEMA).withColumns(
        hour_fields(F.col("timestamp"))
    )


FIRST_HOUR_TOTALS = [
    (ONE, "a", 71, "TotalByAntenna_id"),
    (ONE, None, None, "TotalByAntenna_id"),
    (ONE, "exact", 50, "TotalByEmail"),
    (ONE, "shared", 21, "TotalByEmail"),
]
SECOND_HOUR_TOTALS = [
    (TWO, "a", 14, "TotalByAntenna_id"),
    (TWO, None, 14, "TotalByEmail"),
]


def test_validation_quarantines_invalid_payloads(spark, tmp_path):
    store = open_store(spark, str(tmp_path))
    valid_table = store.table("metadata")
    quarantine_table = store.table("quarantine", QUARANTINE_SCHEMA)
    validated_df = run_validation(
        create_inline_dataframe(
            spark, enumerate(PAYLOADS), "message_id bigint, value string"
        ),
        valid_table,
        quarantine_table,
    )
    indexed_cases = list(enumerate(PAYLOADS.items()))
    assert_rows(
        validated_df,
        [(message_id, *decoded) for message_id, (_, decoded) in indexed_cases],
    )
    assert_rows(
        valid_table.read(),
        [decoded[:5] for decoded in PAYLOADS.values() if decoded[5] == "valid"],
    )
    assert_rows(
        quarantine_table.read(),
        [
            (message_id, payload, decoded[5])
            for message_id, (payload, decoded) in indexed_cases
            if decoded[5] != "valid"
        ],
    )


def test_binary_payloads_are_parsed_once(spark, users):
    raw_df = spark.range(1).select(
        F.encode(
            F.format_string('{"timestamp":60,"id":"at","bytes":%d}', "id"), "UTF-8"
        ).alias("value")
    )
    totals_df = traffic.compute_window_totals(traffic.decode_messages(raw_df), users)
    assert get_query_plan(totals_df).count("from_json(") == 1 and totals_df.count() == 3


def test_breach_requires_usage_above_message_weighted_mean_quota(messages, users):
    assert_rows(
        traffic.find_quota_breaches(messages, users), [("shared", 21, 61 / 3, ONE)]
    )


def test_backfill_is_idempotent_and_ignores_session_time_zone(
    spark, tmp_path, messages, users, either_join
):
    totals_table = open_store(spark, str(tmp_path)).table("bytes_hourly")
    with session_setting(spark, "spark.sql.session.timeZone", "Asia/Kolkata"):
        assert {
            row[0]
            for row in collect_rows(
                messages.select(hour_fields(F.col("timestamp"))["hour"])
            )
        } == {1, 2, None}
        run_backfill(messages, users, totals_table)
    run_backfill(messages, users, totals_table)
    assert_rows(totals_table.read(), FIRST_HOUR_TOTALS + SECOND_HOUR_TOTALS)


def test_hourly_job_prunes_partitions_and_is_idempotent(
    spark, tmp_path, messages, users
):
    archive_path = str(tmp_path / "archive")
    copy_path = str(tmp_path / "copy")
    store = open_store(spark, str(tmp_path / "store"))
    totals_table = store.table("bytes_hourly")
    breaches_table = store.table("user_quota_limit")
    archive.replace_hours(messages, archive_path)
    run_hourly_job(TWO, archive_path, users, totals_table, breaches_table, copy_path)
    # Corrupt the hour=2 partition so the hour=1 runs fail unless they prune it.
    for file in (tmp_path / "archive").rglob("hour=2/*.parquet"):
        file.write_bytes(b"not parquet")
    for _ in range(2):
        published_df = run_hourly_job(
            ONE, archive_path, users, totals_table, breaches_table, copy_path
        )
    assert_rows(
        published_df,
        [(*row, None) for row in FIRST_HOUR_TOTALS]
        + [(ONE, "shared", 21, "OverQuota", 61 / 3)],
    )
    assert_rows(totals_table.read(), FIRST_HOUR_TOTALS + SECOND_HOUR_TOTALS)
    assert_rows(breaches_table.read(), [("shared", 21, 20, ONE)])
    assert_rows(
        archive.read_archive(spark, copy_path),
        collect_rows(messages.dropna(subset=["timestamp"])),
    )

    run_hourly_job(
        ONE,
        archive_path,
        users.withColumn("quota", F.lit(999)),
        totals_table,
        breaches_table,
        copy_path,
    )
    assert breaches_table.read().isEmpty()
    with pytest.raises(ValueError, match="archive"):
        run_hourly_job(
            ONE, archive_path, users, totals_table, breaches_table, archive_path
        )


def test_message_in_wrong_partition_does_not_overwrite_event_hour_totals(
    spark, tmp_path, messages, users
):
    archive_path = str(tmp_path / "archive")
    copy_path = str(tmp_path / "copy")
    store = open_store(spark, str(tmp_path / "store"))
    totals_table = store.table("bytes_hourly")
    breaches_table = store.table("user_quota_limit")
    wrong_partition_df = create_inline_dataframe(
        spark, [(ONE, "at", "a", 1, "p", 2022, 2, 27, 2)], ARCHIVED_MESSAGES_SCHEMA
    )
    archive.replace_hours(messages.union(wrong_partition_df), archive_path)
    for hour in ONE, TWO, TWO:
        run_hourly_job(
            hour, archive_path, users, totals_table, breaches_table, copy_path
        )
    wrong_partition_totals = [
        (ONE, "a", 1, "TotalByAntenna_id"),
        (ONE, "exact", 1, "TotalByEmail"),
    ]
    assert_rows(
        totals_table.read(),
        FIRST_HOUR_TOTALS + SECOND_HOUR_TOTALS + wrong_partition_totals,
    )
    assert_rows(breaches_table.read(), [("shared", 21, 20, ONE)])


def test_hour_batches_cover_all_hours_and_respect_batch_size(spark):
    timestamps_df = spark.range(20).selectExpr(
        "timestamp_seconds(nullif(id, 0) * 1800 - 7200) AS timestamp"
    )
    batches = list(archive.iter_hour_batches(timestamps_df, size=4))
    assert list(map(len, batches)) == [4, 4, 2]
    assert [hour.timestamp() for batch in batches for hour in batch] == list(
        range(-7200, 28_800, 3600)
    )


def test_overwriting_an_hour_preserves_other_partitions(spark, tmp_path, messages):
    archive.replace_hours(messages, str(tmp_path))
    files_before = set(tmp_path.rglob("*.parquet"))
    archive.replace_hours(
        archive.filter_hour_partitions(messages, [ONE]), str(tmp_path)
    )
    assert {
        file.parent.name for file in files_before ^ set(tmp_path.rglob("*.parquet"))
    } == {"hour=1"}
    assert_rows(archive.read_archive(spark, str(tmp_path)), collect_rows(messages))
