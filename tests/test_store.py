"""Tests for the file and JDBC store backends. JDBC tests use Spark's bundled Derby, embedded and in memory."""

import datetime
import uuid

import pytest

from tallymill.operators.traffic import enrich_messages
from tallymill.sources.database_store import READ_CONNECTIONS
from tallymill.sources.inline import create_inline_dataframe
from tallymill.sources.store import open_store, provision
from tallymill.sources.tables import (
    RESULT_TABLES,
    TOTALS_SCHEMA,
    USERS_SCHEMA,
    USER_TABLE,
)
from tests.support import assert_rows

ONE, TWO, THREE = (datetime.datetime(2022, 2, 27, hour) for hour in (1, 2, 3))
# Synthetic subscribers.
USER_ROWS = [
    ("u1", "Ana", "ana@example.org", 5000),
    ("u1", "Ana", "ana@example.org", 5000),
    (None, None, None, None),
]


@pytest.fixture
def database(spark):
    return open_store(spark, f"jdbc:derby:memory:{uuid.uuid4().hex};create=true")


@pytest.fixture(params=["folder", "database"])
def store(request, spark, tmp_path):
    return (
        open_store(spark, str(tmp_path))
        if request.param == "folder"
        else request.getfixturevalue("database")
    )


def make_totals_df(spark, *rows):
    return create_inline_dataframe(spark, rows, TOTALS_SCHEMA).coalesce(1)


def test_reprovisioning_reloads_users_and_preserves_results(spark, store):
    provision(
        store, create_inline_dataframe(spark, [("old", None, None, 1)], USERS_SCHEMA)
    )
    for name, schema in RESULT_TABLES.items():
        empty_df = store.table(name).read()
        assert (
            empty_df.isEmpty() and ", ".join(map(" ".join, empty_df.dtypes)) == schema
        )
    store.table("bytes").append(make_totals_df(spark, (ONE, "a", 1, "t")))
    store.table("bytes_hourly").replace_hours(make_totals_df(spark, (ONE, "a", 2, "t")))
    provision(store, create_inline_dataframe(spark, USER_ROWS, USERS_SCHEMA))
    assert_rows(store.table(USER_TABLE).read(), USER_ROWS)
    assert_rows(store.table("bytes").read(), [(ONE, "a", 1, "t")])
    assert_rows(store.table("bytes_hourly").read(), [(ONE, "a", 2, "t")])


def test_append_windows_is_idempotent(spark, store):
    first_batch = [(ONE, None, None, "t"), (TWO, "a", 2, "t")]
    second_batch = [(THREE, "a", 3, "t")]
    for batch in (first_batch, first_batch, [], second_batch, second_batch):
        store.table("bytes").append_windows(make_totals_df(spark, *batch))
    assert_rows(store.table("bytes").read(), first_batch + second_batch)


def test_replace_hours_clears_requested_hours_with_no_new_rows(spark, store):
    table = store.table("bytes_hourly")
    table.replace_hours(
        make_totals_df(
            spark, (ONE, "a", 1, "t"), (TWO, "a", 2, "t"), (THREE, "a", 3, "t")
        )
    )
    table.replace_hours(make_totals_df(spark, (ONE, "b", 9, "t")), [ONE, TWO])
    assert_rows(table.read(), [(ONE, "b", 9, "t"), (THREE, "a", 3, "t")])


def test_replace_report_overwrites_only_rows_from_same_source_partition(spark, store):
    table = store.table("bytes_hourly")
    hour_one_row = (ONE, "a", 1000, "t")
    misplaced_row = (ONE, "a", 1, "t")
    hour_two_row = (TWO, None, 5, "t")
    steps = [
        (ONE, [hour_one_row], [hour_one_row]),
        (
            TWO,
            [misplaced_row, hour_one_row, hour_two_row],
            [hour_one_row, misplaced_row, hour_one_row, hour_two_row],
        ),
        (TWO, [misplaced_row], [hour_one_row, misplaced_row]),
        (ONE, [], [misplaced_row]),
        (ONE, [hour_one_row], [hour_one_row, misplaced_row]),
    ]
    for hour, rows, expected in steps:
        table.replace_report(make_totals_df(spark, *rows), hour)
        assert_rows(table.read(), expected)
    table.replace_hours(make_totals_df(spark, misplaced_row))
    assert_rows(table.read(), [misplaced_row])
    table.replace_report(make_totals_df(spark, hour_two_row), TWO)
    assert_rows(table.read(), [misplaced_row, hour_two_row])


def test_partitioned_jdbc_read_returns_all_rows(spark, database):
    users = [(str(quota), None, None, quota) for quota in (None, -5, *range(100))]
    database.table(USER_TABLE).replace(
        create_inline_dataframe(spark, users, USERS_SCHEMA)
    )
    users_df = database.table(USER_TABLE).read()
    database.table(USER_TABLE).append(
        create_inline_dataframe(spark, [("new", None, None, 10**12)], USERS_SCHEMA)
    )
    assert users_df.rdd.getNumPartitions() == READ_CONNECTIONS
    assert_rows(users_df, [*users, ("new", None, None, 10**12)])


def test_planned_join_is_unaffected_by_user_table_reload(spark, store):
    users_table = store.table(USER_TABLE)
    users_table.replace(create_inline_dataframe(spark, USER_ROWS, USERS_SCHEMA))
    joined_df = enrich_messages(
        create_inline_dataframe(spark, [("u1",)], "id string"), users_table.read()
    )
    users_table.replace(create_inline_dataframe(spark, [], USERS_SCHEMA))
    assert_rows(joined_df, USER_ROWS[:2])


def test_failed_transaction_rolls_back(spark, database):
    database.table("bytes").append(make_totals_df(spark, (ONE, "a", 1, "t")))
    with pytest.raises(Exception, match="does not exist"):
        database.transaction("DELETE FROM bytes", "DELETE FROM absent")
    assert database.table("bytes").read().count() == 1


def test_duplicate_task_commits_write_rows_exactly_once(spark, database, monkeypatch):
    original_save = database.save

    def save_twice(df, name, mode):
        original_save(df, name, mode)
        original_save(df, name, "append")

    monkeypatch.setattr(database, "save", save_twice)
    rows = [(ONE, "a", 1, "t")] * 2 + [(ONE, key, 2, "t") for key in "bcdef"]
    database.table("bytes").append(make_totals_df(spark, *rows).repartition(3, "id"))
    assert_rows(database.table("bytes").read(), rows)
