"""End-to-end CLI tests, from argument parsing to output files."""

import inspect

import pytest

from tallymill import cli
from tallymill.catalogue import REPORTS
from tallymill.plans import traffic_sql
from tallymill.sources.store import open_store
from tallymill.sources.tables import read_table
from tallymill.streaming import replays_sql
from tests.support import assert_matches_sql, assert_rows, get_sample_folder


@pytest.fixture
def small_tables():
    return get_sample_folder("sf0.001")


def run(*words, **options):
    cli.main(
        [
            *words,
            *(f"--{name.replace('_', '-')}={value}" for name, value in options.items()),
        ]
    )


def test_list_describes_every_report(capsys):
    run("list")
    assert [
        line.split(": ")[0] for line in capsys.readouterr().out.splitlines()
    ] == list(REPORTS)


def test_reports_require_only_spark_and_tables_arguments():
    for report in REPORTS.values():
        inspect.signature(report).bind(spark=None, tables="")


def test_rejects_unknown_report(capsys):
    with pytest.raises(SystemExit):
        run("report", "absent", tables="in", output="out")
    assert "invalid choice" in capsys.readouterr().err


def test_traffic_pipeline_from_topic_to_hourly_report(spark, small_tables, tmp_path):
    store_path, archive_path, topic_path = (
        tmp_path / name for name in ("store", "archive", "topic")
    )
    read_table(spark, small_tables, "antenna_messages").write.parquet(str(topic_path))
    run("provision-store", tables=small_tables, store=store_path)
    run(
        "stream-totals",
        source=topic_path,
        checkpoint=tmp_path / "checkpoint",
        store=store_path,
        archive=archive_path,
    )
    run(
        "report-hour",
        hour="2022-03-01T01:00+02:00",
        archive=archive_path,
        copy_to=tmp_path / "copy",
        store=store_path,
    )

    output_store = open_store(spark, str(store_path))
    assert_matches_sql(
        output_store.table("bytes").read(),
        small_tables,
        replays_sql.CLOSED_WINDOW_TOTALS,
    )
    hour_predicate = """date_trunc('hour', "timestamp") = '2022-02-28 23:00'"""
    hour_messages_sql = (
        f"SELECT * FROM ({traffic_sql.DECODED_MESSAGES}) WHERE {hour_predicate}"
    )
    hour_totals_sql = (
        traffic_sql.build_user_join_cte(hour_messages_sql) + traffic_sql.TOTALS_PER_HOUR
    )
    assert_matches_sql(
        output_store.table("bytes_hourly").read(), small_tables, hour_totals_sql
    )


def test_reports_can_read_ingested_reviews(spark, tmp_path):
    # A synthetic review.
    (tmp_path / "export.json").write_text(
        '{"review_id": 1, "review_text": "Good pen. Bad ink!", "overall": 3}'
    )
    run("ingest-reviews", export=tmp_path / "export.json", output=tmp_path / "tables")
    run(
        "report",
        "review_sentence_words",
        tables=tmp_path / "tables",
        output=tmp_path / "out",
    )
    assert_rows(
        spark.read.parquet(str(tmp_path / "out/result")),
        [(1, 1, ["good", "pen"]), (1, 2, ["bad", "ink"])],
    )


def test_review_pipeline_prepares_trains_and_labels(spark, small_tables, tmp_path):
    reviews_df = read_table(spark, small_tables, "product_reviews")
    reviews_df.write.json(f"{tmp_path}/export")
    run(
        "prepare-reviews",
        export=tmp_path / "export",
        tables=small_tables,
        output=tmp_path / "prepared",
    )
    run(
        "report-sentiment",
        export=tmp_path / "prepared/sample",
        output=tmp_path / "learnt",
    )
    run(
        "label-reviews",
        tables=small_tables,
        model=tmp_path / "learnt/model_counts",
        output=tmp_path / "labelled",
    )
    labelled_df = spark.read.parquet(f"{tmp_path}/labelled/result").filter(
        "predicted IN (0, 1)"
    )
    assert labelled_df.count() == reviews_df.filter("overall IS NULL").count() > 0
