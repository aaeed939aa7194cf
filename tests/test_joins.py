import pytest
from pyspark.sql import functions as F

from tallymill.operators.joins import (
    Lookup,
    get_broadcast_threshold,
    lookup_join,
    vocabulary_join,
)
from tallymill.streaming.jobs import run_sinks
from tests.support import assert_rows, get_query_plan, collect_rows, session_setting


@pytest.fixture
def facts(spark):
    """Return a skewed fact table where a third of the rows have join key 0 and some have a null key."""
    return spark.range(0, 3000, 1, 12).selectExpr(
        "id", "int(IF(id % 3 = 0, 0, nullif(id % 50, 7))) AS key"
    )


@pytest.fixture
def lookup(spark):
    rows = [
        (0, "hot"),
        (0, "hot"),
        (1, "one"),
        (None, "none"),
        (99, "unused"),
        (2**32 + 2, "too large"),
    ]
    return spark.createDataFrame(rows, "key bigint, name string")


@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
def test_lookup_join_matches_builtin_join(either_join, facts, lookup, how):
    assert_rows(
        lookup_join(facts, lookup, "key", how),
        collect_rows(facts.join(lookup, "key", how)),
    )


@pytest.mark.parametrize("gathered", [False, True])
def test_hot_key_is_split_across_partitions(
    spark, no_broadcast, facts, lookup, gathered
):
    facts = facts.repartition("key") if gathered else facts
    with session_setting(spark, "spark.sql.adaptive.enabled", "false"):
        joined_df = lookup_join(facts, lookup, "key").withColumn(
            "task", F.spark_partition_id()
        )
        partition_sizes = [
            count
            for _, count in collect_rows(
                joined_df.filter("key = 0").groupBy("task").count()
            )
        ]
    assert sum(partition_sizes) == facts.join(lookup, "key").filter("key = 0").count()
    assert max(partition_sizes) <= 1000


def test_streaming_join_salts_only_hot_keys(
    spark, no_broadcast, facts, lookup, tmp_path
):
    facts.write.parquet(f"{tmp_path}/facts")
    stream_df = spark.readStream.schema(facts.schema).parquet(f"{tmp_path}/facts")
    output_rows = []
    joined_df = lookup_join(stream_df, lookup, "key", probe=lambda: facts).withColumn(
        "task", F.spark_partition_id()
    )
    with session_setting(spark, "spark.sql.adaptive.enabled", "false"):
        sink = joined_df.writeStream.foreachBatch(
            lambda batch_df, _: output_rows.extend(batch_df.collect())
        )
        run_sinks({"joined": sink}, str(tmp_path))
    assert_rows(
        [row[:-1] for row in output_rows], collect_rows(facts.join(lookup, "key"))
    )
    hot_key_partitions, other_key_partitions = (
        {row.task for row in output_rows if row.key == key} for key in (0, 1)
    )
    assert len(hot_key_partitions) > 4 and len(other_key_partitions) == 1
    with pytest.raises(ValueError, match="probe"):
        lookup_join(stream_df, lookup, "key")


def test_broadcast_depends_on_measured_lookup_size(spark, facts):
    lookup_df = spark.range(50).selectExpr(
        "id AS key", "array(struct(repeat('x', 1000))) AS payload"
    )
    assert 50_000 < Lookup.of(lookup_df).size < 60_000
    with session_setting(spark, "spark.sql.autoBroadcastJoinThreshold", "100k"):
        assert get_broadcast_threshold(spark) == 102_400
        assert "SortMergeJoin" not in get_query_plan(
            lookup_join(facts, lookup_df, "key")
        )
    with session_setting(spark, "spark.sql.autoBroadcastJoinThreshold", "10KB"):
        assert "SortMergeJoin" in get_query_plan(lookup_join(facts, lookup_df, "key"))


@pytest.mark.parametrize("how", ["inner", "left", "semi"])
@pytest.mark.parametrize("threshold", ["-1", "4k", "1m"])
def test_vocabulary_join_matches_builtin_join(spark, threshold, how):
    """Word frequency decreases with rank. The second most frequent word is out of vocabulary; the third is null."""
    words_df = spark.range(0, 20_000, 1, 4).selectExpr(
        "id", "string(nullif(int(exp(id % 997 / 130)), 3)) AS word"
    )
    vocabulary_df = (
        spark.range(1500)
        .filter("id <> 2")
        .selectExpr("string(id) AS word", "id * 2 AS code")
    )
    with session_setting(spark, "spark.sql.autoBroadcastJoinThreshold", threshold):
        joined_df = vocabulary_join(words_df, Lookup.of(vocabulary_df), "word", how)
        assert ("SortMergeJoin" in get_query_plan(joined_df)) == (threshold != "1m")
        assert_rows(joined_df, collect_rows(words_df.join(vocabulary_df, "word", how)))
