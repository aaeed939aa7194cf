import numpy as np
import pytest
from pyspark.sql import functions as F

from tallymill.operators import quantiles
from tallymill.operators.ordering import top_per_group, top_rows, with_rank
from tests.support import assert_rows, get_query_plan, session_setting


@pytest.fixture
def many_ranges(spark):
    """Prevent AQE from coalescing the small test input into a single range partition."""
    with session_setting(
        spark, "spark.sql.adaptive.coalescePartitions.enabled", "false"
    ):
        yield


def test_rank_is_consecutive_across_partitions(spark, many_ranges):
    assert_rows(
        with_rank(spark.range(500), [F.desc("id")]),
        [(value, 500 - value) for value in range(500)],
    )


def test_rank_restarts_per_group_including_null_group(spark, many_ranges):
    df = spark.range(600).selectExpr(
        "id",
        "CASE WHEN id < 400 THEN 'hot' WHEN id < 590 THEN NULL ELSE '' END AS group",
    )
    ids_by_group = {"hot": range(400), None: range(400, 590), "": range(590, 600)}
    expected = [
        (value, group, rank)
        for group, values in ids_by_group.items()
        for rank, value in enumerate(values, 1)
    ]
    assert_rows(with_rank(df, ["id"], ["group"]), expected)


@pytest.mark.parametrize("limit", [3, 150])
def test_top_per_group_limits_before_the_shuffle(spark, limit):
    top_df = top_per_group(
        spark.range(1000).selectExpr("id", "id < 2 AS few"), ["few"], ["id"], limit
    )
    assert "WindowGroupLimit" in get_query_plan(top_df)
    assert_rows(
        top_df,
        [(0, True, 1), (1, True, 2), *[(i + 2, False, i + 1) for i in range(limit)]],
    )


def test_top_rows_avoids_global_sort(spark):
    top_df = top_rows(spark.range(100), [F.desc("id")], 2)
    assert "TakeOrderedAndProject" in get_query_plan(top_df)
    assert_rows(top_df, [(99, 1), (98, 2)])


@pytest.mark.parametrize("rule", ["linear", "midpoint"])
def test_quartiles_match_numpy(spark, many_ranges, rule):
    rng = np.random.default_rng(1)
    groups = {
        size: rng.normal(size=size).round(1).tolist()
        for size in (1, 2, 3, 4, 5, 10, 777)
    }
    groups[0] = [2.5] * 300 + [-1e12, 1e12]
    rows = [
        (group, value) for group, values in groups.items() for value in [*values, None]
    ] + [(-1, None)]
    counts_df = quantiles.value_counts(
        spark.createDataFrame(rows, "group int, x double"), ["group"], F.col("x")
    )
    expected = []
    for group, values in groups.items():
        stddev = np.std(values, ddof=1) if len(values) > 1 else None
        five_number_summary = np.quantile(values, [0, 0.25, 0.5, 0.75, 1], method=rule)
        expected.append(
            (group, len(values), 0, np.mean(values), stddev, *five_number_summary)
        )
    assert_rows(quantiles.summarise_counts(counts_df, ["group"], rule), expected)
