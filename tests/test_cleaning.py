"""Tests for column operations, filtering, encoding, scaling and sampling."""

import datetime
import math

import pytest
from pyspark.sql import functions as F

from tallymill.functions.dates import days_apart
from tallymill.operators import columns, sampling
from tallymill.operators.encoding import Scaler, TableEncoder
from tallymill.plans.listing_views import repair_postcode
from tallymill.plans.listings import SPLIT_FRACTIONS, listing_three_way_split
from tests.support import assert_rows, collect_rows


def test_rejects_unknown_columns_and_mismatched_name_counts(spark):
    with pytest.raises(ValueError, match="absent"):
        columns.drop_columns(spark.range(1), ["absent"])
    with pytest.raises(ValueError, match="2 names"):
        columns.rename_by_position(spark.range(1), ["a", "b"])


def test_range_filters_are_inclusive_by_default(spark):
    df = spark.createDataFrame(
        [(value,) for value in (29, 30, 31, 140, 141, None)], ["Sale.Price"]
    )
    assert_rows(
        columns.filter_by_ranges(df, [("Sale.Price", 30, 140)]), [(30,), (31,), (140,)]
    )
    assert_rows(
        columns.filter_by_ranges(df, [("Sale.Price", 30, 140)], inclusive=False),
        [(31,)],
    )


def test_null_rule_result_counts_as_failure(spark):
    df = spark.createDataFrame([(1, 1), (1, None), (None, 0)], "a int, b int")
    rules = {"a": F.col("a") > 0, "b": F.col("b") > 0}
    assert_rows(columns.filter_by_rules(df, rules), [(1, 1, [])])
    assert_rows(
        columns.filter_by_rules(df, rules, "any"), [(1, 1, []), (1, None, ["b"])]
    )


def test_postcode_repair_is_exact_and_idempotent(spark):
    cases = {
        "2804": "28004",
        "28002\n20882": "28002",
        "28012 ": "28012 ",
        " 28012": None,
        "28": None,
        "": None,
        None: None,
    }
    repaired_col = repair_postcode(F.col("zipcode"))
    postcodes_df = spark.createDataFrame([(code,) for code in cases], "zipcode string")
    result_df = postcodes_df.select(
        "zipcode", repaired_col, repair_postcode(repaired_col)
    )
    assert_rows(
        result_df, [(code, repaired, repaired) for code, repaired in cases.items()]
    )


def test_days_apart_is_null_for_invalid_dates(spark):
    cases = {
        "2017-12-01": 30,
        "2018-01-02": 2,
        "2017-02-30": None,
        "2017-1-5": None,
        "2017-12-01\n": None,
        "": None,
    }
    df = spark.createDataFrame([(text,) for text in cases], "text string")
    assert_rows(
        df.select("text", days_apart(F.col("text"), datetime.date(2017, 12, 31))),
        list(cases.items()),
    )


def test_encoder_applies_fitted_state_to_new_data(spark, tmp_path, either_join):
    schema = "id int, size double, kind string, unknown string"
    train_rows = [
        (1, 10.0, "b", None),
        (2, 9.0, "B", None),
        (3, None, "b", None),
        (4, None, "B", None),
        (5, None, "", None),
    ]
    encoder = TableEncoder.fit(
        spark.createDataFrame(train_rows, schema), ["size"], ["kind", "unknown"]
    )
    encoder.save(str(tmp_path))
    test_df = spark.createDataFrame(
        [
            (1, None, None, None),
            (2, 5.0, "new", "x"),
            (3, 1.0, "", None),
            (4, 1.0, "b", None),
        ],
        schema,
    )
    for fitted_encoder in (encoder, TableEncoder.load(spark, str(tmp_path))):
        assert_rows(
            fitted_encoder.apply(test_df),
            [(1, 9.0, 1, None), (2, 5.0, 3, 0), (3, 1.0, 0, None), (4, 1.0, 2, None)],
        )


@pytest.mark.parametrize(
    ("fit", "scaled"), [(Scaler.standard, 3.0), (Scaler.min_max, 2.0)]
)
def test_scalers_handle_constant_and_empty_columns(spark, fit, scaled):
    schema = "a int, constant double, empty double"
    scaler = fit(
        spark.createDataFrame(
            [(0, 0.1, None), (4, 0.1, None), (None, 0.1, None)], schema
        ),
        ["a", "constant", "empty"],
    )
    scaled_df = scaler.apply(spark.createDataFrame([(8, 2.1, 5.0)], schema))
    assert_rows(
        scaled_df.withColumn("back", scaler.restored("a", F.col("a"))),
        [(scaled, 2.0, None, 8.0)],
    )


def test_random_split_matches_configured_fractions(spark, tables):
    sizes = dict(
        collect_rows(listing_three_way_split(spark, tables).groupBy("split").count())
    )
    total = sum(sizes.values())
    for name, fraction in SPLIT_FRACTIONS.items():
        assert abs(sizes[name] - total * fraction) <= 4 * math.sqrt(
            total * fraction * (1 - fraction)
        )


def test_holdout_fold_uses_floor_division_for_negative_keys(spark):
    folds_df = spark.range(-30, 30).select("id", sampling.holdout_fold("id", 4, 5))
    assert_rows(folds_df, [(key, key // 4 % 5) for key in range(-30, 30)])


def test_balanced_sample_is_exact_uniform_and_independent_of_partitioning(
    spark, either_join
):
    ratings_df = spark.range(6000).selectExpr(
        "id", "CASE WHEN id < 5000 THEN 5 WHEN id < 5300 THEN 1 END AS stars"
    )

    def draw_sample(df, seed):
        return set(
            collect_rows(
                sampling.mark_balanced_sample(df, "stars", "id", 1000, seed).filter(
                    "in_sample"
                ),
                "stars",
                "id",
            )
        )

    sample = draw_sample(ratings_df, 1)
    assert sum(stars == 5 for stars, _ in sample) == 1000 and len(sample) == 1300
    assert 440 < sum(key < 2500 for _, key in sample) < 560
    assert (
        sample
        == draw_sample(ratings_df.repartition(3), 1)
        != draw_sample(ratings_df, 2)
    )
