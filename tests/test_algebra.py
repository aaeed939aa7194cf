"""Tests for least squares, gradient descent, decompositions and neighbour search."""

import tracemalloc

import numpy as np
import pytest
from pyspark.sql import functions as F

from tallymill.functions import numbers
from tallymill.models.linear import gradient_descent, stepwise_search
from tallymill.operators.moments import moments
from tallymill.operators.parallel import apply_to_cogroups
from tallymill.plans import houses
from tallymill.sources.files import write_csv
from tallymill.sources.inline import create_inline_dataframe
from tests.support import assert_rows, make_input_table


def make_points(spark, vectors):
    return create_inline_dataframe(
        spark,
        enumerate(np.asarray(vectors, float).tolist()),
        "id bigint, vector array<double>",
    )


def test_vector_expressions(spark):
    a = F.lit([1, 2, 3])
    b = F.lit([3, 2, 1])
    zero = F.lit([0, 0, 0])
    result_df = spark.range(1).select(
        numbers.dot(a, b),
        numbers.cosine(a, b),
        numbers.cosine(a, zero),
        numbers.squared_distance(a, b),
    )
    assert result_df.first() == (10.0, pytest.approx(5 / 7), None, 8.0)


def test_house_regression_excludes_out_of_range_rows(spark, tmp_path):
    sales = [
        (0, 50_000, 5),
        (4000, 90_000, 5),
        (1000, 60_000, 9),
        (4001, 1, 5),
        (10, 49_999, 5),
        (None, 70_000, 5),
    ]
    rows = [
        dict(zip(("gr_liv_area", "sale_price", "overall_qual"), sale)) for sale in sales
    ]
    export_path = str(tmp_path / "export")
    write_csv(make_input_table(spark, "house_prices", rows), export_path)
    expected = [
        (i, area, 50_000 + 10 * area, 50_000.0, 10.0, 3)
        for i, area in enumerate(np.linspace(-500, 4500, 1000))
    ]
    assert_rows(houses.run_house_regression(spark, export_path), expected)
    assert houses.run_house_regression(
        spark, export_path, [*houses.PLAUSIBLE_RANGES, ("overall_qual", 1, 5)]
    ).isEmpty()


def test_gradient_descent_on_moments_matches_descent_on_rows(spark):
    values = (
        np.random.default_rng(7).normal([5, 100, 0], [1, 30, 9], (50, 3)).cumsum(axis=1)
    )
    design_matrix = np.column_stack(
        [
            np.ones(50),
            (values[:, :2] - values[:, :2].mean(axis=0))
            / values[:, :2].std(axis=0, ddof=1),
        ]
    )
    weights, expected = np.array([0.5, -1, 2]), []
    for step in range(1, 41):
        errors = design_matrix @ weights - values[:, 2]
        weights = weights - 0.1 * design_matrix.T @ errors / 50
        expected.append((step, np.mean(errors**2), *weights))
    sample_moments = moments(
        spark.createDataFrame(values.tolist(), ["a", "b", "y"]), ["a", "b", "y"]
    )
    assert_rows(
        gradient_descent(sample_moments, ["a", "b"], "y", [0.5, -1, 2], 0.1, 40),
        expected,
    )


def test_bidirectional_stepwise_search_can_restore_dropped_term():
    rss = {"abcd": 10, "bcd": 9, "cd": 8, "d": 7, "ad": 6}
    path = stepwise_search(
        "abcd", 100, lambda terms: (1, rss.get("".join(terms), 99)), allow_adding=True
    )
    assert [(step.action, step.term) for step in path[1:]] == [
        ("drop", "a"),
        ("drop", "b"),
        ("drop", "c"),
        ("add", "a"),
    ]


def generate_near_duplicate_vectors(num_duplicates, num_distinct):
    """Generate well-separated vectors followed by near-duplicates that differ only in their last digits."""
    rng = np.random.default_rng(24)
    return np.vstack(
        [
            rng.normal(size=(num_distinct, 11)),
            rng.normal(1, 1e-11, (num_duplicates, 11)),
        ]
    )
