import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import functions as F
from tallymill.models.selection import CrossValidation, lasso_weights
from tallymill.models.svm import search_costs
from tallymill.plans.listing_views import CATEGORICAL_FEATURES, read_listings
from tallymill.plans.listings import run_listing_ingest
from tallymill.plans.listings_sql import TWO_WAY_SPLIT
from tallymill.plans.price_features import FEATURES, run_price_features
from tallymill.plans.price_features_sql import build_encoded_features_sql
from tallymill.sources.files import write_csv
from tests.support import (
    assert_matches_sql,
    assert_rows,
    collect_rows,
    run_sql_to_pandas,
)

FEATURE_SQL = build_encoded_features_sql(
    "SELECT * FROM listings", "id % 5 <> 0", f"{TWO_WAY_SPLIT} AS split"
)


@pytest.fixture(scope="module")
def rows(tables):
    return run_sql_to_pandas(tables, FEATURE_SQL)


def fit_min_norm(train, features, label, stddev):
    """Fit minimum-norm least squares on standardised features and return the weights and a prediction function."""

    def standardise(pdf):
        return (
            (pdf[features] - train[features].mean()) / stddev[features].replace(0, 1)
        ).to_numpy()

    weights = np.linalg.lstsq(
        standardise(train), train[label] - train[label].mean(), rcond=1e-8
    )[0]
    return weights, lambda pdf: standardise(pdf) @ weights + train[label].mean()


def mean_squared_error(predict, pdf):
    return ((predict(pdf) - pdf.price) ** 2).mean()


def test_price_features_from_csv_export(spark, tables, tmp_path, rows):
    export_path = str(tmp_path / "export")
    write_csv(read_listings(spark, tables), export_path, ";")
    assert_rows(
        run_listing_ingest(spark, export_path, str(tmp_path / "table")),
        collect_rows(read_listings(spark, tables).replace("", None)),
    )
    assert_matches_sql(
        run_price_features(spark, export_path, str(tmp_path)), tables, FEATURE_SQL
    )
    for split, pdf in rows.groupby("split"):
        assert_rows(
            spark.read.csv(str(tmp_path / split), sep=";", header=True).selectExpr(
                "bigint(id)"
            ),
            list(zip(pdf.id)),
        )
    outlier_bounds = spark.read.parquet(str(tmp_path / "price_fences")).first()
    assert (
        outlier_bounds.value_count
        == read_listings(spark, tables).where("id % 5 <> 0").count()
    )


@pytest.mark.parametrize("alpha", [0, 1e-9, 0.05, 0.5, 50])
def test_lasso_satisfies_kkt_conditions_with_collinear_features(alpha):
    rng = np.random.default_rng(14)
    x = rng.normal(size=(60, 6)).cumsum(axis=1)
    x = np.column_stack([x, x[:, 0], np.zeros(60)])
    gram = x.T @ x / 60
    xty = x.T @ (x[:, 0] - 2 * x[:, 3] + rng.normal(size=60)) / 60
    weights = lasso_weights(gram, xty, alpha)
    negative_gradient = xty - gram @ weights
    assert np.abs(negative_gradient).max() <= alpha + 1e-8 and weights[-1] == 0
    assert negative_gradient[weights != 0] == pytest.approx(
        alpha * np.sign(weights[weights != 0]), abs=1e-8
    )


def test_lasso_matches_mllib(spark, rows):
    train = rows[rows.split == "train"]
    features = train[FEATURES]
    scaled = (
        ((features - features.mean()) / features.std(ddof=0))
        .fillna(0)
        .assign(label=train.price)
    )
    vectors_df = spark.createDataFrame(scaled).select(
        array_to_vector(F.array(*FEATURES)).alias("features"), "label"
    )
    expected = (
        LinearRegression(elasticNetParam=1, regParam=0.7, tol=1e-12, maxIter=1000)
        .fit(vectors_df)
        .coefficients
    )
    cv = CrossValidation.of(
        spark.createDataFrame(rows), FEATURES, "price", F.col("split"), F.col("id") % 2
    )
    actual = [weight for _, weight in cv.standardised_weights(cv.lasso(cv.train, 0.7))]
    assert actual == pytest.approx(expected.toArray(), abs=1e-4) and actual.count(0) > 5


def test_svm_cost_search_matches_independent_fits(spark):
    rng = np.random.default_rng(15)
    data = pd.DataFrame(
        rng.normal([0, 50], [1, 20], (200, 2)), columns=["a", "b"]
    ).assign(fold=np.arange(200) % 4)
    data = data.assign(
        rare=(data.index == 0) * 1.0,
        y=np.sign(data.a + data.b / 20 - 3 + rng.normal(size=200)),
    )
    features = ["a", "b", "rare"]
    costs = [0.001, 0.01, 100]

    def score_fold(cost, holdout_fold):
        train = data[~data.fold.isin([holdout_fold, 3])]
        holdout = data[data.fold == holdout_fold]
        mean = train[features].mean()
        stddev = train[features].std(ddof=0).replace(0, 1)
        x, x_holdout = (
            ((pdf[features] - mean) / stddev).assign(one=1).to_numpy()
            for pdf in (train, holdout)
        )
        weights, y = np.zeros(4), train.y.to_numpy()
        for _ in range(20_000):
            gradient = weights * [1, 1, 1, 0] - 2 * cost * x.T @ (
                y * np.maximum(1 - y * (x @ weights), 0)
            )
            weights -= gradient / (1 + 4 * cost * len(x))
        return np.mean(np.sign(x_holdout @ weights) == holdout.y)

    split = F.when(F.col("fold") == 3, "test").otherwise("train")
    result = search_costs(
        spark.createDataFrame(data),
        features,
        F.col("y") > 0,
        split,
        F.col("fold"),
        costs,
    )
    assert result.cv_accuracy == pytest.approx(
        [np.mean([score_fold(cost, k) for k in range(3)]) for cost in costs]
    )
    assert result.test_accuracy == pytest.approx(
        [score_fold(cost, 3) for cost in costs]
    )


def best_tree_error(pdf, depth):
    """Return the sum of squared errors of a greedy regression tree that evaluates every split threshold."""
    residuals = pdf.price - pdf.price.mean()
    splits = []
    for feature in FEATURES if depth else []:
        left_stats = (
            residuals.groupby(pdf[feature]).agg(["sum", "size"]).cumsum().iloc[:-1]
        )
        gains = left_stats["sum"] ** 2 * (
            1 / left_stats["size"] + 1 / (len(pdf) - left_stats["size"])
        )
        splits += [(gains.max(), feature, gains.idxmax())] if len(gains) else []
    if not splits:
        return (residuals**2).sum()
    _, feature, threshold = max(splits)
    return sum(
        best_tree_error(child_pdf, depth - 1)
        for _, child_pdf in pdf.groupby(pdf[feature] <= threshold)
    )


def test_solvers_raise_on_non_convergence(spark, rows, monkeypatch):
    monkeypatch.setattr("tallymill.models.selection._MAX_SWEEPS", 0)
    monkeypatch.setattr("tallymill.models.svm._MAX_PASSES", 1)
    with pytest.raises(ArithmeticError, match="converge"):
        lasso_weights(np.eye(2), np.ones(2), 0.1)
    with pytest.raises(ArithmeticError, match="converge"):
        search_costs(
            spark.createDataFrame(rows),
            FEATURES,
            F.col("price") > 70,
            F.col("split"),
            F.col("id") % 2,
            [1.0],
        )
