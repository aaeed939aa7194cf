import tracemalloc
from dataclasses import replace

import numpy as np
import pytest
from tallymill.models.recurrent import _sum_rows_by_group, word_lstm
from tallymill.plans import price_features
from tests.support import assert_rows, collect_rows


def test_lstm_supports_both_directions_and_masks_padding():
    forward_lstm, reverse_lstm = (
        word_lstm("lstm", 5, 3, 2, reverse) for reverse in (False, True)
    )
    weights = forward_lstm.initial_weights(0)
    forward_output, _ = forward_lstm.forward(weights, np.array([[1, 2, 3]]))
    assert forward_output == pytest.approx(
        reverse_lstm.forward(weights, np.array([[3, 2, 1, 0, 0]]))[0]
    )
    assert not forward_lstm.forward(weights, np.zeros((2, 4), int))[0].any()


def compute_mse_and_baseline(pdf):
    """Return the MSE of each split and the test MSE of a baseline that predicts the mean training price."""
    mse_by_split = ((pdf.predicted_price - pdf.price) ** 2).groupby(pdf.split).mean()
    return (
        mse_by_split,
        (
            (pdf[pdf.split == "test"].price - pdf[pdf.split == "train"].price.mean())
            ** 2
        ).mean(),
    )


def test_image_dataset_rows_and_photos_have_matching_ids(spark, tables, tmp_path):
    ids = collect_rows(
        price_features.listing_image_dataset_job(spark, tables, str(tmp_path)), "id"
    )
    assert_rows(
        spark.read.csv(str(tmp_path / "rows"), header=True).selectExpr("bigint(id)"),
        ids,
    )
    assert_rows(spark.read.parquet(str(tmp_path / "photos")).select("listing_id"), ids)


def test_lstm_sums_word_gradients_without_allocating_per_element_index():
    gradients = np.ones((4000, 256), np.float32)
    group_ids = np.sqrt(np.arange(4000)).astype(int)
    tracemalloc.start()
    try:
        sums = _sum_rows_by_group(gradients, group_ids)
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert (
        sums == np.bincount(group_ids)[:, None]
    ).all() and peak_bytes < gradients.nbytes
