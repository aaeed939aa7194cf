"""Cost search for a linear support-vector classifier, with all candidates and folds trained in the same passes.

Each model minimises 0.5 * ||w||^2 + cost * sum(max(0, 1 - y * f(x))^2). That is a ridge regression on the rows inside
the margin, so Newton's method (Keerthi and DeCoste, 2005) needs only their cross products, and converges in about ten
steps. One pass aggregates those products for every model, whereas fitting them separately would take thousands.
"""

import operator
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallymill.functions.arrays import batch_to_matrix, with_positional_names
from tallymill.operators.moments import Moments, drop_incomplete_rows, fold_moments
from tallymill.operators.parallel import reduce_partitions

_TEST_FOLD = -1
_MAX_PASSES = 100
_TOLERANCE = 1e-9


@dataclass(frozen=True)
class CostSearch:
    """Mean cross-validation accuracy for each cost, and test accuracy of its model fitted on all training rows."""

    train_count: int
    cv_accuracy: list[float]
    test_accuracy: list[float | None]


def search_costs(
    df: DataFrame,
    features: Sequence[str],
    is_positive: Column,
    split: Column,
    fold: Column,
    costs: Sequence[float],
) -> CostSearch:
    """Cross-validate every cost. ``df`` is scanned once per iteration, so checkpoint it first."""
    fold = F.when(split == "test", _TEST_FOLD).otherwise(fold)
    fold_stats = fold_moments(df, features, fold)
    train_folds = [fold_id for fold_id in fold_stats if fold_id != _TEST_FOLD]
    if len(train_folds) < 2:
        raise ValueError("cross-validation needs train rows in at least two folds")
    held_out = [*train_folds, _TEST_FOLD]
    training_sets = [
        Moments.pooled(features, [fold_stats[i] for i in train_folds if i != j])
        for j in held_out
    ]
    train = training_sets[-1]

    # All models share one feature scale. Standardising a model on its own training set only changes its penalty.
    scale = np.where(train.varies, train.deviation(sample=False), 1)
    scale_ratios = [
        np.where(stats.varies, stats.deviation(sample=False) / scale, 1)
        for stats in training_sets
    ]
    models = _ModelGrid(
        left_out=np.repeat(held_out, len(costs)),
        costs=np.tile(costs, len(held_out)),
        penalties=np.repeat(
            [np.append(ratio**2, 0) for ratio in scale_ratios], len(costs), axis=0
        ),
    )
    scaled = [
        (F.col(name) - float(mean)) / float(stddev)
        for name, mean, stddev in zip(features, train.mean, scale)
    ]
    design = drop_incomplete_rows(df, features).select(
        fold, *scaled, F.lit(1.0), F.when(is_positive, 1.0).otherwise(-1.0)
    )

    correct = dict(
        zip(
            held_out,
            models.train(with_positional_names(design)).reshape(
                len(held_out), len(costs)
            ),
        )
    )
    accuracy = {
        fold_id: correct[fold_id] / stats.count for fold_id, stats in fold_stats.items()
    }
    test_accuracy = (
        accuracy[_TEST_FOLD].tolist()
        if _TEST_FOLD in fold_stats
        else [None] * len(costs)
    )
    return CostSearch(
        train.count,
        np.mean([accuracy[i] for i in train_folds], axis=0).tolist(),
        test_accuracy,
    )


@dataclass(frozen=True)
class _ModelGrid:
    """All models in a grid search. Each array has one entry per model: its held-out fold, its cost, and the penalty
    on each of its weights, the last of which is the unpenalised intercept."""

    left_out: np.ndarray
    costs: np.ndarray
    penalties: np.ndarray

    def train(self, design: DataFrame) -> np.ndarray:
        """Train all models and return the number of held-out rows that each classifies correctly.

        ``design`` holds the fold, the features, a constant 1 and the label (-1 or +1). If a Newton step increases a
        model's objective, that model backtracks by halving the step.
        """
        accepted, trial = np.zeros((2, *self.penalties.shape))
        best_loss = np.full(len(self.costs), np.inf)
        correct = np.zeros(len(self.costs))
        for _ in range(_MAX_PASSES):
            products, hits = self._margin_products(design, trial)
            loss, step, newton_decrement_sq = self._newton_step(products, trial)
            improved = loss <= best_loss * (1 + _TOLERANCE)
            accepted[improved], best_loss[improved], correct[improved] = (
                trial[improved],
                loss[improved],
                hits[improved],
            )
            if (
                improved.all()
                and (newton_decrement_sq <= _TOLERANCE * (1 + best_loss)).all()
            ):
                return correct
            trial = np.where(improved[:, None], trial - step, (accepted + trial) / 2)
        raise ArithmeticError(
            f"the classifiers did not converge in {_MAX_PASSES} passes"
        )

    def _margin_products(
        self, design: DataFrame, weights: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Compute each model's cross products over in-margin training rows and correct held-out count in one pass."""
        size = weights.shape[1] + 1
        i, j = np.triu_indices(size)

        def aggregate_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[np.ndarray]:
            for batch in batches:
                folds, rows = np.hsplit(batch_to_matrix(batch), [1])
                scores = rows[:, :-1] @ weights.T
                labels = rows[:, -1:]
                in_margin = (
                    (scores * labels < 1)
                    & (folds != self.left_out)
                    & (folds != _TEST_FOLD)
                )
                hits = ((scores > 0) == (labels > 0)) & (folds == self.left_out)
                yield np.column_stack(
                    [
                        in_margin.T.astype(float) @ (rows[:, i] * rows[:, j]),
                        hits.sum(axis=0),
                    ]
                )

        sums = reduce_partitions(design, aggregate_batches, operator.add)
        products = np.zeros((len(weights), size, size))
        products[:, i, j] = products[:, j, i] = sums[:, :-1]
        return products, sums[:, -1]

    def _newton_step(
        self, products: np.ndarray, weights: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each model's objective at ``weights``, the step to subtract, and the squared Newton decrement."""
        residual_coefs = np.column_stack([weights, -np.ones(len(weights))])
        loss = np.einsum("mi,mij,mj->m", residual_coefs, products, residual_coefs)
        scaled_products = 2 * self.costs[:, None, None] * products[:, :-1]
        hessian = scaled_products[:, :, :-1] + (self.penalties + _TOLERANCE)[
            :, :, None
        ] * np.eye(weights.shape[1])
        gradient = self.penalties * weights + np.einsum(
            "mij,mj->mi", scaled_products, residual_coefs
        )
        step = np.linalg.solve(hessian, gradient[:, :, None])[:, :, 0]
        return (
            (self.penalties * weights**2).sum(axis=1) / 2 + self.costs * loss,
            step,
            (gradient * step).sum(axis=1),
        )
