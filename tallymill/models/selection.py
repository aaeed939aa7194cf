"""Cross-validated lasso and recursive feature elimination.

The moments of every fold are computed in one pass. They are sufficient to fit on any union of folds and evaluate on
any other fold, so hundreds of fits need only one scan of the rows.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallymill.models.linear import RANK_TOLERANCE, LinearModel
from tallymill.operators.moments import Moments, fold_moments

_TEST_FOLD = -1
_MAX_SWEEPS = 10_000
_TIE_TOLERANCE = 1e-9


def lasso_weights(gram: np.ndarray, cross: np.ndarray, alpha: float) -> np.ndarray:
    """Return the weights ``w`` that minimise ``0.5 * w @ gram @ w - cross @ w + alpha * sum(abs(w))``.

    Once the signs of the optimal weights are known, the problem reduces to a linear system. Coordinate descent updates
    the signs until that system's solution is optimal, which avoids slow convergence on correlated features.
    """
    tolerance = 1e-10 * np.abs(cross).max(initial=0)

    def is_optimal(weights: np.ndarray) -> bool:
        neg_grad = cross - gram @ weights
        kkt_violation = np.where(
            weights == 0,
            np.abs(neg_grad) - alpha,
            np.abs(neg_grad - alpha * np.sign(weights)),
        )
        return kkt_violation.max(initial=0) <= tolerance

    weights = shortest_solution(gram, cross)
    for _ in range(_MAX_SWEEPS):
        active = np.flatnonzero(weights)
        candidate = np.zeros(len(cross))
        candidate[active] = shortest_solution(
            gram[np.ix_(active, active)], (cross - alpha * np.sign(weights))[active]
        )
        if is_optimal(candidate):
            return candidate
        for i in np.flatnonzero(np.diag(gram)):
            residual_cov = cross[i] - gram[i] @ weights + gram[i, i] * weights[i]
            weights[i] = (
                np.sign(residual_cov) * max(abs(residual_cov) - alpha, 0) / gram[i, i]
            )
        if is_optimal(weights):
            return weights
    raise ArithmeticError(f"the lasso did not converge in {_MAX_SWEEPS} sweeps")


def shortest_solution(gram: np.ndarray, cross: np.ndarray) -> np.ndarray:
    """Return the minimum-norm least-squares weights. Constant features get a weight of exactly 0."""
    return (
        np.linalg.pinv(gram, rtol=RANK_TOLERANCE, hermitian=True)
        @ cross
        * (np.diag(gram) > 0)
    )


@dataclass(frozen=True)
class CrossValidation:
    """Moments of the training folds and the test set. Features are scaled by their training standard deviation."""

    features: Sequence[str]
    label: str
    folds: Sequence[Moments]
    train: Moments
    test: Moments | None

    @classmethod
    def of(
        cls,
        df: DataFrame,
        features: Sequence[str],
        label: str,
        split: Column,
        fold: Column,
    ) -> "CrossValidation":
        columns = [*features, label]
        fold_stats = fold_moments(
            df, columns, F.when(split == "test", _TEST_FOLD).otherwise(fold)
        )
        test = fold_stats.pop(_TEST_FOLD, None)
        if len(fold_stats) < 2:
            raise ValueError("cross-validation needs train rows in at least two folds")
        return cls(
            features,
            label,
            list(fold_stats.values()),
            Moments.pooled(columns, fold_stats.values()),
            test,
        )

    def errors(self, fit: Callable[[Moments], Sequence[LinearModel]]) -> list[float]:
        """Return the held-out mean squared error, averaged over folds, of each model that ``fit`` produces."""
        fold_errors = []
        for held_out in self.folds:
            train_stats = Moments.pooled(
                self.train.columns,
                [fold for fold in self.folds if fold is not held_out],
            )
            fold_errors.append(
                [model.mean_squared_error(held_out) for model in fit(train_stats)]
            )
        return np.mean(fold_errors, axis=0).tolist()

    def test_rmse(self, model: LinearModel) -> float | None:
        return model.mean_squared_error(self.test) ** 0.5 if self.test else None

    def standardised_weights(self, model: LinearModel) -> list[tuple[str, float]]:
        return list(
            zip(model.features, (model.weights * self._scale(model.features)).tolist())
        )

    def lasso(self, stats: Moments, alpha: float) -> LinearModel:
        """Fit a lasso that minimises half the MSE plus ``alpha`` times the L1 norm of the standardised weights."""
        return self._fit(
            stats, self.features, lambda gram, cross: lasso_weights(gram, cross, alpha)
        )

    def elimination(self, stats: Moments) -> list[tuple[LinearModel, str]]:
        """Return least-squares models from all features down to one, each paired with the feature eliminated next."""
        remaining, path = sorted(self.features), []
        while remaining:
            model = self._fit(stats, remaining, shortest_solution)
            importance = np.abs(model.weights * self._scale(remaining))
            least_important = remaining[
                np.argmax(importance <= importance.min() + _TIE_TOLERANCE)
            ]
            path.append((model, least_important))
            remaining = [name for name in remaining if name != least_important]
        return path

    def _scale(self, features: Sequence[str]) -> np.ndarray:
        stddev = self.train.select(features).deviation(sample=False)
        return np.where(stddev > 0, stddev, 1)

    def _fit(
        self, stats: Moments, features: Sequence[str], solve: Callable[..., np.ndarray]
    ) -> LinearModel:
        stats = stats.select([*features, self.label])
        scale = self._scale(features)
        covariance = stats.scatter / stats.count
        weights = solve(
            covariance[:-1, :-1] / np.outer(scale, scale), covariance[:-1, -1] / scale
        )
        return LinearModel(
            features, self.label, weights / scale, stats.mean[:-1], stats.mean[-1]
        )
