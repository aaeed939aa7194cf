"""Least-squares models solved from ``Moments``, so that any number of fits costs one pass over the rows."""

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallymill.functions.distributions import (
    MIN_P_VALUE,
    f_upper_tail,
    t_critical,
    t_two_sided,
)
from tallymill.functions.numbers import linear_combination
from tallymill.operators.joins import Lookup, lookup_join
from tallymill.operators.moments import Moments, drop_incomplete_rows, moments
from tallymill.operators.parallel import map_summaries
from tallymill.sources.inline import create_inline_dataframe

# An eigenvalue of the correlation matrix below this is rounding noise: the predictors are linearly dependent.
RANK_TOLERANCE = 1e-10


@dataclass(frozen=True)
class LinearModel:
    """A linear model on centred features: label = label_mean + sum(weight * (feature - feature_mean))."""

    features: Sequence[str]
    label: str
    weights: np.ndarray
    feature_means: np.ndarray
    label_mean: float

    @property
    def intercept(self) -> float:
        return float(self.label_mean - self.weights @ self.feature_means)

    def prediction(self) -> Column:
        """Return a column expression for the fitted value, which is null if any feature is null."""
        weights, means = (
            dict(zip(self.features, values))
            for values in (self.weights, self.feature_means)
        )
        return linear_combination(weights, means) + float(self.label_mean)

    def mean_squared_error(self, stats: Moments) -> float:
        """Compute the mean squared error from a dataset's moments, without rescanning its rows."""
        stats = stats.select([*self.features, self.label])
        residual_coefs = np.append(self.weights, -1)
        bias = residual_coefs @ (
            stats.mean - np.append(self.feature_means, self.label_mean)
        )
        return float(
            max(residual_coefs @ stats.scatter @ residual_coefs, 0) / stats.count
            + bias**2
        )


@dataclass(frozen=True)
class LeastSquares(LinearModel):
    """A full-rank least-squares fit, with the statistics needed for classical standard errors."""

    count: int
    rss: float
    total_squares: float
    inverse_scatter: np.ndarray

    @property
    def freedom(self) -> int:
        return self.count - len(self.features) - 1

    @property
    def r2(self) -> float:
        return 1 - self.rss / self.total_squares

    @property
    def adjusted_r2(self) -> float:
        return 1 - (1 - self.r2) * (self.count - 1) / self.freedom

    @property
    def residual_deviation(self) -> float:
        return math.sqrt(self.rss / self.freedom)

    def f_test(self) -> tuple[float, float]:
        """Return the F statistic against the intercept-only model, and its p-value."""
        statistic = (
            max(self.total_squares - self.rss, 0)
            / len(self.features)
            / (self.rss / self.freedom)
        )
        return statistic, max(
            f_upper_tail(statistic, len(self.features), self.freedom), MIN_P_VALUE
        )

    @property
    def has_residual(self) -> bool:
        """False for a constant label or a perfect fit, where standard errors and AIC are not meaningful."""
        return self.freedom > 0 and self.total_squares > 0 and self.r2 <= 1 - 1e-9

    def standard_error(
        self, contrast: np.ndarray, inverse_count_sum: float = 0.0
    ) -> float:
        """Return the standard error of ``weights @ contrast`` plus any independent label means.

        ``inverse_count_sum`` is the sum of the reciprocal row counts of those means.
        """
        return math.sqrt(
            self.rss
            / self.freedom
            * (inverse_count_sum + contrast @ self.inverse_scatter @ contrast)
        )

    def slopes(self) -> list[tuple[str, float, float]]:
        """Return ``(feature, weight, standard error)`` for each feature."""
        std_errors = map(self.standard_error, np.eye(len(self.features)))
        return list(zip(self.features, self.weights.tolist(), std_errors))

    def coefficient_table(self, confidence: float = 0.95) -> list[tuple]:
        """Return ``(term, estimate, standard error, t, p, lower limit, upper limit)`` rows, intercept first."""
        critical_value = t_critical(confidence, self.freedom)
        intercept = (
            "intercept",
            self.intercept,
            self.standard_error(self.feature_means, 1 / self.count),
        )
        table = []
        for term, estimate, std_error in [intercept, *self.slopes()]:
            p_value = max(t_two_sided(estimate / std_error, self.freedom), MIN_P_VALUE)
            limits = (
                estimate - critical_value * std_error,
                estimate + critical_value * std_error,
            )
            table.append(
                (term, estimate, std_error, estimate / std_error, p_value, *limits)
            )
        return table


def _solve(stats: Moments) -> tuple[int, np.ndarray, np.ndarray, float]:
    """Return the rank, pseudo-inverse scatter, weights and residual sum of squares. The last column is the label."""
    eigenvalues, eigenvectors = np.linalg.eigh(stats.correlation()[:-1, :-1])
    mask = eigenvalues > RANK_TOLERANCE
    norms = np.sqrt(np.where(stats.varies, np.diag(stats.scatter), 1))[:-1]
    basis = eigenvectors[:, mask] / norms[:, None]
    inverse = (basis / eigenvalues[mask]) @ basis.T
    weights = inverse @ stats.scatter[:-1, -1]
    return (
        int(mask.sum()),
        inverse,
        weights,
        float(max(stats.scatter[-1, -1] - weights @ stats.scatter[:-1, -1], 0)),
    )


def fit_least_squares(
    summary: Moments, features: Sequence[str], label: str
) -> LeastSquares | None:
    """Fit ordinary least squares with an intercept. Return None if the solution is not unique."""
    stats = summary.select([*features, label])
    rank, pinv, weights, rss = _solve(stats)
    if rank < len(features) or stats.count <= len(features):
        return None
    return LeastSquares(
        features,
        label,
        weights,
        stats.mean[:-1],
        stats.mean[-1],
        stats.count,
        rss,
        float(stats.scatter[-1, -1]),
        pinv,
    )


def fit_size(
    summary: Moments, features: Sequence[str], label: str
) -> tuple[int, float]:
    """Return the independent coefficient count and residual sum of squares, even for a rank-deficient fit."""
    rank, _, _, rss = _solve(summary.select([*features, label]))
    return rank + 1, rss


def gaussian_aic(count: int, rss: float, num_coefficients: int) -> float:
    """Compute AIC from the full normal likelihood, counting the variance as an additional parameter."""
    return count * (math.log(2 * math.pi * rss / count) + 1) + 2 * (
        num_coefficients + 1
    )


@dataclass(frozen=True)
class SearchStep:
    action: str
    term: str | None
    terms: list[str]
    parameters: int
    rss: float
    aic: float


def stepwise_search(
    terms: Sequence[str],
    count: int,
    evaluate: Callable[[list[str]], tuple[int, float]],
    allow_adding: bool,
    max_steps: float = math.inf,
    min_gain: float = 0.0,
) -> list[SearchStep]:
    """Run stepwise selection from the full model, taking the step that lowers AIC most and breaking ties by name.

    ``evaluate`` returns the parameter count and residual sum of squares of a model fitted on ``count`` rows.
    """

    def make_step(action: str, term: str | None, subset: set[str]) -> SearchStep:
        num_params, rss = evaluate(sorted(subset))
        return SearchStep(
            action,
            term,
            sorted(subset),
            num_params,
            rss,
            count * math.log(rss / count) + 2 * num_params,
        )

    path = [make_step("start", None, set(terms))]
    while len(path) <= max_steps:
        current = set(path[-1].terms)
        candidates = sorted(terms if allow_adding else current)
        next_steps = [
            make_step("drop" if term in current else "add", term, current ^ {term})
            for term in candidates
        ]
        best = min(next_steps, key=lambda step: step.aic, default=path[-1])
        if path[-1].aic - best.aic <= min_gain:
            break
        path.append(best)
    return path


def gradient_descent(
    summary: Moments,
    features: Sequence[str],
    label: str,
    start: Sequence[float],
    learning_rate: float,
    steps: int,
) -> list[tuple]:
    """Run full-batch gradient descent on standardised features.

    Return ``(step, mean squared error, intercept, *weights)`` per step, with the error taken before the update and the
    coefficients after it. The result is empty if any feature is constant. The gradient and loss are exact functions
    of the moments, so no step scans the rows.
    """
    if len(start) != len(features) + 1:
        raise ValueError("start needs the intercept and one weight per feature")
    stats = summary.select([*features, label])
    if not stats.varies[:-1].all():
        return []
    scale = np.append(stats.deviation(sample=True)[:-1], 1)
    covariance = stats.scatter / np.outer(scale, scale) / stats.count
    intercept = float(start[0])
    residual_coefs = np.append(np.array(start[1:], float), -1)
    history = []
    for step in range(1, steps + 1):
        bias = intercept - stats.mean[-1]
        gradient = covariance @ residual_coefs
        loss = bias**2 + residual_coefs @ gradient
        intercept -= learning_rate * bias
        residual_coefs[:-1] -= learning_rate * gradient[:-1]
        history.append(
            (step, float(loss), float(intercept), *residual_coefs[:-1].tolist())
        )
    return history


@dataclass(frozen=True)
class FactorMoments:
    """Moments for models with one categorical term of any cardinality.

    Fitting one intercept per level is equivalent to fitting the deviations from the level means (Frisch-Waugh-Lovell),
    so no indicator columns are built and the levels stay in a DataFrame. ``within`` holds the moments of those
    deviations, with its count reduced by the degrees of freedom that the indicators use.
    """

    factor: str
    levels: DataFrame
    level_count: int
    overall: Moments
    within: Moments

    @classmethod
    def of(cls, df: DataFrame, columns: Sequence[str], factor: str) -> "FactorMoments":
        """Compute the moments in two passes over the complete rows: one for level means, one for cross products."""
        rows = drop_incomplete_rows(df, [factor, *columns])
        # If a column is constant within a level, use that value as the mean so that its deviations are exactly 0.
        means = [
            F.when(F.max(name) > F.min(name), F.avg(name)).otherwise(F.min(name))
            for name in columns
        ]
        levels = Lookup.of(
            rows.groupBy(factor).agg(
                F.count("*").alias("rows"), F.array(*means).alias("mean")
            )
        )
        deviations = {
            f"_deviation{i}": F.col(name) - F.col("mean")[i]
            for i, name in enumerate(columns)
        }
        stats = moments(
            lookup_join(rows, levels, factor).withColumns(deviations),
            [*columns, *deviations],
        )
        within = replace(
            stats.select(list(deviations)),
            columns=columns,
            count=stats.count - max(levels.count - 1, 0),
        )
        return cls(factor, levels.rows, levels.count, stats.select(columns), within)

    def fit_size(self, terms: Sequence[str], label: str) -> tuple[int, float]:
        """Return the independent coefficient count and residual sum of squares. ``terms`` may include the factor."""
        if self.factor not in terms:
            return fit_size(self.overall, terms, label)
        num_params, rss = fit_size(
            self.within, [term for term in terms if term != self.factor], label
        )
        return num_params + self.level_count - 1, rss

    def coefficients(self, fit: LeastSquares) -> DataFrame:
        """Return ``(term, estimate, std_error)`` for a fit on ``within``, with the first level as the baseline."""
        factor = self.factor
        indexes = [
            self.within.columns.index(name) for name in (*fit.features, fit.label)
        ]
        baseline = self.levels.orderBy(factor).first()
        base_count = baseline["rows"]
        base_mean = np.array(baseline["mean"])[indexes]

        def estimate_effect(
            term: str, diff: np.ndarray, inverse_count_sum: float
        ) -> tuple[str, float, float]:
            return (
                term,
                float(diff[-1] - fit.weights @ diff[:-1]),
                fit.standard_error(diff[:-1], inverse_count_sum),
            )

        def estimate_level(level: dict) -> list[tuple]:
            diff = np.array(level["mean"])[indexes] - base_mean
            return [
                estimate_effect(
                    f"{factor}={level[factor]}",
                    diff,
                    1 / level["rows"] + 1 / base_count,
                )
            ]

        schema = "term string, estimate double, std_error double"
        shared_terms = [
            estimate_effect("intercept", base_mean, 1 / base_count),
            *fit.slopes(),
        ]
        level_effects = map_summaries(
            self.levels.filter(F.col(factor) != baseline[factor]),
            estimate_level,
            schema,
        )
        return create_inline_dataframe(
            self.levels.sparkSession, shared_terms, schema
        ).unionByName(level_effects)
