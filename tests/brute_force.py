"""Brute-force reference implementations of the statistics, sharing no code with the library."""

import itertools
import math

import numpy as np
import pandas as pd

_NODES, _WEIGHTS = np.polynomial.legendre.leggauss(400)


def integrate(integrand, low: float, high: float) -> float:
    return float(
        _WEIGHTS @ integrand(low + (high - low) * (_NODES + 1) / 2) * (high - low) / 2
    )


def f_survival(statistic: float, df1: int, df2: int) -> float:
    """Compute the F survival function by quadrature, substituting tan(angle)^2 = df1 * F / df2."""

    def density(angle):
        return np.sin(angle) ** (df1 - 1) * np.cos(angle) ** (df2 - 1)

    start = math.atan(math.sqrt(df1 * statistic / df2))
    return integrate(density, start, math.pi / 2) / integrate(density, 0, math.pi / 2)


def binomial_cdf(successes: int, trials: int, probability: float) -> float:
    return sum(
        math.comb(trials, k) * probability**k * (1 - probability) ** (trials - k)
        for k in range(successes + 1)
    )


def anova(values: pd.Series, groups: pd.Series) -> tuple[float, float, float, float]:
    """Return the between-group and within-group sums of squares, the F-statistic and the p-value."""
    means = values.groupby(groups).transform("mean")
    ss_between = ((means - values.mean()) ** 2).sum()
    ss_within = ((values - means) ** 2).sum()
    df1 = groups.nunique() - 1
    df2 = len(values) - groups.nunique()
    statistic = ss_between / df1 / (ss_within / df2)
    return ss_between, ss_within, statistic, max(f_survival(statistic, df1, df2), 1e-12)


def kernel_density(values: np.ndarray, grid: np.ndarray) -> tuple[float, np.ndarray]:
    """Return Silverman's bandwidth and the Gaussian kernel density estimate on the grid."""
    scaled_iqr = np.subtract(*np.quantile(values, [0.75, 0.25])) / 1.34 or math.inf
    bandwidth = 0.9 * min(values.std(ddof=1), scaled_iqr) * len(values) ** -0.2
    kernels = np.exp(-0.5 * ((grid[:, None] - values) / bandwidth) ** 2)
    return bandwidth, kernels.mean(axis=1) / bandwidth / math.sqrt(2 * math.pi)


def build_design_matrix(df: pd.DataFrame, terms: list[str]) -> pd.DataFrame:
    """Build a matrix of an intercept, the numeric terms and one-hot encoded categorical terms (first level dropped)."""
    features = df[list(terms)].assign(intercept=1.0)
    return pd.get_dummies(features, prefix_sep="=", drop_first=True).astype(float)


def fit_ols(
    df: pd.DataFrame, terms: list[str], label: str
) -> tuple[pd.Series, pd.Series, float, int]:
    """Fit an OLS model and return the coefficients, standard errors, residual sum of squares and rank."""
    matrix = build_design_matrix(df, terms)
    pseudoinverse = np.linalg.pinv(matrix)
    coefficients = pseudoinverse @ df[label]
    rank = int(np.linalg.matrix_rank(matrix))
    rss = float(((matrix @ coefficients - df[label]) ** 2).sum())
    std_errors = np.sqrt((pseudoinverse**2).sum(axis=1) * rss / max(len(df) - rank, 1))
    return (
        pd.Series(coefficients, matrix.columns),
        pd.Series(std_errors, matrix.columns),
        rss,
        rank,
    )


def select_stepwise(
    df: pd.DataFrame, terms: list[str], label: str, bidirectional: bool
) -> list[tuple]:
    """Run stepwise selection by AIC and return ``(aic, changed term, terms, rank, rss)`` for each step."""

    def score_model(changed_term, selected_terms):
        _, _, rss, rank = fit_ols(df, sorted(selected_terms), label)
        return (
            len(df) * math.log(rss / len(df)) + 2 * rank,
            changed_term,
            sorted(selected_terms),
            rank,
            rss,
        )

    steps = [score_model(None, terms)]
    while candidates := [
        score_model(term, set(steps[-1][2]) ^ {term})
        for term in (terms if bidirectional else steps[-1][2])
    ]:
        if min(candidates)[0] >= steps[-1][0] - 1e-7:
            break
        steps.append(min(candidates))
    return steps


def complete_linkage(
    distances: dict[tuple[str, str], float], cut_height: float
) -> tuple[dict[str, str], list[tuple]]:
    """Return the cluster labels at ``cut_height`` and the full merge history."""
    clusters = {name: [name] for name, _ in distances}
    labels = {name: name for name in clusters}
    merges = []
    while len(clusters) > 1:
        height, first, second = min(
            (
                max(
                    distances[pair]
                    for pair in itertools.product(clusters[a], clusters[b])
                ),
                a,
                b,
            )
            for a, b in itertools.combinations(sorted(clusters), 2)
        )
        clusters[first] += clusters.pop(second)
        merges.append((first, second, height))
        if height <= cut_height:
            labels |= dict.fromkeys(clusters[first], first)
    return labels, merges


def find_nearest_neighbours(ids: list[int], vectors: np.ndarray, k: int) -> list[tuple]:
    """Return ``(id, neighbour, rank, distance)`` for each vector's ``k`` nearest neighbours by Euclidean distance."""
    rows = []
    for query_id, vector in zip(ids, vectors):
        distances = np.sqrt(((vector - vectors) ** 2).sum(axis=1))
        nearest = sorted(
            (distance, other_id)
            for distance, other_id in zip(distances.tolist(), ids)
            if other_id != query_id
        )[:k]
        rows += [
            (query_id, other_id, rank, distance)
            for rank, (distance, other_id) in enumerate(nearest, 1)
        ]
    return rows


def pairwise_jaccard(sets: dict[int, set]) -> list[tuple]:
    """Return ``(a, b, intersection size, union size, cosine similarity)`` for every pair of sets."""
    return [
        (
            a,
            b,
            len(x & y),
            len(x | y),
            len(x & y) / math.sqrt(len(x) * len(y)) if x and y else None,
        )
        for (a, x), (b, y) in itertools.combinations(sorted(sets.items()), 2)
    ]
