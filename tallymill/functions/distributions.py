"""Tail probabilities and quantiles for test statistics. Applied to group aggregates, never to individual rows."""

import math

import numpy as np

MIN_P_VALUE = 1e-12


def _stirling_remainder(x: float) -> float:
    """Return the difference between log Gamma(x) and its Stirling approximation."""
    if x < 20:
        return math.lgamma(x) - (
            (x - 0.5) * math.log(x) - x + 0.5 * math.log(2 * math.pi)
        )
    return (
        1 / 12 - (1 / 360 - (1 / 1260 - 1 / (1680 * x * x)) / (x * x)) / (x * x)
    ) / x


def _beta_kernel(x: float, y: float, a: float, b: float) -> float:
    """Compute x^a * y^b / B(a, b) for y = 1 - x, centred on the mean to keep precision for counts in the billions."""
    deviation = x * b - y * a

    def log_ratio(value: float, shape: float, delta: float) -> float:
        return (
            math.log1p(delta / shape)
            if abs(delta) < shape / 2
            else math.log(value * (a + b) / shape)
        )

    exponent = a * log_ratio(x, a, deviation) + b * log_ratio(y, b, -deviation)
    exponent += (
        _stirling_remainder(a + b) - _stirling_remainder(a) - _stirling_remainder(b)
    )
    return math.exp(exponent) * math.sqrt(a * b / (2 * math.pi * (a + b)))


def beta_cdf(x: float, a: float, b: float, y: float | None = None) -> float:
    """Evaluate the regularised incomplete beta function using its continued fraction (DLMF 8.17.22).

    Pass ``y`` = 1 - x when it is known more precisely than subtraction would give.
    """
    y = 1 - x if y is None else y
    if x <= 0 or y <= 0:
        return float(y <= 0)
    use_symmetry = x > (a + 1) / (a + b + 2)
    if use_symmetry:
        x, y, a, b = y, x, b, a
    fraction, lentz_c, lentz_d = 1.0, 1.0, 0.0
    for index in range(1, 400 + 20 * math.isqrt(int(a + b))):
        m = index // 2
        term = (
            (-(a + m) * (a + b + m) if index % 2 else m * (b - m))
            * x
            / ((a + index - 1) * (a + index))
        )
        lentz_c = (1 + term / lentz_c) or 1e-300
        lentz_d = 1 / ((1 + term * lentz_d) or 1e-300)
        fraction *= lentz_c * lentz_d
        if index % 2 and abs(lentz_c * lentz_d - 1) < 1e-15:
            break
    tail = _beta_kernel(x, y, a, b) / (a * fraction)
    return 1 - tail if use_symmetry else tail


def beta_quantile(probability: float, a: float, b: float) -> float:
    """Invert ``beta_cdf`` with Newton's method, falling back to bisection when a step would leave the bracket."""
    low, high, x = 0.0, 1.0, a / (a + b)
    for _ in range(200):
        residual = beta_cdf(x, a, b) - probability
        low, high = (x, high) if residual < 0 else (low, x)
        density = _beta_kernel(x, 1 - x, a, b) / (x * (1 - x))
        step = residual / density if density else math.inf
        if min(abs(step), high - low) <= 1e-14 * x:
            break
        x = x - step if low < x - step < high else (low + high) / 2
    return x


def f_upper_tail(statistic: float, df_between: float, df_within: float) -> float:
    scale = df_within + df_between * statistic
    return beta_cdf(
        df_within / scale, df_within / 2, df_between / 2, df_between * statistic / scale
    )


def chi_squared_upper_tail(statistic: float, df: int) -> float:
    """Compute the upper-tail probability using the finite series for integer ``df`` (DLMF 8.4.6 and 8.8.6)."""
    x = statistic / 2
    if x <= 0:
        return 1.0
    shapes = (df / 2 - k for k in range(1, df // 2 + 1))
    series = math.fsum(
        math.exp(shape * math.log(x) - x - math.lgamma(shape + 1)) for shape in shapes
    )
    return min(series + (math.erfc(math.sqrt(x)) if df % 2 else 0.0), 1.0)


def t_two_sided(statistic: float, df: float) -> float:
    return f_upper_tail(statistic * statistic, 1, df)


def t_critical(confidence: float, df: float) -> float:
    """Return the two-sided critical value of Student's t distribution."""
    quantile = beta_quantile(confidence, 0.5, df / 2)
    return math.sqrt(df * quantile / (1 - quantile))


def clopper_pearson(
    successes: int, trials: int, confidence: float
) -> tuple[float, float]:
    tail = (1 - confidence) / 2
    failures = trials - successes
    low = beta_quantile(tail, successes, failures + 1) if successes else 0.0
    high = beta_quantile(1 - tail, successes + 1, failures) if failures else 1.0
    return low, high


def binomial_two_sided(successes: int, trials: int, probability: float) -> float:
    """Return the two-sided binomial p-value: twice the smaller tail, including the observed count."""
    failures = trials - successes
    lower_tail = beta_cdf(1 - probability, failures, successes + 1) if failures else 1.0
    upper_tail = beta_cdf(probability, successes, failures + 1) if successes else 1.0
    return min(1.0, 2 * min(lower_tail, upper_tail))


class StudentisedRange:
    """Studentised range distribution for ``groups`` normal values and ``df`` degrees of freedom.

    The CDF of the unscaled range is precomputed, and tail probabilities average it over the distribution of the
    independent standard deviation estimate. Both integrands are smooth and vanish at their endpoints, so uniform
    grids are accurate to about six decimal places.
    """

    _STEP, _REACH, _STRIDE = 0.0025, 9.0, 20

    def __init__(self, groups: int, df: float):
        z = np.arange(-self._REACH, self._REACH, self._STEP)
        normal_cdf = np.array([math.erfc(-value / math.sqrt(2)) / 2 for value in z])
        self._widths = np.arange(len(z)) * self._STEP
        self._range_cdf = np.zeros(len(z))
        for max_index in range(0, len(z), self._STRIDE):
            interval_probs = (
                normal_cdf[max_index]
                - normal_cdf[np.maximum(max_index - np.arange(len(z)), 0)]
            )
            self._range_cdf += math.exp(-z[max_index] ** 2 / 2) * interval_probs ** max(
                groups - 1, 1
            )
        self._range_cdf /= self._range_cdf[-1]

        half_width = 8 / math.sqrt(2 * df)
        log_stddevs = np.linspace(
            -half_width - 20 / df, min(half_width, 2.5), 1000 if df < 30 else 200
        )
        density = np.exp(df * (log_stddevs - np.expm1(2 * log_stddevs) / 2))
        self._deviations = np.exp(log_stddevs)
        self._weights = density / density.sum()

    def upper_tail(self, statistics: np.ndarray) -> np.ndarray:
        cdf = np.zeros(len(statistics))
        for stddev, weight in zip(self._deviations, self._weights):
            cdf += weight * np.interp(
                statistics * stddev, self._widths, self._range_cdf
            )
        return np.clip(1 - cdf, 0, 1)
