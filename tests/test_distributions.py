import math

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallymill.functions import distributions
from tests import brute_force


@settings(deadline=None, derandomize=True)
@given(st.floats(0, 30), st.integers(1, 50), st.integers(1, 500))
def test_f_upper_tail_matches_numerical_integration(statistic, df1, df2):
    expected = brute_force.f_survival(statistic, df1, df2)
    assert distributions.f_upper_tail(statistic, df1, df2) == pytest.approx(
        expected, rel=1e-8
    )


@pytest.mark.parametrize(
    ("df", "critical"),
    [(1, 12.706205), (2, 4.302653), (10, 2.228139), (10**9, 1.959964)],
)
def test_t_critical_values(df, critical):
    assert distributions.t_critical(0.95, df) == pytest.approx(critical, abs=1e-6)


@settings(deadline=None, derandomize=True)
@given(st.integers(0, 200), st.integers(0, 200))
def test_clopper_pearson_and_binomial_test_match_binomial_cdf(successes, failures):
    trials = successes + failures
    low, high = distributions.clopper_pearson(successes, trials, 0.95)
    assert (
        brute_force.binomial_cdf(successes - 1, trials, low) == pytest.approx(0.975)
        if successes
        else low == 0
    )
    assert (
        brute_force.binomial_cdf(successes, trials, high) == pytest.approx(0.025)
        if failures
        else high == 1
    )
    expected = min(
        1, 2 * brute_force.binomial_cdf(min(successes, failures), trials, 0.5)
    )
    assert distributions.binomial_two_sided(successes, trials, 0.5) == pytest.approx(
        expected
    )


def test_clopper_pearson_matches_known_interval():
    assert distributions.clopper_pearson(55, 682, 0.95) == pytest.approx(
        (0.06132845, 0.10367897), abs=1e-8
    )


def test_clopper_pearson_matches_normal_approximation_for_large_samples():
    trials = 10**11
    low, high = distributions.clopper_pearson(trials // 10, trials, 0.95)
    assert (high - low) / 2 == pytest.approx(
        1.959964 * math.sqrt(0.09 / trials), rel=1e-4
    )


@pytest.mark.parametrize(
    ("groups", "df", "critical"),
    [(3, 1, 26.976), (3, 10, 3.877), (10, 20, 5.008), (20, 10**9, 5.012)],
)
def test_studentised_range_matches_reference_tables(groups, df, critical):
    p_values = distributions.StudentisedRange(groups, df).upper_tail(
        np.array([0, critical])
    )
    assert p_values == pytest.approx([1, 0.05], abs=6e-5)


@pytest.mark.parametrize("df", [1, 2, 7, 29, 30, 400])
def test_studentised_range_matches_t_test_for_two_groups(df):
    statistics = np.array([0.01, 0.5, 2, 6, 40])
    expected = [
        brute_force.f_survival(statistic**2 / 2, 1, df) for statistic in statistics
    ]
    assert distributions.StudentisedRange(2, df).upper_tail(
        statistics
    ) == pytest.approx(expected, abs=1e-6)


@pytest.mark.parametrize(
    ("df", "critical"),
    [(1, 3.841459), (2, 5.991465), (5, 11.070498), (100, 124.342113)],
)
def test_chi_squared_upper_tail_matches_reference_tables(df, critical):
    assert distributions.chi_squared_upper_tail(critical, df) == pytest.approx(
        0.05, abs=1e-7
    )
