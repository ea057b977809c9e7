import math
from statistics import NormalDist

import pytest

from tillhouse.functions.probability import (
    chi_square_tail,
    f_tail,
    normal_tail,
    shapiro_wilk,
    t_two_sided,
)


def approx_relative(expected, rel=1e-9):
    return pytest.approx(expected, rel=rel, abs=0)


@pytest.mark.parametrize("x", [1e-6, 0.3, 1, 2.9, 4, 53.68, 900])
def test_chi_square_closed_forms(x):
    assert chi_square_tail(x, 1) == approx_relative(math.erfc(math.sqrt(x / 2)))
    assert chi_square_tail(x, 2) == approx_relative(math.exp(-x / 2))
    assert chi_square_tail(x, 12) == approx_relative(
        math.exp(-x / 2) * sum((x / 2) ** i / math.factorial(i) for i in range(6))
    )


@pytest.mark.parametrize("t", [1e-4, 0.5, 1, 3, 40])
def test_t_closed_forms(t):
    assert t_two_sided(t, 1) == approx_relative(1 - 2 * math.atan(t) / math.pi)
    assert t_two_sided(-t, 2) == approx_relative(1 - t / math.sqrt(2 + t * t))


@pytest.mark.parametrize("dof", [6, 500, 3e4, 1e6, 1e8, 1e9 + 1, 1e12, 1e16])
@pytest.mark.parametrize("f", [0.2, 1, 27])
def test_f_closed_form_holds_across_degrees_of_freedom(f, dof):
    assert f_tail(f, 2, dof) == approx_relative(
        math.exp(-dof / 2 * math.log1p(2 * f / dof))
    )


@pytest.mark.parametrize("dof", [1e8, 9e8, 1e13])
def test_t_approaches_the_normal_distribution(dof):
    assert t_two_sided(2.5, dof) == approx_relative(
        2 * NormalDist().cdf(-2.5), rel=1e-6
    )


@pytest.mark.parametrize("dof", [1e8, 1e9, 1e9 + 1, 3e10, 1e14])
def test_extreme_t_tails_exceed_normal_by_first_order_correction(dof):
    correction = NormalDist().pdf(30) * (30**3 + 30) / (2 * dof)
    assert t_two_sided(30, dof) - 2 * normal_tail(30) == approx_relative(
        correction, rel=2e-3
    )


def test_tail_probabilities_at_extremes():
    assert t_two_sided(0, 5) == chi_square_tail(0, 0) == 1
    assert normal_tail(37.2) == chi_square_tail(5000, 3) == t_two_sided(200, 1e5) == 0


def test_shapiro_wilk_on_published_samples():
    weights_of_men = [148, 154, 158, 160, 161, 162, 166, 170, 182, 195, 236]
    assert shapiro_wilk(weights_of_men) == pytest.approx((0.78881, 0.006704), abs=1e-5)
    assert shapiro_wilk([1, 2, 3, 4, 5]) == pytest.approx((0.98676, 0.9672), abs=1e-4)
    assert shapiro_wilk(list(range(1, 21))) == pytest.approx(
        (0.96038, 0.5514), abs=1e-4
    )
    assert shapiro_wilk([1, 2, 4]) == pytest.approx((0.96429, 0.6369), abs=1e-4)


@pytest.mark.parametrize("size", range(3, 51))
def test_shapiro_wilk_rejects_normality_with_single_outlier(size):
    assert shapiro_wilk([0] * (size - 1) + [1])[1] < 0.01


def test_shapiro_wilk_requires_three_values_and_nonzero_variance():
    assert shapiro_wilk([1, 2]) == shapiro_wilk([3, 3, 3, 3]) == (None, None)
