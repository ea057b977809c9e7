"""Tail probabilities for converting an aggregated test statistic to a p-value, which Spark SQL lacks."""

import math
from collections.abc import Iterator, Sequence
from decimal import Decimal, localcontext
from itertools import count
from statistics import NormalDist, fmean

MIN_P_VALUE = 1e-300

# Working precision for continued fractions. Iteration stops once half of these digits have converged.
_PRECISION_DIGITS = 80

# Polynomial coefficients of Royston's Shapiro-Wilk approximation (AS R94), lowest power first.
_OUTER_WEIGHTS = (
    (0.0, 0.221157, -0.147981, -2.071190, 4.434685, -2.706056),
    (0.0, 0.042981, -0.293762, -1.752461, 5.682633, -3.582633),
)
_SMALL_SAMPLE_BOUND = (-2.273, 0.459)
_SMALL_SAMPLE_MEAN = (0.5440, -0.39978, 0.025054, -0.0006714)
_SMALL_SAMPLE_LOG_STD = (1.3822, -0.77857, 0.062767, -0.0020322)
_LARGE_SAMPLE_MEAN = (-1.5861, -0.31082, -0.083751, 0.0038915)
_LARGE_SAMPLE_LOG_STD = (-0.4803, -0.082676, 0.0030302)


def normal_tail(z: float) -> float:
    """Return the probability that a standard normal variable exceeds ``z``."""
    return _flush_to_zero(math.erfc(z / math.sqrt(2)) / 2)


def chi_square_tail(statistic: float, dof: float) -> float:
    """Return the upper-tail probability of the chi-square distribution."""
    if statistic <= 0:
        return 1.0
    a, x = dof / 2, statistic / 2
    scale = math.exp(a * math.log(x) - x - math.lgamma(a))
    if x >= a + 1:
        fraction_terms = ((i * (a - i), x + 2 * i + 1 - a) for i in count(1))
        return _flush_to_zero(scale / _continued_fraction(x + 1 - a, fraction_terms))
    term = series_sum = 1 / a
    while term > series_sum * 1e-17:
        a += 1
        term *= x / a
        series_sum += term
    return 1 - scale * series_sum


def f_tail(statistic: float, dof_between: float, dof_within: float) -> float:
    """Return the upper-tail probability of the F distribution."""
    if statistic <= 0:
        return 1.0
    # With billions of rows, x is so close to 1 that the continued fraction's terms cancel in double precision.
    with localcontext(prec=_PRECISION_DIGITS):
        a = Decimal(dof_within) / 2
        b = Decimal(dof_between) / 2
        x = a / (a + b * Decimal(statistic))
        if x < (a + 1) / (a + b + 2):
            return _flush_to_zero(_incomplete_beta(a, b, x))
        return 1 - _incomplete_beta(b, a, 1 - x)


def t_two_sided(statistic: float, dof: float) -> float:
    """Return the two-sided p-value under Student's t distribution."""
    return f_tail(statistic * statistic, 1, dof)


def shapiro_wilk(
    sorted_values: Sequence[float],
) -> tuple[float, float] | tuple[None, None]:
    """Return W and its p-value for a sample in ascending order, or ``(None, None)`` if n < 3 or it is constant."""
    n = len(sorted_values)
    if n < 3 or sorted_values[0] == sorted_values[-1]:
        return None, None
    mean = fmean(sorted_values)
    slope = sum(
        weight * (sorted_values[-1 - i] - sorted_values[i])
        for i, weight in enumerate(_shapiro_weights(n))
    )
    w = slope**2 / sum((value - mean) ** 2 for value in sorted_values)
    if w >= 1:
        return 1.0, 1.0
    if n == 3:
        return w, max(0.0, 6 / math.pi * math.asin(math.sqrt(w)) - 2)
    if n <= 11:
        score = -math.log(_polynomial(_SMALL_SAMPLE_BOUND, n) - math.log1p(-w))
        size = n
        mean_coeffs = _SMALL_SAMPLE_MEAN
        log_std_coeffs = _SMALL_SAMPLE_LOG_STD
    else:
        score = math.log1p(-w)
        size = math.log(n)
        mean_coeffs = _LARGE_SAMPLE_MEAN
        log_std_coeffs = _LARGE_SAMPLE_LOG_STD
    return w, normal_tail(
        (score - _polynomial(mean_coeffs, size))
        / math.exp(_polynomial(log_std_coeffs, size))
    )


def _shapiro_weights(n: int) -> list[float]:
    """Return the Shapiro-Wilk weights for the upper half of a sample, largest value first."""
    if n == 3:
        return [math.sqrt(0.5)]
    scores = [NormalDist().inv_cdf((n - i - 0.375) / (n + 0.25)) for i in range(n // 2)]
    norm = math.sqrt(2) * math.hypot(*scores)
    corrections = _OUTER_WEIGHTS if n > 5 else _OUTER_WEIGHTS[:1]
    outer_weights = [
        score / norm + _polynomial(coeffs, n**-0.5)
        for score, coeffs in zip(scores, corrections)
    ]
    inner_scores = scores[len(outer_weights) :]
    scale = math.sqrt(0.5 - math.hypot(*outer_weights) ** 2) / math.hypot(*inner_scores)
    return outer_weights + [score * scale for score in inner_scores]


def _incomplete_beta(a: Decimal, b: Decimal, x: Decimal) -> float:
    """Evaluate the regularised incomplete beta function."""

    def generate_terms() -> Iterator[tuple[Decimal, int]]:
        for m in count():
            yield -(a + m) * (a + b + m) * x / ((a + 2 * m) * (a + 2 * m + 1)), 1
            yield (m + 1) * (b - m - 1) * x / ((a + 2 * m + 1) * (a + 2 * m + 2)), 1

    log_scale = float(a * x.ln() + b * (1 - x).ln()) - _log_beta(float(a), float(b))
    return math.exp(log_scale) / (float(a) * _continued_fraction(1, generate_terms()))


def _log_beta(a: float, b: float) -> float:
    small, large = sorted((a, b))
    if large < 1e4:
        return math.lgamma(a) + math.lgamma(b) - math.lgamma(a + b)
    # Use Stirling's series, with the nearly equal large terms cancelled analytically.
    log_gamma_ratio = (large - 0.5) * math.log1p(small / large) + small * (
        math.log(a + b) - 1
    )
    return math.lgamma(small) - log_gamma_ratio + small / (12 * large * (a + b))


def _continued_fraction(
    b0: float, terms: Iterator[tuple[float | Decimal, float]]
) -> float:
    """Evaluate ``b0 + a1 / (b1 + a2 / (b2 + ...))`` by Lentz's method."""
    tiny = Decimal("1e-300")
    with localcontext(prec=_PRECISION_DIGITS):
        value, c, d = Decimal(b0), Decimal(b0), Decimal(0)
        for numerator, denominator in (map(Decimal, term) for term in terms):
            c = (denominator + numerator / c) or tiny
            d = 1 / ((denominator + numerator * d) or tiny)
            value *= c * d
            if not abs(float(c * d - 1)) > 10 ** (-_PRECISION_DIGITS / 2):
                break
    return float(value)


def _polynomial(coefficients: Sequence[float], x: float) -> float:
    return sum(coefficient * x**power for power, coefficient in enumerate(coefficients))


def _flush_to_zero(p_value: float) -> float:
    return p_value if p_value >= MIN_P_VALUE else 0.0
