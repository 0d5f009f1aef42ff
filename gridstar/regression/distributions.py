"""Tail probabilities of the F and t distributions, for p-values and confidence intervals."""

import math
from itertools import count

# Smaller p-values are reported as 0.
MIN_P_VALUE = 1e-12

# Above this the distributions have converged, and the log-gamma terms would lose precision to cancellation.
_MAX_DEGREES_OF_FREEDOM = 1e8


def to_reported_p_value(p_value: float) -> float:
    """Return the p-value, or 0 if it is below ``MIN_P_VALUE``."""
    return 0.0 if p_value < MIN_P_VALUE else p_value


def f_upper_tail_probability(
    value: float, numerator_dof: int, denominator_dof: int
) -> float:
    """Return the probability that an F-distributed variable exceeds ``value``."""
    capped_dof = min(denominator_dof, _MAX_DEGREES_OF_FREEDOM)
    return _incomplete_beta(
        capped_dof / 2, numerator_dof / 2, capped_dof, numerator_dof * value
    )


def t_two_tailed_probability(value: float, dof: int) -> float:
    """Return the probability that Student's t exceeds ``value`` in magnitude."""
    return f_upper_tail_probability(value * value, 1, dof)


def t_critical_value(alpha: float, dof: int) -> float:
    """Find the two-tailed critical value of Student's t at significance level ``alpha``, by bisection."""
    low, high = 0.0, 1 / alpha
    for _ in range(64):
        mid = (low + high) / 2
        low, high = (
            (mid, high) if t_two_tailed_probability(mid, dof) > alpha else (low, mid)
        )
    return high


def _incomplete_beta(a: float, b: float, u: float, v: float) -> float:
    """Evaluate the regularized incomplete beta function at u / (u + v) by continued fraction (Lentz's method)."""
    if u <= 0:
        return 0.0
    x = u / (u + v)
    if x > (a + 1) / (a + b + 2):
        return 1 - _incomplete_beta(b, a, v, u)
    fraction, c, d = 1.0, 1.0, 0.0
    for step in count(1):
        m = step // 2
        term = (
            x
            * (-(a + m) * (a + b + m) if step % 2 else m * (b - m))
            / ((a + step - 1) * (a + step))
        )
        d = 1 / (1 + term * d or 1e-300)
        c = 1 + term / c or 1e-300
        fraction *= c * d
        if step % 2 and not abs(c * d - 1) > 1e-15:
            break
    log_beta = math.lgamma(a) + math.lgamma(b) - math.lgamma(a + b)
    return math.exp(-a * math.log1p(v / u) - b * math.log1p(u / v) - log_beta) / (
        a * fraction
    )
