"""Probability distributions used to derive the operators' thresholds."""

import math


def chi_square_cdf(value: float, dof: int) -> float:
    """Return the probability that a chi-square variable with `dof` degrees of freedom is at most `value`."""
    if value <= 0:
        return 0.0
    half_value = value / 2
    # Start from the closed form for 0 or 1 degrees of freedom and subtract one term per additional two.
    shapes = (k / 2 for k in range(dof % 2, dof, 2))
    terms = (
        math.exp(shape * math.log(half_value) - half_value - math.lgamma(shape + 1))
        for shape in shapes
    )
    return (math.erf(math.sqrt(half_value)) if dof % 2 else 1.0) - math.fsum(terms)


def chi_square_quantile(probability: float, dof: int) -> float:
    """Return the chi-square quantile (inverse CDF) for the given probability, using bisection."""
    if not 0 < probability < 1:
        raise ValueError("the probability must lie strictly between 0 and 1")
    low, high = 0.0, float(dof)
    while chi_square_cdf(high, dof) < probability:
        high *= 2
    while high - low > 1e-12 * high:
        mid = (low + high) / 2
        low, high = (
            (mid, high) if chi_square_cdf(mid, dof) < probability else (low, mid)
        )
    return high


def posterior_at_least(rate: float, successes: int, trials: int) -> float:
    """Return the posterior probability that the true success rate is at least `rate`, under a uniform prior.

    The posterior is a beta distribution with integer parameters, so its tail is a binomial sum.
    """
    n = trials + 1
    return math.fsum(
        math.comb(n, k) * rate**k * (1 - rate) ** (n - k) for k in range(successes + 1)
    )
