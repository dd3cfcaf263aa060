"""Small numeric helpers used inside grouped pandas steps: the regularized
incomplete gamma function, chi-square quantiles and a censored Weibull fit.
They run on one group's already-aggregated rows, never on raw data."""

from __future__ import annotations

import math

import numpy as np

_EPS = 1e-15


def _most_steps(a: float) -> int:
    """Both expansions need a few times sqrt(a) steps where x is close to a."""
    return 10_000 + int(50 * math.sqrt(a))


def gamma_p(a: float, x: float) -> float:
    """Regularized lower incomplete gamma P(a, x)."""
    if x <= 0:
        return 0.0
    log_front = -x + a * math.log(x) - math.lgamma(a)
    if x < a + 1:
        # Power series.
        term = 1.0 / a
        total = term
        ap = a
        for _ in range(_most_steps(a)):
            ap += 1
            term *= x / ap
            total += term
            if abs(term) < abs(total) * _EPS:
                break
        else:
            raise ArithmeticError(f"gamma_p({a}, {x}) does not converge")
        return min(1.0, math.exp(log_front) * total)
    # Continued fraction for Q(a, x) (modified Lentz).
    tiny = 1e-300
    b = x + 1 - a
    c = 1 / tiny
    d = 1 / b
    h = d
    for i in range(1, _most_steps(a)):
        an = -i * (i - a)
        b += 2
        d = an * d + b
        d = tiny if abs(d) < tiny else d
        c = b + an / c
        c = tiny if abs(c) < tiny else c
        d = 1 / d
        delta = d * c
        h *= delta
        if abs(delta - 1) < _EPS:
            break
    else:
        raise ArithmeticError(f"gamma_p({a}, {x}) does not converge")
    return max(0.0, 1.0 - math.exp(log_front) * h)


def chi2_ppf(p: float, dof: float) -> float:
    """p-quantile of the chi-square distribution with ``dof`` degrees of freedom."""
    if dof <= 0 or p <= 0:
        return 0.0
    a = dof / 2.0
    lo, hi = 0.0, max(1.0, dof)
    while gamma_p(a, hi / 2.0) < p:
        hi *= 2.0
    for _ in range(200):
        mid = (lo + hi) / 2.0
        if gamma_p(a, mid / 2.0) < p:
            lo = mid
        else:
            hi = mid
        if hi - lo <= 1e-15 * max(1.0, hi):
            break
    return (lo + hi) / 2.0


def binomial_tail(k: int, n: int, p: float) -> float:
    """Probability of at least ``k`` successes in ``n`` trials that each succeed with probability ``p``.

    Adds up the side of ``k`` on which terms fall off, about sqrt(n) of them.
    """
    if k <= 0:
        return 1.0
    odds, above = p / (1 - p), k > n * p
    i = k if above else k - 1
    term = math.exp(
        math.lgamma(n + 1) - math.lgamma(i + 1) - math.lgamma(n - i + 1) + i * math.log(p) + (n - i) * math.log1p(-p)
    )
    total = 0.0
    while term > total * _EPS:
        total += term
        term *= (n - i) / (i + 1) * odds if above else i / (n - i + 1) / odds
        i += 1 if above else -1
    return min(1.0, total) if above else max(0.0, 1.0 - total)


def poisson_quantile(p: float, mean: float) -> int:
    """Smallest count that a Poisson variable stays within with probability ``p`` or more."""

    def reached(n: int) -> bool:
        return 1.0 - gamma_p(n + 1, mean) >= p

    low, high, step = -1, int(mean), 1 + int(math.sqrt(mean))
    while not reached(high):
        low, high, step = high, high + step, 2 * step
    while high - low > 1:
        middle = (low + high) // 2
        low, high = (low, middle) if reached(middle) else (middle, high)
    return high


def weibull_censored_mle(t: np.ndarray, failed: np.ndarray, weight: np.ndarray):
    """Shape and scale maximizing the right-censored Weibull log-likelihood.

    ``t`` are durations, ``failed`` 1 for an observed failure and 0 for a
    censored drive, ``weight`` the number of drives with that (t, failed).
    The scale is profiled out (s^k = sum(w t^k) / r), leaving a score in the
    shape that decreases monotonically, solved by bisection in log space.
    Returns (None, None) when no finite maximizer exists.
    """
    t = np.asarray(t, dtype=float)
    f = np.asarray(failed, dtype=float)
    w = np.asarray(weight, dtype=float)
    r = float(np.sum(w * f))
    if r <= 0 or np.any(t <= 0):
        return None, None
    lt = np.log(t)
    sum_f_lt = float(np.sum(w * f * lt))

    def score(k: float) -> float:
        z = k * lt
        m = z.max()
        e = w * np.exp(z - m)
        return r / k + sum_f_lt - r * float(np.sum(e * lt)) / float(np.sum(e))

    lo, hi = 1e-6, 1.0
    while score(hi) > 0:
        hi *= 2.0
        if hi > 1e6:
            return None, None
    while score(lo) < 0:
        lo /= 2.0
        if lo < 1e-12:
            return None, None
    for _ in range(300):
        mid = math.sqrt(lo * hi)
        if score(mid) > 0:
            lo = mid
        else:
            hi = mid
        if hi / lo - 1 < 1e-14:
            break
    k = math.sqrt(lo * hi)
    z = k * lt
    m = z.max()
    log_a = m + math.log(float(np.sum(w * np.exp(z - m))))
    scale = math.exp((log_a - math.log(r)) / k)
    return k, scale


def _ship() -> None:
    from fleetspark.functions.shipping import ship_by_value

    ship_by_value(__name__)


_ship()
