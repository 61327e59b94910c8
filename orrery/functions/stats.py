"""Statistical column expressions and the Beta-quantile helper.

``log_gamma`` is a native Column expression (Stirling series after shifting
the argument up by eight), so Beta densities stay inside code generation.
Beta quantiles need the regularised incomplete beta function, which Spark
lacks; they run in an Arrow-batched pandas UDF over one row per group.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

HALF_LOG_2PI = 0.5 * math.log(2.0 * math.pi)


def log_gamma(z) -> Column:
    """ln Γ(z) for z > 0, accurate to about 1e-13.

    Uses ln Γ(z) = ln Γ(z + 8) - ln(z (z+1) ... (z+7)) and the Stirling series
    for the shifted argument.
    """
    z = F.col(z) if isinstance(z, str) else z
    shifted = z + 8.0
    prod = z
    for i in range(1, 8):
        prod = prod * (z + float(i))
    inv = 1.0 / shifted
    inv2 = inv * inv
    series = inv * (1.0 / 12 - inv2 * (1.0 / 360 - inv2 * (1.0 / 1260 - inv2 * (1.0 / 1680))))
    stirling = (shifted - 0.5) * F.log(shifted) - shifted + HALF_LOG_2PI + series
    return stirling - F.log(prod)


def log_beta_fn(a, b) -> Column:
    return log_gamma(a) + log_gamma(b) - log_gamma(a + b)


def beta_log_density(x, a, b) -> Column:
    """ln of the Beta(a, b) density at x in (0, 1)."""
    return (a - 1.0) * F.log(x) + (b - 1.0) * F.log1p(-x) - log_beta_fn(a, b)


# ---------------------------------------------------------------- scalar helpers
def _beta_series(x: float, a: float, b: float) -> float:
    """Sum over n of the products (a+b)...(a+b+n-1) / ((a+1)...(a+n)) x^n, all terms positive."""
    total = term = 1.0
    n = 0
    while term > 1e-17 * total:
        term *= x * (a + b + n) / (a + 1 + n)
        total += term
        n += 1
    return total


def beta_cdf(x: float, a: float, b: float) -> float:
    """Regularised incomplete beta function I_x(a, b), by its power series below the mean and by symmetry above."""
    if not 0.0 < x < 1.0:
        return float(x >= 1.0)
    above = x > a / (a + b)
    if above:
        x, a, b = 1.0 - x, b, a
    log_scale = math.lgamma(a + b) - math.lgamma(a + 1) - math.lgamma(b) + a * math.log(x) + b * math.log1p(-x)
    below = math.exp(log_scale) * _beta_series(x, a, b)
    return 1.0 - below if above else below


def beta_ppf(p: float, a: float, b: float) -> float:
    """Quantile of Beta(a, b) by bisection on the CDF (to 1e-15 in x)."""
    if p <= 0.0:
        return 0.0
    if p >= 1.0:
        return 1.0
    lo, hi = 0.0, 1.0
    for _ in range(200):
        mid = 0.5 * (lo + hi)
        if beta_cdf(mid, a, b) < p:
            lo = mid
        else:
            hi = mid
        if hi - lo < 1e-15:
            break
    return 0.5 * (lo + hi)


def _log_pdf(x: float, a: float, b: float) -> float:
    return (a - 1.0) * math.log(x) + (b - 1.0) * math.log1p(-x)


def beta_hdi(prob: float, a: float, b: float) -> tuple[float, float]:
    """Shortest interval holding ``prob`` of Beta(a, b).

    A density that falls from 0 (a <= 1) or rises to 1 (b <= 1) gives an
    interval touching that end.  Otherwise the bounds have equal density; for
    a lower bound below the mode the matching upper bound is found by
    bisection, and the lower bound is then bisected until the mass is ``prob``.
    """
    if a <= 1.0 and b > 1.0:
        return 0.0, beta_ppf(prob, a, b)
    if b <= 1.0 and a > 1.0:
        return beta_ppf(1.0 - prob, a, b), 1.0
    if a <= 1.0 and b <= 1.0:
        lo = beta_ppf((1.0 - prob) / 2.0, a, b)
        return lo, beta_ppf((1.0 + prob) / 2.0, a, b)
    mode = (a - 1.0) / (a + b - 2.0)

    def upper_for(lo_x: float) -> float:
        target = _log_pdf(lo_x, a, b)
        u_lo, u_hi = mode, 1.0
        for _ in range(200):
            mid = 0.5 * (u_lo + u_hi)
            if _log_pdf(mid, a, b) > target:
                u_lo = mid
            else:
                u_hi = mid
            if u_hi - u_lo < 1e-16:
                break
        return 0.5 * (u_lo + u_hi)

    left, right = beta_ppf(1e-12, a, b), mode
    left = min(left, mode)
    for _ in range(200):
        mid = 0.5 * (left + right)
        mass = beta_cdf(upper_for(mid), a, b) - beta_cdf(mid, a, b)
        if mass > prob:
            left = mid
        else:
            right = mid
        if right - left < 1e-15:
            break
    lo = 0.5 * (left + right)
    return lo, upper_for(lo)


# ------------------------------------------------------------ Arrow-batched UDFs
@F.pandas_udf(T.DoubleType())
def beta_quantile(p: pd.Series, a: pd.Series, b: pd.Series) -> pd.Series:
    """Beta(a, b) quantile at p, one value per row of the batch."""
    return pd.Series([beta_ppf(float(pi), float(ai), float(bi)) if pd.notna(ai) and pd.notna(bi)
                      else np.nan for pi, ai, bi in zip(p, a, b)])


HDI_TYPE = T.StructType([T.StructField("low", T.DoubleType()), T.StructField("high", T.DoubleType())])


@F.pandas_udf(HDI_TYPE)
def beta_highest_density(prob: pd.Series, a: pd.Series, b: pd.Series) -> pd.DataFrame:
    """Shortest ``prob`` interval of Beta(a, b), one per row of the batch."""
    bounds = [beta_hdi(float(pi), float(ai), float(bi)) for pi, ai, bi in zip(prob, a, b)]
    return pd.DataFrame(bounds, columns=["low", "high"])
