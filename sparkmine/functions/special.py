"""Tail probabilities of the normal, chi-squared and Student t distributions.

Spark SQL has no such functions, so they are vectorised pandas UDFs over
plain Python numerics (no SciPy).  The same scalar functions serve the
driver for model-sized results.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

_EPS = 1e-15
_TINY = 1e-300


def normal_two_sided(z: float | None) -> float | None:
    """P(|Z| >= |z|) for a standard normal Z."""
    if z is None or not math.isfinite(z):
        return None if z is None or math.isnan(z) else 0.0
    return math.erfc(abs(z) / math.sqrt(2.0))


def _gamma_q(a: float, x: float) -> float:
    """Regularised upper incomplete gamma Q(a, x)."""
    if x <= 0:
        return 1.0
    lg = math.lgamma(a)
    if x < a + 1.0:
        # series for P(a, x)
        term = 1.0 / a
        total = term
        ap = a
        for _ in range(10000):
            ap += 1.0
            term *= x / ap
            total += term
            if abs(term) < abs(total) * _EPS:
                break
        p = total * math.exp(-x + a * math.log(x) - lg)
        return max(0.0, 1.0 - p)
    # continued fraction for Q(a, x) (modified Lentz)
    b = x + 1.0 - a
    c = 1.0 / _TINY
    d = 1.0 / b
    h = d
    for i in range(1, 10000):
        an = -i * (i - a)
        b += 2.0
        d = an * d + b
        d = _TINY if abs(d) < _TINY else d
        c = b + an / c
        c = _TINY if abs(c) < _TINY else c
        d = 1.0 / d
        delta = d * c
        h *= delta
        if abs(delta - 1.0) < _EPS:
            break
    return math.exp(-x + a * math.log(x) - lg) * h


def chi2_sf(x: float | None, df: float | None) -> float | None:
    """P(X >= x) for X chi-squared with df degrees of freedom."""
    if x is None or df is None or df <= 0 or math.isnan(x):
        return None
    return _gamma_q(df / 2.0, x / 2.0)


def _beta_cf(a: float, b: float, x: float) -> float:
    """Continued fraction of the incomplete beta function (modified Lentz)."""
    qab, qap, qam = a + b, a + 1.0, a - 1.0
    c = 1.0
    d = 1.0 - qab * x / qap
    d = _TINY if abs(d) < _TINY else d
    d = 1.0 / d
    h = d
    for m in range(1, 10000):
        m2 = 2 * m
        aa = m * (b - m) * x / ((qam + m2) * (a + m2))
        d = 1.0 + aa * d
        d = _TINY if abs(d) < _TINY else d
        c = 1.0 + aa / c
        c = _TINY if abs(c) < _TINY else c
        d = 1.0 / d
        h *= d * c
        aa = -(a + m) * (qab + m) * x / ((a + m2) * (qap + m2))
        d = 1.0 + aa * d
        d = _TINY if abs(d) < _TINY else d
        c = 1.0 + aa / c
        c = _TINY if abs(c) < _TINY else c
        d = 1.0 / d
        delta = d * c
        h *= delta
        if abs(delta - 1.0) < _EPS:
            break
    return h


def beta_inc(a: float, b: float, x: float) -> float:
    """Regularised incomplete beta I_x(a, b)."""
    if x <= 0:
        return 0.0
    if x >= 1:
        return 1.0
    front = math.exp(
        math.lgamma(a + b) - math.lgamma(a) - math.lgamma(b) + a * math.log(x) + b * math.log1p(-x)
    )
    if x < (a + 1.0) / (a + b + 2.0):
        return front * _beta_cf(a, b, x) / a
    return 1.0 - front * _beta_cf(b, a, 1.0 - x) / b


def t_two_sided(t: float | None, df: float | None) -> float | None:
    """P(|T| >= |t|) for Student's T with df degrees of freedom."""
    if t is None or df is None or df <= 0 or math.isnan(t):
        return None
    if math.isinf(t):
        return 0.0
    return beta_inc(df / 2.0, 0.5, df / (df + t * t))


def _vectorise(fn, *series: pd.Series) -> pd.Series:
    out = np.empty(len(series[0]), dtype="float64")
    cols = [s.to_numpy(dtype="float64", na_value=np.nan) for s in series]
    for i in range(len(out)):
        args = [None if np.isnan(c[i]) else float(c[i]) for c in cols]
        r = fn(*args)
        out[i] = np.nan if r is None else r
    return pd.Series(out)


@F.pandas_udf(DoubleType())
def normal_p_udf(z: pd.Series) -> pd.Series:
    return _vectorise(normal_two_sided, z).where(z.notna(), None)


@F.pandas_udf(DoubleType())
def chi2_sf_udf(x: pd.Series, df: pd.Series) -> pd.Series:
    r = _vectorise(chi2_sf, x, df)
    return r.where(x.notna() & df.notna(), None)


@F.pandas_udf(DoubleType())
def t_p_udf(t: pd.Series, df: pd.Series) -> pd.Series:
    r = _vectorise(t_two_sided, t, df)
    return r.where(t.notna() & df.notna(), None)
