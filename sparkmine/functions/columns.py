"""Small column expressions shared by many operators."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

TWO_POW_52 = float(2**52)


def col_(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def clean_text(c) -> Column:
    """Nominal text as compared: trimmed (Unicode white space included) and lower-cased."""
    return F.lower(F.regexp_replace(col_(c), r"(?U)^\s+|\s+$", ""))


def nan_to_null(c) -> Column:
    """Missing numeric value: NaN becomes NULL."""
    x = col_(c)
    return F.when(F.isnan(x), F.lit(None).cast("double")).otherwise(x.cast("double"))


def uniform(seed, purpose: str, key) -> Column:
    """Reproducible uniform number in (0, 1) for one row.

    The first 13 hex digits (52 bits) of md5("seed:purpose:key") plus one half,
    over 2^52.  It depends only on the key, never on partitioning or order.
    """
    text = F.concat_ws(":", F.lit(str(seed)), F.lit(purpose), col_(key).cast("string"))
    digits = F.substring(F.md5(text), 1, 13)
    return (F.conv(digits, 16, 10).cast("double") + F.lit(0.5)) / F.lit(TWO_POW_52)


def xlog2x(c) -> Column:
    """x * log2(x) with 0 log 0 = 0."""
    x = col_(c)
    return F.when(x > 0, x * F.log2(x)).otherwise(F.lit(0.0))


def softplus(c) -> Column:
    """ln(1 + exp(x)) without overflow."""
    x = col_(c)
    return F.greatest(x, F.lit(0.0)) + F.log1p(F.exp(-F.abs(x)))


def safe_div(a, b) -> Column:
    """a / b, NULL when b is 0 or NULL."""
    return F.try_divide(col_(a), col_(b))
