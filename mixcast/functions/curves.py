"""Saturation curves as Column expressions.

Every curve propagates NULL: ``max(x, 0)`` is written with ``when`` because
``greatest`` would turn NULL into 0.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def positive_part(x: Column) -> Column:
    """``max(x, 0)`` with NULL kept NULL."""
    return F.when(x < 0, F.lit(0.0)).otherwise(x)


def _lit(v) -> Column:
    return v if isinstance(v, Column) else F.lit(float(v))


def hill(x: Column, alpha, gamma) -> Column:
    """``v^a / (v^a + g^a)`` with ``v = max(x, 0)``."""
    va = F.pow(positive_part(x), _lit(alpha))
    return va / (va + F.pow(_lit(gamma), _lit(alpha)))


def exponential(x: Column, lam) -> Column:
    """``1 - exp(-lam * max(x, 0))``."""
    return F.lit(1.0) - F.exp(-_lit(lam) * positive_part(x))


def logistic(x: Column, midpoint, steepness=1.0) -> Column:
    """``1 / (1 + exp(-k (x - m)))``; no clipping."""
    return F.lit(1.0) / (F.lit(1.0) + F.exp(-_lit(steepness) * (x - _lit(midpoint))))


def power(x: Column, exponent) -> Column:
    """``max(x, 0) ^ e``."""
    return F.pow(positive_part(x), _lit(exponent))


# Mapping of one channel parameter ``s`` to each curve's parameters.
def exponential_from_s(x: Column, s: float) -> Column:
    return exponential(x, s * 10_000)


def hill_from_s(x: Column, s: float) -> Column:
    return hill(x, 2.0, s * 10_000)


def logistic_from_s(x: Column, s: float) -> Column:
    return logistic(x, 0.5, 5 * s * 10_000)


def power_from_s(x: Column, s: float) -> Column:
    return power(x, min(s * 5_000, 0.99))


CURVES_FROM_S = {
    "exponential": exponential_from_s,
    "hill": hill_from_s,
    "logistic": logistic_from_s,
    "power": power_from_s,
}
