"""Shares, rounding rules and the chi-square tail probability."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def safe_pct(part: Column | str, whole: Column | str) -> Column:
    """``part / whole * 100`` as a double, in that order; null when ``whole`` is 0 or null."""
    return F.try_divide(_col(part).cast("double"), _col(whole).cast("double")) * F.lit(100.0)


def round_half_even(x: Column | str, digits: int = 2) -> Column:
    """Round the double ``x * 10^digits`` to the nearest integer with ties to even, then scale back.

    This matches NumPy/pandas rounding of a double; Spark's ``bround`` rounds the decimal
    expansion instead and disagrees on values such as 3.125 stored as 3.12499...
    """
    scale = float(10**digits)
    return F.rint(_col(x) * F.lit(scale)) / F.lit(scale)


def round_half_up(x: Column | str, digits: int = 2) -> Column:
    """Spark's ``round``: ties away from zero."""
    return F.round(_col(x), digits)


def chi2_upper_tail(chi2: Column | str, dof: Column | str) -> Column:
    """P(X >= chi2) for a chi-square variable with ``dof`` degrees of freedom.

    Evaluated in the JVM as the regularized upper incomplete gamma function
    ``Q(dof / 2, chi2 / 2)`` from Apache Commons Math, which ships with Spark.
    ``dof`` 0 gives 1.  Meant for aggregated rows (one per test), not per input row.
    """
    x = _col(chi2).cast("double")
    k = _col(dof).cast("double")
    q = F.call_function(
        "reflect",
        F.lit("org.apache.commons.math3.special.Gamma"),
        F.lit("regularizedGammaQ"),
        k / F.lit(2.0),
        x / F.lit(2.0),
    ).cast("double")
    return F.when(k <= 0, F.lit(1.0)).when(x <= 0, F.lit(1.0)).otherwise(q)
