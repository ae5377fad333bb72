"""Student's t distribution for p-values, as a vectorised pandas UDF.

The two-sided tail probability of Student's t with ``df`` degrees of freedom
(``df`` may be fractional, as Welch's test gives) is the regularised incomplete beta
function ``I_x(df/2, 1/2)`` at ``x = df / (df + t^2)``. It is evaluated with the
continued fraction of the incomplete beta function (modified Lentz method), on
pandas batches, one Arrow batch at a time.
"""

from __future__ import annotations

import math

import pandas as pd
from pyspark.sql import Column
from pyspark.sql.functions import pandas_udf


def _student_t_p():
    """Build the p-value function; defined in one closure so tasks need no package import."""
    eps, tiny, max_terms = 1e-15, 1e-300, 500

    def guard(v):
        return tiny if abs(v) < tiny else v

    def beta_cf(a, b, x):
        qab, qap, qam = a + b, a + 1.0, a - 1.0
        c, d = 1.0, 1.0 / guard(1.0 - qab * x / qap)
        h = d
        for m in range(1, max_terms + 1):
            m2 = 2 * m
            aa = m * (b - m) * x / ((qam + m2) * (a + m2))
            d = 1.0 / guard(1.0 + aa * d)
            c = guard(1.0 + aa / c)
            h *= d * c
            aa = -(a + m) * (qab + m) * x / ((a + m2) * (qap + m2))
            d = 1.0 / guard(1.0 + aa * d)
            c = guard(1.0 + aa / c)
            delta = d * c
            h *= delta
            if abs(delta - 1.0) < eps:
                break
        return h

    def inc_beta(a, b, x):
        if x <= 0.0:
            return 0.0
        if x >= 1.0:
            return 1.0
        front = math.exp(
            math.lgamma(a + b) - math.lgamma(a) - math.lgamma(b) + a * math.log(x) + b * math.log1p(-x)
        )
        if x < (a + 1.0) / (a + b + 2.0):
            return front * beta_cf(a, b, x) / a
        return 1.0 - front * beta_cf(b, a, 1.0 - x) / b

    def p_value(t, df):
        if t is None or df is None or math.isnan(t) or math.isnan(df) or math.isinf(df) or df <= 0:
            return None
        if math.isinf(t):
            return 0.0
        return inc_beta(df / 2.0, 0.5, df / (df + t * t))

    return p_value


t_two_sided_p = _student_t_p()
t_two_sided_p.__doc__ = "P(|T| >= |t|) for Student's t with ``df`` degrees of freedom; None when undefined."


def _make_udf():
    p_value = _student_t_p()

    def compute(t: pd.Series, df: pd.Series) -> pd.Series:
        out = [
            p_value(None if pd.isna(a) else float(a), None if pd.isna(b) else float(b))
            for a, b in zip(t, df)
        ]
        return pd.Series(out, dtype="float64")

    return pandas_udf(compute, "double")


def t_p_value(t: Column, df: Column) -> Column:
    """Two-sided p-value column of a t statistic with ``df`` degrees of freedom."""
    return _make_udf()(t.cast("double"), df.cast("double"))
