"""Heat-wave statistics on the daily scorecard: Welch's t-test and difference-in-differences.

The outcome is a region-day's financial exposure (restoration cost plus lost
revenue). Treated regions are those hit by the heat wave; the post period is the
heat-wave week. Both tests need only a few sufficient statistics per cell (count,
mean, sample variance), which one aggregate collects in a single pass with partial
aggregation; the test statistics are column arithmetic on that one row, and the
p-values come from the Student t distribution (``functions.stats``).
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridlake.functions.stats import t_p_value

# The heat wave of the grid data: regions hit and the week it lasted.
HEATWAVE_REGIONS = ["Central", "West"]
HEATWAVE_START = date(2026, 7, 14)
HEATWAVE_END = date(2026, 7, 20)


def _design(kpis: DataFrame, regions, start, end) -> tuple[Column, Column, Column]:
    y = (F.col("restoration_cost_usd") + F.col("lost_revenue_usd")).cast("double")
    # Rows without a region or date are untreated or outside the period, not left out.
    treated = F.coalesce(F.col("service_region").isin(list(regions)), F.lit(False))
    post = F.coalesce(F.col("metric_date").between(F.lit(start), F.lit(end)), F.lit(False))
    return y, treated, post


def welch_ttest(kpis: DataFrame, regions=HEATWAVE_REGIONS, start=HEATWAVE_START, end=HEATWAVE_END) -> DataFrame:
    """Treated against other regions on post-period days, unequal variances."""
    y, treated, post = _design(kpis, regions, start, end)
    rows = kpis.where(post)
    a = F.when(treated, y)
    b = F.when(~treated, y)
    cells = rows.agg(
        F.count(a).alias("na"), F.avg(a).alias("ma"), F.var_samp(a).alias("va"),
        F.count(b).alias("nb"), F.avg(b).alias("mb"), F.var_samp(b).alias("vb"),
    )
    na, nb, va, vb = F.col("na"), F.col("nb"), F.col("va"), F.col("vb")
    sa, sb = va / na, vb / nb
    ok = (na >= 2) & (nb >= 2) & ((va > 0) | (vb > 0))
    t = F.when(ok, (F.col("ma") - F.col("mb")) / F.sqrt(sa + sb))
    dof = F.when(ok, (sa + sb) ** 2 / (sa**2 / (na - 1) + sb**2 / (nb - 1)))
    stats = cells.select(
        na.cast("bigint").alias("treated_n"),
        nb.cast("bigint").alias("control_n"),
        F.col("ma").alias("treated_mean"),
        F.col("mb").alias("control_mean"),
        t.alias("t_statistic"),
        dof.alias("df"),
    )
    return stats.withColumn("p_value", t_p_value(F.col("t_statistic"), F.col("df")))


def pretrend(kpis: DataFrame, regions=HEATWAVE_REGIONS, start=HEATWAVE_START) -> DataFrame:
    """Trend of the gap between treated and other regions before the period, and its test.

    The difference-in-differences estimate assumes that there is none. The gap of a date
    is the difference of the regions' mean exposures; a least-squares line through the
    gaps gives its slope a day. Dates that lack either side don't count, and fewer than
    three dates have no test.
    """
    y, treated, _ = _design(kpis, regions, start, start)
    gaps = kpis.where(F.col("metric_date") < F.lit(start)).groupBy("metric_date").agg(
        (F.avg(F.when(treated, y)) - F.avg(F.when(~treated, y))).alias("gap")
    ).where(F.col("gap").isNotNull())
    gap, day = F.col("gap"), F.datediff("metric_date", F.lit(start)).cast("double")
    fit = gaps.agg(
        F.count(gap).alias("days"), F.regr_slope(gap, day).alias("slope"), F.regr_sxx(gap, day).alias("sxx"),
        F.regr_syy(gap, day).alias("syy"), F.regr_sxy(gap, day).alias("sxy"),
    )
    days, slope = F.col("days"), F.col("slope")
    rest = F.greatest(F.lit(0.0), F.col("syy") - slope * F.col("sxy"))
    enough = days >= 3
    stats = fit.select(
        days.cast("bigint").alias("days"),
        F.when(enough, slope).alias("slope_usd_per_day"),
        F.when(enough, F.sqrt(rest / (days - 2) / F.col("sxx"))).alias("std_error"),
    )
    stats = stats.withColumn("t_statistic", F.when(F.col("std_error") > 0, F.col("slope_usd_per_day") / F.col("std_error")))
    return stats.withColumn("p_value", t_p_value(F.col("t_statistic"), F.col("days") - 2))


def diff_in_diff(kpis: DataFrame, regions=HEATWAVE_REGIONS, start=HEATWAVE_START, end=HEATWAVE_END) -> DataFrame:
    """OLS of y on treated, post and their product; the product's coefficient and its test.

    With both regressors binary the model is saturated, so the coefficient is the
    difference of the four cell means and its classical standard error follows from
    the pooled residual variance ``sum((n_c - 1) var_c) / (N - 4)`` times
    ``sum(1 / n_c)``.
    """
    y, treated, post = _design(kpis, regions, start, end)
    cells = {
        "tp": treated & post, "to": treated & ~post, "cp": ~treated & post, "co": ~treated & ~post,
    }
    aggs = []
    for name, cond in cells.items():
        v = F.when(cond, y)
        aggs += [
            F.count(v).alias(f"n_{name}"),
            F.avg(v).alias(f"m_{name}"),
            F.coalesce(F.var_samp(v), F.lit(0.0)).alias(f"v_{name}"),
        ]
    row = kpis.agg(*aggs)
    n = {c: F.col(f"n_{c}") for c in cells}
    m = {c: F.col(f"m_{c}") for c in cells}
    v = {c: F.col(f"v_{c}") for c in cells}
    total = n["tp"] + n["to"] + n["cp"] + n["co"]
    ok = (n["tp"] > 0) & (n["to"] > 0) & (n["cp"] > 0) & (n["co"] > 0) & (total > 4)
    estimate = (m["tp"] - m["to"]) - (m["cp"] - m["co"])
    ssr = sum(((n[c] - 1) * v[c] for c in cells), F.lit(0.0))
    s2 = ssr / (total - 4)
    se = F.sqrt(s2 * sum((F.lit(1.0) / n[c] for c in cells), F.lit(0.0)))
    stats = row.select(
        F.when(ok, estimate).alias("estimate_usd"),
        F.when(ok, se).alias("std_error"),
        F.when(ok & (se > 0), estimate / se).alias("t_statistic"),
        F.when(ok, total - 4).cast("double").alias("__dof"),
        total.cast("bigint").alias("n_obs"),
    )
    return stats.select(
        "estimate_usd",
        "std_error",
        "t_statistic",
        t_p_value(F.col("t_statistic"), F.col("__dof")).alias("p_value"),
        "n_obs",
    )
