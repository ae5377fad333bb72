"""Heat-wave statistics against closed forms; split and model properties."""

from __future__ import annotations

import math
from datetime import date
from decimal import Decimal

import numpy as np
import pytest
from pyspark.sql import Observation
from pyspark.sql import functions as F

from gridlake.functions.stats import t_two_sided_p
from gridlake.operators import causal, risk_model

KPI_DDL = "metric_date DATE, service_region STRING, restoration_cost_usd DECIMAL(16,2), lost_revenue_usd DECIMAL(16,2)"


def test_t_distribution_tail():
    assert t_two_sided_p(2.0, 10.0) == pytest.approx(0.07338803, abs=1e-7)
    assert t_two_sided_p(0.0, 5.0) == pytest.approx(1.0)
    assert t_two_sided_p(-1.0, 1.0) == pytest.approx(1 - 2 / math.pi * math.atan(1.0), abs=1e-12)
    assert t_two_sided_p(1.7, 2.0) == pytest.approx(1 - 1.7 / math.sqrt(2 + 1.7**2), abs=1e-12)
    # Fractional degrees of freedom: against numerical integration of the density.
    nu = 24.7
    grid = np.linspace(2.5, 400.0, 2_000_001)
    logc = math.lgamma((nu + 1) / 2) - math.lgamma(nu / 2) - 0.5 * math.log(nu * math.pi)
    dens = np.exp(logc - (nu + 1) / 2 * np.log1p(grid**2 / nu))
    tail = 2 * np.trapezoid(dens, grid)
    assert t_two_sided_p(2.5, nu) == pytest.approx(tail, rel=1e-6)
    assert t_two_sided_p(3.0, None) is None


def _kpis(spark, seed=7, n_days=40):
    rng = np.random.default_rng(seed)
    rows = []
    for d in range(n_days):
        day = date(2026, 7, 1).fromordinal(date(2026, 7, 1).toordinal() + d)
        for region in ["North", "South", "Central", "West", "WEST"]:
            cost = Decimal(str(round(float(rng.gamma(2.0, 3000.0)), 2)))
            rows.append((day, region, cost, Decimal("100.00")))
    return spark.createDataFrame(rows, KPI_DDL), rows


def test_welch_matches_numpy(spark):
    df, rows = _kpis(spark)
    post = [r for r in rows if date(2026, 7, 14) <= r[0] <= date(2026, 7, 20)]
    a = np.array([float(r[2] + r[3]) for r in post if r[1] in ("Central", "West")])
    b = np.array([float(r[2] + r[3]) for r in post if r[1] not in ("Central", "West")])
    sa, sb = a.var(ddof=1) / len(a), b.var(ddof=1) / len(b)
    t = (a.mean() - b.mean()) / math.sqrt(sa + sb)
    dof = (sa + sb) ** 2 / (sa**2 / (len(a) - 1) + sb**2 / (len(b) - 1))
    got = causal.welch_ttest(df).first()
    assert (got["treated_n"], got["control_n"]) == (len(a), len(b))
    assert got["t_statistic"] == pytest.approx(t, rel=1e-9)
    assert got["df"] == pytest.approx(dof, rel=1e-9)
    assert got["p_value"] == pytest.approx(t_two_sided_p(t, dof), rel=1e-9)


def test_diff_in_diff_matches_least_squares(spark):
    df, rows = _kpis(spark)
    y = np.array([float(r[2] + r[3]) for r in rows])
    tr = np.array([1.0 if r[1] in ("Central", "West") else 0.0 for r in rows])
    po = np.array([1.0 if date(2026, 7, 14) <= r[0] <= date(2026, 7, 20) else 0.0 for r in rows])
    x = np.column_stack([np.ones_like(y), tr, po, tr * po])
    beta, *_ = np.linalg.lstsq(x, y, rcond=None)
    resid = y - x @ beta
    s2 = resid @ resid / (len(y) - 4)
    se = math.sqrt(s2 * np.linalg.inv(x.T @ x)[3, 3])
    got = causal.diff_in_diff(df).first()
    assert got["n_obs"] == len(y)
    assert got["estimate_usd"] == pytest.approx(beta[3], rel=1e-9)
    assert got["std_error"] == pytest.approx(se, rel=1e-9)
    assert got["p_value"] == pytest.approx(t_two_sided_p(beta[3] / se, len(y) - 4), rel=1e-9)


def test_diff_in_diff_empty_cell_is_null(spark):
    df, _ = _kpis(spark, n_days=10)  # no day reaches the heat-wave week
    got = causal.diff_in_diff(df).first()
    assert got["estimate_usd"] is None and got["p_value"] is None


def _labelled(spark, counts):
    rows = [(f"A{i:03d}", c) for i, c in enumerate(counts)]
    risk = spark.createDataFrame(rows, "asset_id STRING, outage_count BIGINT")
    return risk_model.high_outage_label(risk)


def test_label_uses_median_with_ties(spark):
    got = {r["asset_id"]: (r["fleet_median"], r["label"]) for r in _labelled(spark, [1, 2, 3, 4]).collect()}
    assert got["A000"] == (2.5, 0) and got["A002"] == (2.5, 1)
    got = {r["asset_id"]: r["label"] for r in _labelled(spark, [1, 1, 1, 5]).collect()}
    assert got == {"A000": 0, "A001": 0, "A002": 0, "A003": 1}


@pytest.mark.parametrize("counts", [[0] * 7 + [3] * 3, list(range(23)), [1] * 10 + [2] * 11])
def test_split_is_stratified_and_reproducible(spark, counts):
    labelled = _labelled(spark, counts)
    n = len(counts)
    summary = {r["label"]: r for r in risk_model.stratified_split(labelled).collect()}
    assert sum(r["n_test"] for r in summary.values()) == math.ceil(0.3 * n - 1e-9)
    for r in summary.values():
        assert abs(r["n_test"] - 0.3 * r["n_total"]) <= 1
        assert r["n_train"] + r["n_test"] == r["n_total"]
    one = sorted(r["asset_id"] for r in risk_model.assign_split(labelled).where("is_test").collect())
    two = sorted(r["asset_id"] for r in risk_model.assign_split(labelled).where("is_test").collect())
    assert one == two


def test_model_scores_every_asset(spark, small_dir):
    from gridlake import queries as q
    from gridlake.plans import insights

    risk = q.gold_feeder_risk(spark, small_dir)
    model, scored, split = insights.train_and_score(risk)
    assert scored.count() == risk.count()
    bad = scored.where(
        (F.col("predicted_probability") < 0) | (F.col("predicted_probability") > 1)
        | ((F.col("predicted_probability") >= 0.5).cast("int") != F.col("predicted_risk_flag"))
    )
    assert bad.count() == 0
    value = risk_model.auc(scored)
    assert value is None or 0.0 <= value <= 1.0


def test_model_scores_after_an_observed_query(spark):
    rows = [(f"A{k}", 50.0 + k, 40.0 + k, 10.0, 5.0 + k % 3, "North", "High", "Low", 1.0, "North", k % 2) for k in range(12)]
    columns = ["asset_id", *risk_model.NUMERIC_FEATURES, *risk_model.CATEGORICAL_FEATURES]
    frame = spark.createDataFrame(rows, [*columns, "rule_based_risk_band", "rule_based_risk_score", "__region", "label"])
    seen = Observation()
    spark.range(3).observe(seen, F.count(F.lit(1)).alias("n")).collect()
    assert seen.get["n"] == 3
    assert risk_model.score_assets(risk_model.fit_risk_model(frame), frame).count() == 12


def test_run_is_recorded_after_an_observed_query(spark, scratch):
    from gridlake.plans import insights

    rows = [(f"A{k}", k % 4, 50.0 + k, 40.0 + k, 10.0, 5.0 + k % 3, "North", "High", "Low", 1.0) for k in range(20)]
    columns = [*risk_model.NUMERIC_FEATURES, *risk_model.CATEGORICAL_FEATURES]
    risk = spark.createDataFrame(rows, ["asset_id", "outage_count", *columns, "risk_band", "risk_score"])
    spark.range(3).observe(Observation(), F.count(F.lit(1)).alias("n")).collect()
    run = insights.run_insights(spark, _kpis(spark)[0], risk, scratch).collect()
    assert len(run) == 1 and 0 <= run[0].model_test_accuracy <= 1
    assert insights.load_predictions(spark, scratch).count() == 20


def test_top_predictions_order(spark):
    rows = [("B", 0.12345), ("A", 0.12349), ("C", 0.9)]
    df = spark.createDataFrame(rows, "asset_id STRING, predicted_probability DOUBLE")
    got = [(r["asset_id"], r["predicted_probability"]) for r in risk_model.top_predictions(df, 2).collect()]
    assert got == [("C", 0.9), ("A", 0.123)]
