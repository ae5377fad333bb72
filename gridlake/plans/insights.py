"""The heat-wave statistics and risk-model run, recorded as tables.

``run_insights`` computes the Welch test and the difference-in-differences estimate
on the daily scorecard, fits the asset risk model on the stratified training split,
scores every asset, and writes three things under the output folder:

* ``gold_ml_insights`` -- one row per run (the folder holds one run; overwritten);
* ``gold_asset_risk_predictions`` -- one row per asset (overwritten);
* ``models/<name>/<version>`` -- the fitted pipeline, scaling included, for reuse.

Only the few scalar results of the tests and the model's AUCs reach the driver.
"""

from __future__ import annotations

import uuid
from datetime import datetime, timezone

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridlake.operators import causal, risk_model
from gridlake.session import shared_root

MODEL_NAME = "asset_risk_classifier"
INSIGHTS_TABLE = "gold_ml_insights"
PREDICTIONS_TABLE = "gold_asset_risk_predictions"

INSIGHTS_SCHEMA = (
    "trained_at TIMESTAMP, ttest_statistic DOUBLE, ttest_pvalue DOUBLE, diff_in_diff_estimate_usd DOUBLE, "
    "diff_in_diff_pvalue DOUBLE, treated_regions STRING, heatwave_start STRING, heatwave_end STRING, "
    "model_type STRING, model_train_auc DOUBLE, model_test_auc DOUBLE, model_test_accuracy DOUBLE, "
    "model_name STRING, model_version STRING, run_id STRING"
)


def train_and_score(risk: DataFrame) -> tuple[PipelineModel, DataFrame, DataFrame]:
    """Fit on the training split; return the model, all predictions and the split flags."""
    labelled = risk_model.high_outage_label(risk)
    split = risk_model.assign_split(labelled).select("asset_id", "is_test")
    frame = risk_model.model_frame(risk, labelled).join(split, "asset_id")
    # One row per asset, read by several fitting passes: cut the lineage back to the
    # readings with a reliable checkpoint in the shared folder.
    frame = frame.checkpoint(eager=True)
    model = risk_model.fit_risk_model(frame.where(~F.col("is_test")))
    scored = risk_model.score_assets(model, frame)
    return model, scored, split


def run_insights(spark: SparkSession, kpis: DataFrame, risk: DataFrame, out_root: str) -> DataFrame:
    """Run the statistics and the model once; write the tables and return the insights row."""
    run_id = uuid.uuid4().hex
    version = datetime.now(timezone.utc).strftime("%Y%m%d%H%M%S") + "-" + run_id[:8]
    trained_at = datetime.now(timezone.utc).replace(tzinfo=None)

    welch = causal.welch_ttest(kpis).first()
    did = causal.diff_in_diff(kpis).first()

    shared_root(spark)
    model, scored, split = train_and_score(risk)
    model_path = f"{out_root}/models/{MODEL_NAME}/{version}"
    model.write().overwrite().save(model_path)

    predictions_path = f"{out_root}/{PREDICTIONS_TABLE}"
    scored.write.mode("overwrite").parquet(predictions_path)
    predictions = spark.read.parquet(predictions_path)

    with_split = predictions.join(split, "asset_id")
    train = with_split.where(~F.col("is_test"))
    test = with_split.where(F.col("is_test"))
    accuracy = test.agg(
        F.avg((F.col("predicted_risk_flag") == F.col("actual_high_outage_frequency")).cast("double"))
    ).first()[0]

    row = (
        trained_at,
        welch["t_statistic"],
        welch["p_value"],
        did["estimate_usd"],
        did["p_value"],
        ",".join(causal.HEATWAVE_REGIONS),
        causal.HEATWAVE_START.isoformat(),
        causal.HEATWAVE_END.isoformat(),
        "LogisticRegression",
        risk_model.auc(train),
        risk_model.auc(test),
        accuracy,
        MODEL_NAME,
        version,
        run_id,
    )
    insights_path = f"{out_root}/{INSIGHTS_TABLE}"
    spark.createDataFrame([row], INSIGHTS_SCHEMA).write.mode("overwrite").parquet(insights_path)
    return spark.read.parquet(insights_path)


SIGNIFICANCE_LEVEL = 0.05


def significance(p_value) -> "F.Column":
    """'significant' when the p-value is under 0.05, 'not significant' otherwise, null without one."""
    p = F.col(p_value) if isinstance(p_value, str) else p_value
    return F.when(p.isNull(), F.lit(None).cast("string")).when(
        p < SIGNIFICANCE_LEVEL, F.lit("significant")
    ).otherwise(F.lit("not significant"))


def latest_insights(spark: SparkSession, out_root: str) -> DataFrame:
    """The most recent recorded run, with significance labels for both tests."""
    runs = spark.read.parquet(f"{out_root}/{INSIGHTS_TABLE}")
    latest = runs.orderBy(F.col("trained_at").desc(), F.col("run_id").desc()).limit(1)
    return latest.withColumns({
        "ttest_significance": significance("ttest_pvalue"),
        "diff_in_diff_significance": significance("diff_in_diff_pvalue"),
    })


def load_predictions(spark: SparkSession, out_root: str) -> DataFrame:
    return spark.read.parquet(f"{out_root}/{PREDICTIONS_TABLE}")
