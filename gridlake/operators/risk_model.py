"""Asset risk model: which assets run above-median outage frequency.

Steps, all distributed:

* ``high_outage_label`` -- outage count against the fleet median (an exact median
  from the histogram of per-asset counts, joined back on the count).
* ``stratified_split`` -- a reproducible 70/30 split that keeps the label mix. Each
  asset gets a hash of (asset id, seed); within its label, assets are ranked by that
  hash and the lowest ranks up to the label's quota go to the test set. The ranking
  is computed per (label, hash bucket), so no task ever holds a whole label.
* ``fit_risk_model`` -- imputation, one-hot indicators, standardisation and a
  class-balanced logistic regression fitted with Spark ML on the training rows.
* ``score_assets`` -- probabilities for every asset, flagged at 0.5.
"""

from __future__ import annotations

import math

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import Imputer, OneHotEncoder, StandardScaler, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridlake.session import new_run_folder

SPLIT_SEED = 42
TEST_FRACTION = 0.3
SPLIT_BUCKETS = 1024
NUMERIC_FEATURES = ["peak_utilization_pct", "avg_utilization_pct", "capacity_mw", "asset_age_years"]
CATEGORICAL_FEATURES = ["service_region", "criticality"]
MISSING_LEVEL = "(missing)"


def high_outage_label(risk: DataFrame) -> DataFrame:
    """Each ranked asset's outage count, the fleet median and label = count > median.

    The median comes from the histogram of outage counts (one row per distinct
    count, a handful of rows however many assets there are): cumulative counts over
    the sorted histogram locate the middle value(s). The histogram, with the median
    and the label of each count, is joined back on the count, so the asset table is
    aggregated once and never collected.
    """
    count = F.col("outage_count").cast("bigint")
    hist = risk.groupBy(count.alias("outage_count")).agg(F.count(F.lit(1)).alias("__n"))
    everything = Window.partitionBy()
    total = F.sum("__n").over(everything)
    upto = F.sum("__n").over(Window.orderBy("outage_count"))
    hist = hist.select("outage_count", total.alias("__total"), upto.alias("__upto"))
    # Middle positions (1-based): (N + 1) // 2 and N // 2 + 1; equal when N is odd.
    lo = F.min(F.when(F.col("__upto") >= F.floor((F.col("__total") + 1) / 2), F.col("outage_count"))).over(everything)
    hi = F.min(F.when(F.col("__upto") >= F.floor(F.col("__total") / 2) + 1, F.col("outage_count"))).over(everything)
    median = (lo.cast("double") + hi.cast("double")) / 2
    labels = hist.select(
        "outage_count",
        median.alias("fleet_median"),
    ).withColumn("label", (F.col("outage_count") > F.col("fleet_median")).cast("int"))
    # The histogram is tiny; adaptive execution broadcasts it from its measured size.
    return risk.select("asset_id", count.alias("outage_count")).join(labels, "outage_count").select(
        "asset_id", "outage_count", "fleet_median", "label"
    )


def assign_split(labelled: DataFrame, seed: int = SPLIT_SEED, test_fraction: float = TEST_FRACTION) -> DataFrame:
    """``labelled`` plus ``is_test``: ceil(test_fraction * N) test rows in all, stratified by label.

    Each label gets floor(test_fraction * n_label) test rows; the few slots left to
    reach the ceiling go to the labels with the largest remainders, so every label's
    test count is within one of its exact share.
    """
    h = F.xxhash64(F.col("asset_id"), F.lit(seed))
    rows = labelled.withColumns({"__h": h, "__b": F.pmod(h, F.lit(SPLIT_BUCKETS))})
    # Per (label, bucket) counts: at most labels x buckets rows, small by construction.
    per_bucket = rows.groupBy("label", "__b").agg(F.count(F.lit(1)).alias("__nb"))
    label_w = Window.partitionBy("label")
    per_bucket = per_bucket.select(
        "label",
        "__b",
        (F.sum("__nb").over(label_w.orderBy("__b")) - F.col("__nb")).alias("__before"),
        F.sum("__nb").over(label_w).alias("__n_label"),
    )
    quotas = _quotas(per_bucket.select("label", "__n_label").distinct(), test_fraction)
    per_bucket = per_bucket.join(quotas, "label")
    ranked = rows.join(F.broadcast(per_bucket), ["label", "__b"]).withColumn(
        "__rank",
        F.col("__before")
        + F.row_number().over(Window.partitionBy("label", "__b").orderBy("__h", "asset_id")),
    )
    return ranked.withColumn("is_test", F.col("__rank") <= F.col("__quota")).drop(
        "__h", "__b", "__before", "__n_label", "__quota", "__rank"
    )


def _quotas(label_counts: DataFrame, test_fraction: float) -> DataFrame:
    """Test quota per label (largest-remainder rounding up to ceil(test_fraction * N))."""
    n = F.col("__n_label")
    exact = n * F.lit(test_fraction)
    base = F.floor(exact + F.lit(1e-9))
    everything = Window.partitionBy()
    total_test = F.ceil(F.sum(n).over(everything) * F.lit(test_fraction) - F.lit(1e-9))
    spare = total_test - F.sum(base).over(everything)
    order = Window.orderBy((exact - base).desc(), F.col("label"))
    return label_counts.select(
        "label",
        (base + F.when(F.row_number().over(order) <= spare, 1).otherwise(0)).alias("__quota"),
    )


def stratified_split(labelled: DataFrame, seed: int = SPLIT_SEED, test_fraction: float = TEST_FRACTION) -> DataFrame:
    """Per label: assets, test assets and training assets of the split."""
    split = assign_split(labelled, seed, test_fraction)
    return split.groupBy("label").agg(
        F.count(F.lit(1)).alias("n_total"),
        F.count_if("is_test").alias("n_test"),
        F.count_if(~F.col("is_test")).alias("n_train"),
    ).orderBy("label")


def model_frame(risk: DataFrame, labelled: DataFrame) -> DataFrame:
    """Features and label per asset: gold risk row joined to its label on the asset id."""
    feats = risk.select(
        "asset_id",
        *[F.col(c).cast("double").alias(c) for c in NUMERIC_FEATURES],
        *[F.coalesce(F.col(c), F.lit(MISSING_LEVEL)).alias(c) for c in CATEGORICAL_FEATURES],
        F.col("risk_band").alias("rule_based_risk_band"),
        F.col("risk_score").alias("rule_based_risk_score"),
        F.col("service_region").alias("__region"),
    )
    return feats.join(labelled.select("asset_id", "label"), "asset_id")


def fit_risk_model(train: DataFrame, max_iter: int = 1000) -> PipelineModel:
    """Class-balanced, L2-penalised (strength 1) logistic regression on standardised features.

    Class weights are n / (2 n_class), so the weights sum to n and a penalty of
    ``1 / n`` on Spark's mean loss equals a unit penalty on the summed loss.

    The model is stored and read back: a freshly fitted one holds a training summary
    with the session in it, which tasks can't get once the session has observed a query.
    """
    counts = {r["label"]: r["count"] for r in train.groupBy("label").count().collect()}
    n = sum(counts.values())
    weights = {k: n / (len(counts) * v) for k, v in counts.items()}
    weight = F.lit(1.0)
    for k, w in weights.items():
        weight = F.when(F.col("label") == k, F.lit(w)).otherwise(weight)
    train = train.withColumn("class_weight", weight)

    imputed = [f"{c}__imp" for c in NUMERIC_FEATURES]
    indexed = [f"{c}__idx" for c in CATEGORICAL_FEATURES]
    onehot = [f"{c}__vec" for c in CATEGORICAL_FEATURES]
    stages = [
        Imputer(inputCols=NUMERIC_FEATURES, outputCols=imputed, strategy="mean"),
        StringIndexer(inputCols=CATEGORICAL_FEATURES, outputCols=indexed, handleInvalid="keep",
                      stringOrderType="alphabetAsc"),
        OneHotEncoder(inputCols=indexed, outputCols=onehot, dropLast=False, handleInvalid="keep"),
        VectorAssembler(inputCols=imputed + onehot, outputCol="raw_features", handleInvalid="keep"),
        StandardScaler(inputCol="raw_features", outputCol="features", withMean=True, withStd=True),
        LogisticRegression(
            featuresCol="features", labelCol="label", weightCol="class_weight",
            regParam=1.0 / max(n, 1), elasticNetParam=0.0, standardization=False,
            maxIter=max_iter, tol=1e-6,
        ),
    ]
    folder = new_run_folder(train.sparkSession, "fitted-model")
    Pipeline(stages=stages).fit(train).write().save(folder)
    return PipelineModel.load(folder)


def score_assets(model: PipelineModel, frame: DataFrame) -> DataFrame:
    """Predictions for every asset of ``frame``: probability of the high class and its flag."""
    scored = model.transform(frame)
    p = vector_to_array(F.col("probability"))[1]
    return scored.select(
        "asset_id",
        F.col("__region").alias("service_region"),
        F.col("label").cast("int").alias("actual_high_outage_frequency"),
        "rule_based_risk_band",
        F.col("rule_based_risk_score").cast("decimal(6,2)"),
        (p >= 0.5).cast("int").alias("predicted_risk_flag"),
        p.alias("predicted_probability"),
    )


def auc(scored: DataFrame) -> float | None:
    """Area under the ROC curve of the probability against the label; None with one class."""
    classes = scored.select(F.countDistinct("actual_high_outage_frequency")).first()[0]
    if classes < 2:
        return None
    ev = BinaryClassificationEvaluator(
        rawPredictionCol="predicted_probability", labelCol="actual_high_outage_frequency",
        metricName="areaUnderROC",
    )
    return float(ev.evaluate(scored.withColumn(
        "actual_high_outage_frequency", F.col("actual_high_outage_frequency").cast("double"))))


def top_predictions(predictions: DataFrame, k: int = 8) -> DataFrame:
    """The k assets most likely to run high outage frequency (probability to 3 places)."""
    rounded = predictions.withColumn("predicted_probability", F.round("predicted_probability", 3))
    return rounded.orderBy(F.col("predicted_probability").desc(), F.col("asset_id")).limit(k)


def isfinite_or_none(x):
    return x if x is not None and math.isfinite(x) else None
