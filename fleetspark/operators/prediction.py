"""Failure prediction from a drive-day's SMART counters with Spark ML.

Examples are deduplicated drive-days; the label says whether the drive's
first failure day lies 0 to 30 days ahead. Features use only that day's
SMART values, capacity and brand. The failure day of each serial comes from
a window over the serial's rows (at most one row per calendar day), so
labelling needs no extra join. Training runs Spark's distributed
logistic regression (L-BFGS) on log-scaled counters and a one-hot brand; the area under the ROC curve is computed without
down-sampling the curve (ties count half).
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

HORIZON_DAYS = 30
SMART_FEATURES = ("smart_5_raw", "smart_9_raw", "smart_187_raw", "smart_197_raw")
NUMERIC_FEATURES = SMART_FEATURES + ("capacity_bytes",)
TEST_FROM = dt.date(2023, 1, 1)
AS_OF = dt.date(2023, 6, 30)


def labeled_examples(clean: DataFrame, horizon: int = HORIZON_DAYS) -> DataFrame:
    """Drive-days with ``label``: 1 when the serial's first failure day is 0..horizon days ahead."""
    fday = F.min(F.when(F.col("failure") == 1, F.col("day"))).over(Window.partitionBy("serial_number"))
    ahead = F.datediff(F.col("failure_day"), F.col("day"))
    return clean.withColumn("failure_day", fday).withColumn(
        "label", F.when(ahead.between(0, horizon), 1.0).otherwise(0.0)
    )


def _features(df: DataFrame) -> DataFrame:
    out = df
    for c in NUMERIC_FEATURES:
        v = F.col(c).cast("double")
        out = out.withColumn(f"f_{c}", F.when(v >= 0, F.log1p(v)).otherwise(F.lit(-1.0)))
    return out.withColumn("f_brand", F.coalesce(F.col("model_prefix"), F.lit("Others")))


def _weighted(train: DataFrame) -> DataFrame:
    """Class weights so the rare failures weigh as much as the rest together."""
    counts = {r["label"]: r["n"] for r in train.groupBy("label").agg(F.count(F.lit(1)).alias("n")).collect()}
    pos, neg = counts.get(1.0, 0), counts.get(0.0, 0)
    w = float(neg) / pos if pos else 1.0
    return train.withColumn("weight", F.when(F.col("label") == 1.0, F.lit(w)).otherwise(F.lit(1.0)))


def fit_failure_model(train: DataFrame) -> PipelineModel:
    """Fit the feature pipeline and a class-weighted logistic regression on labelled examples."""
    indexer = StringIndexer(inputCol="f_brand", outputCol="brand_idx", handleInvalid="keep")
    onehot = OneHotEncoder(inputCol="brand_idx", outputCol="brand_vec")
    cols = [f"f_{c}" for c in NUMERIC_FEATURES] + ["brand_vec"]
    assembler = VectorAssembler(inputCols=cols, outputCol="features", handleInvalid="keep")
    lr = LogisticRegression(labelCol="label", featuresCol="features", weightCol="weight", maxIter=50)
    return Pipeline(stages=[indexer, onehot, assembler, lr]).fit(_weighted(_features(train)))


def score(model: PipelineModel, examples: DataFrame) -> DataFrame:
    """Add ``risk``: the model's probability of failure within the horizon."""
    pred = model.transform(_features(examples))
    return pred.withColumn("risk", vector_to_array("probability")[1])


def area_under_roc(scored: DataFrame) -> float | None:
    """Exact area under the ROC curve of ``risk`` against ``label`` (None without both classes)."""
    labels = {r["label"] for r in scored.select("label").distinct().collect()}
    if labels != {0.0, 1.0}:
        return None
    ev = BinaryClassificationEvaluator(labelCol="label", rawPredictionCol="risk", metricName="areaUnderROC",
                                       numBins=0)
    return float(ev.evaluate(scored))


def prediction_quality(clean: DataFrame, model_path: str | None = None, test_from=TEST_FROM) -> DataFrame:
    """Train on days before ``test_from``, test on later days; one row per split with rows, positives, AUC."""
    spark = clean.sparkSession
    from fleetspark.session import materialize

    examples = materialize(labeled_examples(clean), "examples")
    before = F.col("day") < F.lit(test_from)
    train, test = examples.where(before), examples.where(~before)
    model = fit_failure_model(train)
    if model_path:
        model.write().overwrite().save(model_path)
    out = []
    for name, part in (("train", train), ("test", test)):
        scored = score(model, part).select("label", "risk").cache()
        stats = scored.agg(F.count(F.lit(1)).alias("n"), F.sum("label").alias("p")).first()
        out.append((name, int(stats["n"]), int(stats["p"] or 0), area_under_roc(scored)))
        scored.unpersist()
    return spark.createDataFrame(out, "split string, rows bigint, positives bigint, auc double")


def failure_risk_scores(clean: DataFrame, as_of=AS_OF, horizon: int = HORIZON_DAYS) -> DataFrame:
    """Risk of failing within the horizon for every drive reported on ``as_of``.

    Trains on days at least horizon + 1 days before ``as_of``, so no label
    looks past the as-of day.
    """
    from fleetspark.session import materialize

    examples = materialize(labeled_examples(clean, horizon), "examples")
    train = examples.where(F.col("day") <= F.date_sub(F.lit(as_of), horizon + 1))
    model = fit_failure_model(train)
    today = examples.where(F.col("day") == F.lit(as_of))
    return score(model, today).select("serial_number", "model_prefix", F.col("risk").cast("double"))
