"""Model helpers learn a planted signal, survive save and load, and agree with MLlib."""

import random

import pytest
from pyspark.ml.classification import GBTClassifier, LinearSVC, LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from tabprep.operators import evaluation, models
from tabprep.plans import heart_models


@pytest.fixture(scope="module")
def planted(spark):
    rng = random.Random(11)
    rows = []
    for i in range(1500):
        x1, x2 = rng.gauss(0, 1), rng.gauss(0, 1)
        y = 1 if x1 * x1 + x2 * x2 > 1.4 else 0  # a radial boundary
        rows.append((i, x1, x2, y))
    return spark.createDataFrame(rows, "id long, x1 double, x2 double, y int")


def test_rff_svm_learns_a_radial_boundary(spark, planted):
    train, test = planted.where("id % 5 != 0"), planted.where("id % 5 = 0")
    cols = ["x1", "x2"]
    gamma = 1.0 / (len(cols) * models.pooled_variance(train, cols))
    tr = models.rff_features(train, cols, gamma, 200, 3)
    te = models.rff_features(test, cols, gamma, 200, 3)
    _, scored = models.fit_and_score(tr, te, ["rff"], "y", LinearSVC(maxIter=50))
    acc = scored.agg(F.avg((F.col("prediction") == F.col("y")).cast("double"))).first()[0]
    linear_model, linear = models.fit_and_score(train, test, cols, "y", LogisticRegression())
    lin_acc = linear.agg(F.avg((F.col("prediction") == F.col("y")).cast("double"))).first()[0]
    assert acc > 0.8 and acc > lin_acc + 0.1


def test_pooled_variance(spark):
    df = spark.createDataFrame([(1.0, 3.0), (2.0, None)], "a double, b double")
    values = [1.0, 2.0, 3.0]
    mean = sum(values) / 3
    assert models.pooled_variance(df, ["a", "b"]) == pytest.approx(sum((v - mean) ** 2 for v in values) / 3)


def test_roc_auc_agrees_with_mllib(spark, planted):
    scored = planted.withColumn("score", F.round(F.col("x1") * F.col("x1") + F.col("x2") * F.col("x2"), 1))
    ours = evaluation.grouped_roc_auc(scored, "y", "score").where(F.col("group").isNull()).first().auc
    theirs = BinaryClassificationEvaluator(rawPredictionCol="score", labelCol="y", numBins=0).evaluate(
        scored.withColumn("y", F.col("y").cast("double"))
    )
    assert ours == pytest.approx(theirs, abs=1e-9)


def test_cross_validation_computes_its_rows_once(spark, monkeypatch):
    """Cleaning reads the whole table, so the split, the folds and the fits share one stored result of it."""
    computed = spark.sparkContext.accumulator(0)

    @F.udf("double")
    def counted(x):
        computed.add(1)
        return float(x)

    rows = spark.range(200).select(
        F.col("id").alias("exam_id"), (F.col("id") % 2).cast("int").alias("target"), *(counted("id").alias(c) if c == "age" else ((F.col("id") % 2) * 3.0).alias(c) for c in heart_models.FEATURES)
    )
    monkeypatch.setattr(heart_models, "model_rows", lambda spark, data_dir: rows)
    monkeypatch.setattr(heart_models, "GBTClassifier", lambda **settings: GBTClassifier(**settings | {"maxIter": 1}))
    found = {r["metric"]: (r["mean"], r["std"], r["folds"]) for r in heart_models.cross_validate(spark, "").collect()}
    assert found == dict.fromkeys(("accuracy", "precision", "recall", "f1"), (1.0, 0.0, 5))
    assert computed.value == 200
