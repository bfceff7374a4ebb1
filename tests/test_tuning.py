"""Cross-validated settings: the figures of CrossValidator, with fits of several folds at once."""

import threading

import pytest
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import MulticlassClassificationEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.tuning import CrossValidator, ParamGridBuilder
from pyspark.sql import functions as F

from tabprep.operators import models


@pytest.fixture(scope="module")
def rows(spark):
    drawn = spark.range(600).select(F.rand(1).alias("x"), F.rand(2).alias("y"), F.rand(3).alias("z")).persist()
    labelled = drawn.select("x", "y", (F.col("x") + 0.4 * F.col("z") > 0.7).cast("double").alias("label"))
    return VectorAssembler(inputCols=["x", "y"], outputCol="features").transform(labelled).select("features", "label").persist()


def test_accuracies_are_those_of_the_cross_validator(rows):
    est = LogisticRegression()
    grid = ParamGridBuilder().addGrid(est.regParam, [2.0, 0.01]).build()
    judge = MulticlassClassificationEvaluator(metricName="accuracy")
    expected = CrossValidator(estimator=est, estimatorParamMaps=grid, evaluator=judge, numFolds=3, seed=5).fit(rows).avgMetrics
    got = models.fold_accuracies([est.copy(g) for g in grid], rows, "label", 3, 5)
    assert got == pytest.approx(expected) and got[0] != got[1]


def test_folds_are_fitted_side_by_side(rows):
    together = threading.Barrier(3, timeout=60)

    class Waiting(LogisticRegression):
        def fit(self, dataset, params=None):
            together.wait()  # passed only when the fits of all three folds have begun
            return super().fit(dataset, params)

    assert len(models.fold_accuracies([Waiting()], rows, "label", 3, 5)) == 1
