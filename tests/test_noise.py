"""Noise trials of a fitted model."""

from pyspark.ml import Transformer
from pyspark.sql import functions as F

from tabprep.functions import standard_normal
from tabprep.plans import wine


class _Recorder(Transformer):
    """Stands in for a model: predicts 1 and keeps the noisy rows that it is given."""

    def _transform(self, dataset):
        self.seen = dataset
        return dataset.withColumn("prediction", F.lit(1))


def test_noise_is_drawn_for_each_feature_by_many_tasks(spark):
    model = _Recorder()
    test = spark.range(40).selectExpr("1 AS quality", "id / 2 AS a", "2 AS b").coalesce(1)
    got = wine.noisy_accuracy(model, test, ["a", "b"], 3, 0.5, 11)
    assert {r["trial"]: r["accuracy"] for r in got.collect()} == {1: 1.0, 2: 1.0, 3: 1.0}
    for c, value in (("a", F.col("__row") / 2), ("b", F.lit(2.0))):
        want = value + 0.5 * standard_normal(["__row", "trial"], 11, c)
        assert model.seen.where(F.abs(F.col(c) - want) > 1e-12).count() == 0
    assert model.seen.count() == 120 and model.seen.select(F.spark_partition_id()).distinct().count() > 4
