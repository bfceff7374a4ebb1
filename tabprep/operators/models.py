"""Model fitting helpers on MLlib: feature assembly, holdout scoring, fold metrics,
random Fourier features for an approximate radial-kernel SVM, and a frequency indexer
that maps missing or unseen categories to the most frequent one."""

from __future__ import annotations

import math
from concurrent.futures import ThreadPoolExecutor

import numpy as np
import pyarrow as pa
from pyspark import keyword_only
from pyspark.ml import Estimator, Model, Pipeline
from pyspark.ml.evaluation import MulticlassClassificationEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.param.shared import HasInputCols, HasOutputCols
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabprep.operators import evaluation, relational, stats
from tabprep.session import new_run_dir, store


def assembler(feature_cols: list[str], out: str = "features") -> VectorAssembler:
    return VectorAssembler(inputCols=feature_cols, outputCol=out, handleInvalid="error")


def as_doubles(df: DataFrame, cols: list[str]) -> DataFrame:
    """Cast numeric feature columns to double; vector columns are left as they are."""
    from pyspark.ml.linalg import VectorUDT

    return df.withColumns({c: F.col(c).cast("double") for c in cols if not isinstance(df.schema[c].dataType, VectorUDT)})


def fit_and_predict(train: DataFrame, test: DataFrame, feature_cols: list[str], label: str, estimator):
    """Fit ``assembler + estimator`` on ``train`` and predict ``test``; returns (model, predicted).

    ``feature_cols`` are numeric columns or vector columns (such as ``rff_features`` output).
    """
    pipe = Pipeline(stages=[assembler(feature_cols), estimator.setFeaturesCol("features").setLabelCol(label)])
    model = pipe.fit(as_doubles(train, feature_cols).withColumn(label, F.col(label).cast("double")))
    return model, model.transform(as_doubles(test, feature_cols))


def fit_and_score(train: DataFrame, test: DataFrame, feature_cols: list[str], label: str, estimator):
    """``fit_and_predict`` for a classifier: ``prediction`` is the class as an int."""
    model, scored = fit_and_predict(train, test, feature_cols, label, estimator)
    return model, scored.withColumn("prediction", F.col("prediction").cast("int"))


def positive_probability(scored: DataFrame, col: str = "probability") -> DataFrame:
    return scored.withColumn("p1", vector_to_array(F.col(col))[1])


def fourier_batch(x: np.ndarray, w: np.ndarray, b: np.ndarray) -> pa.ListArray:
    """sqrt(2 / D) cos(w x + b) for each row of ``x``, computed in the memory of the result."""
    z = x @ w.T
    z += b
    np.cos(z, out=z)
    z *= math.sqrt(2.0 / len(w))
    return pa.ListArray.from_arrays(np.arange(0, z.size + 1, len(w), dtype="int32"), z.ravel())


def rff_features(df: DataFrame, feature_cols: list[str], gamma: float, components: int, seed: int, out: str = "rff") -> DataFrame:
    """Add random Fourier features approximating exp(-gamma |x - y|^2) (Rahimi and Recht
    2007) as the vector column ``out``: z_j = sqrt(2 / D) cos(w_j . x + b_j) with
    w_j ~ N(0, 2 gamma I) and b_j ~ U(0, 2 pi).

    The D x d projection is drawn on the driver from the seed (its size depends only on
    the parameters) and applied per Arrow batch as one matrix product.  The batch's values are computed in
    place and handed on without copies, so a worker holds them once.
    """
    from pyspark.ml.functions import array_to_vector

    rng = np.random.default_rng(seed)
    w = rng.normal(0.0, math.sqrt(2.0 * gamma), size=(components, len(feature_cols)))
    b = rng.uniform(0.0, 2.0 * math.pi, size=components)

    @F.arrow_udf("array<double>")
    def project(x: pa.Array) -> pa.Array:
        return fourier_batch(np.column_stack([c.to_numpy(zero_copy_only=False) for c in x.flatten()]), w, b)

    packed = F.struct(*[F.col(c).cast("double").alias(f"x{i}") for i, c in enumerate(feature_cols)])
    return df.withColumn(out, array_to_vector(project(packed)))


def pooled_variance(df: DataFrame, cols: list[str]) -> float:
    """Variance of all values of all columns taken together (population), in one aggregate."""
    aggs = []
    for c in cols:
        x = F.col(c).cast("double")
        aggs += [F.count(x).alias(f"n_{c}"), F.sum(x).alias(f"s_{c}"), F.sum(x * x).alias(f"q_{c}")]
    r = df.agg(*aggs).first()
    n = sum(r[f"n_{c}"] for c in cols)
    s = sum(r[f"s_{c}"] or 0.0 for c in cols)
    q = sum(r[f"q_{c}"] or 0.0 for c in cols)
    return max(q / n - (s / n) ** 2, 0.0) if n else 0.0


def fold_metrics(df: DataFrame, fold_col: str, k: int, feature_cols: list[str], label: str, make_estimator, parallelism: int = 5):
    """Fit once per fold on the other folds and compute class-1 accuracy, precision,
    recall and F1 on the fold; fits run concurrently like ``CrossValidator(parallelism=)``.
    All fits read the rows from one stored table.  Returns a list of metric dictionaries, one per fold."""
    stored = store(df.select(fold_col, label, *feature_cols), "folds")

    def one(f):
        train = stored.where(F.col(fold_col) != f)
        test = stored.where(F.col(fold_col) == f)
        _, scored = fit_and_score(train, test, feature_cols, label, make_estimator())
        return evaluation.binary_metrics(scored.withColumn(label, F.col(label).cast("int")), label, "prediction").first().asDict()

    with ThreadPoolExecutor(max_workers=parallelism) as pool:
        return list(pool.map(one, range(k)))


def fold_accuracies(estimators: list, rows: DataFrame, label: str, folds: int, seed: int, parallelism: int = 6) -> list[float]:
    """Mean accuracy of each estimator over random folds of ``rows``, the folds of ``CrossValidator``.

    All fits share one pool, whatever their estimator and fold, the last estimators first: boosted
    trees are a long chain of short jobs, and only other fits can use the cores that it leaves idle.
    """
    drawn = rows.select("*", F.rand(seed).alias("__draw")).persist()
    evaluator = MulticlassClassificationEvaluator(labelCol=label, metricName="accuracy")

    def one(job):
        estimator, fold = job
        held_out = (F.col("__draw") >= fold / folds) & (F.col("__draw") < (fold + 1) / folds)
        return evaluator.evaluate(estimator.fit(drawn.where(~held_out)).transform(drawn.where(held_out)))

    jobs = [(estimator, fold) for estimator in reversed(estimators) for fold in range(folds)]
    with ThreadPoolExecutor(max_workers=parallelism) as pool:
        found = list(pool.map(one, jobs))
    drawn.unpersist()
    return [sum(found[i : i + folds]) / folds for i in range(0, len(found), folds)][::-1]


class _HasCodes(Params):
    codes = Param(Params._dummy(), "codes", "folder of the stored codes: column, value, code", typeConverter=TypeConverters.toString)


class FrequencyIndexer(Estimator, HasInputCols, HasOutputCols, DefaultParamsReadable, DefaultParamsWritable):
    """Index string columns by descending frequency (ties alphabetical); a missing or
    unseen value takes index 0, the most frequent value, instead of a reserved index.
    The indices are plain doubles without category metadata, so trees treat them as
    ordered values and are not limited by ``maxBins``.

    The codes of all columns are one stored table, ranked by Spark and attached by joins, so a
    column may have as many values as the table has rows."""

    @keyword_only
    def __init__(self, inputCols=None, outputCols=None):
        super().__init__()
        self._set(**self._input_kwargs)

    def _fit(self, dataset):
        counts = stats.value_counts(dataset, self.getInputCols(), numeric=False)
        ordered = counts.select("column", "value", F.struct(-F.col("n"), "value").alias("order"), F.lit(1).alias("one"))
        ranked = stats.running_totals(ordered, ["column"], "order", "one")
        folder = new_run_dir(dataset.sparkSession, "frequency_codes") + "/codes"
        ranked.select("column", "value", (F.col("cum") - 1).cast("double").alias("code")).write.parquet(folder)
        model = FrequencyIndexerModel(inputCols=self.getInputCols(), outputCols=self.getOutputCols())
        return model._set(codes=folder)


class FrequencyIndexerModel(Model, HasInputCols, HasOutputCols, _HasCodes, DefaultParamsReadable, DefaultParamsWritable):
    """Fitted ``FrequencyIndexer``.  It is saved and loaded with its pipeline and names the
    folder of its codes, which must stay."""

    @keyword_only
    def __init__(self, inputCols=None, outputCols=None):
        super().__init__()
        self._set(**self._input_kwargs)

    def _transform(self, dataset):
        codes = dataset.sparkSession.read.parquet(self.getOrDefault(self.codes))
        for column, output in zip(self.getInputCols(), self.getOutputCols()):
            own = codes.where(F.col("column") == column).select(F.col("value").alias(column), F.col("code").alias(output))
            dataset = relational.apply_codes(dataset.drop(output), column, own, output, 0.0)
        return dataset
