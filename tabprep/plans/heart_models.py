"""Heart-disease classifiers on cleaned exams: single models with a seeded holdout,
stored-model scoring, stratified cross-validation, tuned model comparison on enriched
exams, and a comparison of cleaning branches."""

from __future__ import annotations

import random
from concurrent.futures import ThreadPoolExecutor

from pyspark.ml import PipelineModel
from pyspark.ml.classification import GBTClassifier, LinearSVC, LogisticRegression, RandomForestClassifier
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabprep.operators import evaluation, features, models, relational, sampling
from tabprep.plans import heart
from tabprep.session import new_run_dir, store

LABEL = "target"
# The 16 features of the cleaned exams: the model columns but smoke and the label.
FEATURES = [c for c in heart.MODEL_COLUMNS if c not in ("smoke", LABEL)]
HOLDOUT_SEED = 42


def model_rows(spark, data_dir) -> DataFrame:
    """Mode / median cleaned exams with every feature present, keyed by exam_id."""
    cleaned = heart._rule_clean_scikit(heart.exams(spark, data_dir), keep=("exam_id",))
    return cleaned.dropna(subset=FEATURES)


def _split(df: DataFrame, fraction: float = 0.1, key: str = "exam_id", seed: int = HOLDOUT_SEED):
    parted = sampling.random_part(df, [key], fraction, seed).persist()
    return parted.where(F.col("part") == "train").drop("part"), parted.where(F.col("part") == "test").drop("part")


def _holdout_predictions(spark, data_dir, estimator, feature_transform=None) -> DataFrame:
    rows = model_rows(spark, data_dir)
    train, test = _split(rows)
    cols = FEATURES
    if feature_transform is not None:
        train, test, cols = feature_transform(train, test)
    _, scored = models.fit_and_score(train, test, cols, LABEL, estimator)
    return scored.select("exam_id", F.col(LABEL).cast("int").alias(LABEL), "prediction")


def logistic_regression(spark, data_dir):
    """Binary logistic regression with a small ridge penalty; holdout predictions."""
    return _holdout_predictions(spark, data_dir, LogisticRegression(regParam=0.01, elasticNetParam=0.0, maxIter=100))


def random_forest(spark, data_dir):
    """Random forest of 100 trees of depth 8; holdout predictions."""
    return _holdout_predictions(spark, data_dir, RandomForestClassifier(numTrees=100, maxDepth=8, seed=HOLDOUT_SEED))


def gradient_boosting(spark, data_dir):
    """Gradient-boosted trees, 100 iterations of depth 3; holdout predictions."""
    return _holdout_predictions(spark, data_dir, GBTClassifier(maxIter=100, maxDepth=3, seed=HOLDOUT_SEED))


def linear_svm(spark, data_dir):
    """Linear support-vector classifier with at most 10 iterations; holdout predictions."""
    return _holdout_predictions(spark, data_dir, LinearSVC(maxIter=10))


def rff_transform(components: int = 300, seed: int = 7):
    """Feature transform for an approximate radial-kernel SVM.  Features are standardized
    with training statistics (so one squared column cannot dominate the distance), then
    gamma = 1 / (number of features * variance of all training feature values) and the
    random Fourier features of that kernel are added."""

    def transform(train: DataFrame, test: DataFrame, cols=None):
        cols = cols or FEATURES
        scaling = features.fit_standardize(train, cols)
        train, test = features.apply_standardize(train, scaling), features.apply_standardize(test, scaling)
        gamma = 1.0 / (len(cols) * max(models.pooled_variance(train, cols), 1e-12))
        return (
            models.rff_features(train, cols, gamma, components, seed),
            models.rff_features(test, cols, gamma, components, seed),
            ["rff"],
        )

    return transform


def rbf_svm_approx(spark, data_dir):
    """Linear SVM on random Fourier features approximating a radial kernel; holdout predictions."""
    return _holdout_predictions(spark, data_dir, LinearSVC(maxIter=50, regParam=0.0), rff_transform())


def batch_predict(spark, data_dir, model_dir: str | None = None):
    """Fit the logistic model on the training part, store it, load the stored model in a
    separate scoring step and score every cleaned exam: (exam_id, probability, prediction)."""
    model_dir = model_dir or new_run_dir(spark, "heart_logistic") + "/model"
    rows = model_rows(spark, data_dir)
    train, _ = _split(rows)
    model, _ = models.fit_and_score(train, train.limit(0), FEATURES, LABEL, LogisticRegression(regParam=0.01, maxIter=100))
    model.write().save(model_dir)
    return score_with_stored_model(model_dir, rows)


def score_with_stored_model(model_dir: str, rows: DataFrame) -> DataFrame:
    """Load a stored pipeline and score ``rows``: prediction is 1 when P(1) >= 0.5."""
    model = PipelineModel.load(model_dir)
    scored = models.positive_probability(model.transform(models.as_doubles(rows, FEATURES)))
    return scored.select(
        "exam_id", F.col("p1").alias("probability"), F.when(F.col("p1") >= 0.5, 1).otherwise(0).alias("prediction")
    )


def cross_validate(spark, data_dir, k: int = 5, seed: int = HOLDOUT_SEED):
    """Five stratified folds over a stratified 90% training part; gradient-boosted trees
    (100 iterations, depth 3) fitted once per fold; mean and population deviation of
    class-1 accuracy, precision, recall and F1 over the folds."""
    rows = store(model_rows(spark, data_dir), "heart_model_rows")
    parted = sampling.stratified_split(rows, LABEL, ["exam_id"], 0.1, seed)
    train = parted.where(F.col("part") == "train").drop("part")
    folded = sampling.stratified_folds(train, LABEL, ["exam_id"], k, seed)
    results = models.fold_metrics(folded, "fold", k, FEATURES, LABEL, lambda: GBTClassifier(maxIter=100, maxDepth=3, seed=seed))
    out = []
    for metric in ("accuracy", "precision", "recall", "f1"):
        vals = [r[metric] for r in results]
        mean = sum(vals) / k
        std = (sum((v - mean) ** 2 for v in vals) / k) ** 0.5
        out.append((metric, float(mean), float(std), k))
    return spark.createDataFrame(out, "metric string, mean double, std double, folds int")


def enrich_and_classify(spark, data_dir, folds: int = 5, seed: int = HOLDOUT_SEED):
    """Spark-preset cleaning, smoke replaced by the two page-derived sources, complete
    rows only; 90/10 split; 5-fold accuracy tuning of logistic regression (regParam),
    random forest (numTrees) and boosted trees (maxDepth) on the training part, each
    refit on the whole training part; holdout accuracy and weighted metrics per model."""
    raw = heart.with_numeric_age(heart.exams(spark, data_dir))
    enriched = heart.add_smoking_sources(spark, data_dir, raw)
    cleaned = heart._rule_clean_spark(enriched, keep=("exam_id", "smoke_source1", "smoke_source2")).drop("smoke")
    cols = [c for c in cleaned.columns if c not in ("exam_id", LABEL)]
    rows = models.as_doubles(cleaned.dropna(), cols).withColumn(LABEL, F.col(LABEL).cast("double"))
    train, test = _split(models.assembler(cols).transform(rows), 0.1)
    specs = [
        ("logistic_regression", LogisticRegression(labelCol=LABEL, maxIter=100), "regParam", [0.1, 0.01]),
        ("random_forest", RandomForestClassifier(labelCol=LABEL, seed=seed), "numTrees", [10, 20]),
        ("gradient_boosting", GBTClassifier(labelCol=LABEL, seed=seed), "maxDepth", [5, 10]),
    ]
    settings = [(name, f"{param}={value}", est.copy({est.getParam(param): value})) for name, est, param, values in specs for value in values]
    accuracies = models.fold_accuracies([est for _, _, est in settings], train.select("features", LABEL), LABEL, folds, seed)
    best = {}  # of equal settings the first
    for setting, accuracy in zip(settings, accuracies):
        if setting[0] not in best or accuracy > best[setting[0]][0]:
            best[setting[0]] = (accuracy, setting)

    def holdout_metrics(setting):
        name, chosen, est = setting
        scored = est.fit(train).transform(test).select(F.col(LABEL).cast("int").alias("label"), F.col("prediction").cast("int"))
        m = evaluation.weighted_metrics(scored)
        return m.select(F.lit(name).alias("model"), F.lit(chosen).alias("chosen_setting"), "accuracy",
                        "weighted_precision", "weighted_recall", "weighted_f1")

    with ThreadPoolExecutor(max_workers=len(best)) as pool:
        return relational.union_all_by_name(list(pool.map(holdout_metrics, (setting for _, setting in best.values()))))


def branch_and_compare(spark, data_dir, test_fraction: float = 0.2, seed: int = HOLDOUT_SEED):
    """Three feature sets - scikit-style cleaning plus thalach_squared, Spark-preset
    cleaning plus thaldur_squared, and both merged row by row with the two smoking
    sources - each with logistic regression and an SVM (approximate radial kernel for the
    scikit set, linear with 10 iterations otherwise), on one shared 20% holdout of row ids.
    The best accuracy is marked (earlier set, then logistic, wins ties)."""
    raw = heart.with_numeric_age(heart.exams(spark, data_dir))
    with_ids = relational.dense_row_ids(raw, [F.col("exam_id")], "row_id")
    scikit = features.squares(heart._rule_clean_scikit(with_ids, keep=("row_id",)), ["thalach"])
    spark_set = features.squares(heart._rule_clean_spark(with_ids, keep=("row_id",)), ["thaldur"])
    sources = heart.add_smoking_sources(spark, data_dir, with_ids.select("row_id", "age", "sex", "smoke")).select(
        "row_id", "smoke_source1", "smoke_source2"
    )
    right = spark_set.select("row_id", *[F.col(c).alias(f"{c}_spark") for c in spark_set.columns if c not in ("row_id", LABEL)])
    merged = scikit.join(right, "row_id").join(sources, "row_id")
    sets = [("scikit", scikit), ("spark", spark_set), ("merged", merged)]
    rows = []
    position = 0
    for set_name, df in sets:
        df = df.dropna()
        cols = [c for c in df.columns if c not in ("row_id", LABEL)]
        df = models.as_doubles(df, cols)
        train, test = _split(df, test_fraction, key="row_id", seed=seed)
        for model_name in ("logistic", "svm"):
            position += 1
            if model_name == "logistic":
                est, tr, te, fc = LogisticRegression(regParam=0.01, maxIter=100), train, test, cols
            elif set_name == "scikit":
                tr, te, fc = rff_transform()(train, test, cols)
                est = LinearSVC(maxIter=50)
            else:
                est, tr, te, fc = LinearSVC(maxIter=10), train, test, cols
            _, scored = models.fit_and_score(tr, te, fc, LABEL, est)
            acc = scored.agg(F.avg(F.when(F.col("prediction") == F.col(LABEL).cast("int"), 1.0).otherwise(0.0))).first()[0]
            rows.append((set_name, model_name, float(acc), position))
    board = spark.createDataFrame(rows, "feature_set string, model string, accuracy double, position int")
    return evaluation.choose_best(board, "accuracy", "position").select("feature_set", "model", "accuracy", "best")


def feature_importance(spark, data_dir, shuffles: int = 5, seed: int = 17):
    """How much holdout accuracy the logistic model loses when one feature's values are shuffled between exams.

    The holdout exams are seated in a random order once.  In each shuffle everyone takes the
    feature's value from the exam a random number of seats away, so all shuffles of all features
    are one join and one scoring job.
    """
    train, test = _split(model_rows(spark, data_dir))
    model, scored = models.fit_and_score(train, test, FEATURES, LABEL, LogisticRegression(regParam=0.01, maxIter=100))
    accuracy, exams = scored.agg(F.avg((F.col("prediction") == F.col(LABEL)).cast("int")), F.count(F.lit(1))).first()
    if not exams:
        return spark.createDataFrame([(f, None, None) for f in FEATURES], "feature string, accuracy double, importance double")
    seated = relational.dense_row_ids(models.as_doubles(test, FEATURES).select(LABEL, *FEATURES), [F.xxhash64(F.lit(seed), *FEATURES)], "seat")
    away = F.array(*(F.lit(random.Random(seed + k).randrange(exams)).cast("long") for k in range(shuffles)))
    givers = seated.select(F.struct(*FEATURES).alias("other"), F.explode(F.transform(away, lambda a: (F.col("seat") + a) % exams)).alias("seat"))
    variant = lambda feature: F.struct(F.lit(feature).alias("feature"), *((F.col("other")[c] if c == feature else F.col(c)).alias(c) for c in FEATURES))
    shuffled = seated.join(givers, "seat").select(LABEL, F.inline(F.array(*map(variant, FEATURES))))
    right = F.avg((F.col("prediction") == F.col(LABEL)).cast("int"))
    return model.transform(shuffled).groupBy("feature").agg(F.lit(accuracy).alias("accuracy"), (F.lit(accuracy) - right).alias("importance"))
