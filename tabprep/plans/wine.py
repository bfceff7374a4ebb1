"""Wine samples: outlier filtering, scaling tables, encodings, engineered maxima, an
exact split, the champion/challenger decision and named-table reloads."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabprep.operators import clean, evaluation, features, relational, sampling
from tabprep.session import fresh_database, load_table
from tabprep.sources import catalog

# The eleven wine measurements, in table order.
MEASUREMENTS = [
    "fixed_acidity", "volatile_acidity", "citric_acid", "residual_sugar", "chlorides", "free_sulfur_dioxide",
    "total_sulfur_dioxide", "density", "ph", "sulphates", "alcohol",
]


def samples(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, "wine_samples")


def complete_filtered(df: DataFrame) -> DataFrame:
    """Complete rows, then the sequential z-score filter over the measurements."""
    return clean.zscore_filter_sequential(df.dropna(), MEASUREMENTS)


def zscore_filter(spark, data_dir):
    """Drop incomplete rows, then filter outliers column by column on the survivors."""
    return complete_filtered(samples(spark, data_dir))


def minmax_scale(spark, data_dir):
    """(name, min, max, scale) of every measurement over all rows."""
    return features.minmax_table(samples(spark, data_dir), MEASUREMENTS)


MINMAX_SCALE_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS name, min({c}) AS min, max({c}) AS max, CASE WHEN max({c}) = min({c}) THEN 1.0 ELSE 1.0 / (max({c}) - min({c})) END AS scale FROM wine_samples"
    for c in MEASUREMENTS
)


def with_color_code(df: DataFrame, code_col: str = "color_encoded") -> DataFrame:
    """Integer codes of the colour text in ascending code-point order; NULL stays NULL."""
    vocab = relational.code_by_rank(df, "color", "alphabet", "__color_code")
    out = relational.apply_codes(df, "color", vocab, "__color_code", None)
    return out.withColumn(code_col, F.col("__color_code").cast("int")).drop("__color_code")


def label_encode(spark, data_dir):
    """Colour codes in sorted order of the distinct colour strings."""
    return with_color_code(samples(spark, data_dir).select("sample_id", "color")).select("sample_id", "color", "color_encoded")


LABEL_ENCODE_SQL = """
SELECT sample_id, color, (SELECT r FROM (SELECT color AS v, row_number() OVER (ORDER BY color COLLATE "C") - 1 AS r
                          FROM (SELECT DISTINCT color FROM wine_samples WHERE color IS NOT NULL)) WHERE v = w.color)::INTEGER AS color_encoded
FROM wine_samples w
"""


def pairwise_max(spark, data_dir):
    """max_a_b for every pair of measurements, skipping a missing side."""
    df = samples(spark, data_dir).select("sample_id", *MEASUREMENTS)
    return features.pairwise_max(df, MEASUREMENTS).drop(*MEASUREMENTS)


PAIRWISE_MAX_SQL = "SELECT sample_id, " + ", ".join(
    f"CASE WHEN {a} IS NULL THEN {b} WHEN {b} IS NULL THEN {a} ELSE greatest({a}, {b}) END AS max_{a}_{b}"
    for i, a in enumerate(MEASUREMENTS)
    for b in MEASUREMENTS[i + 1:]
) + " FROM wine_samples"


def exact_split(spark, data_dir, test_fraction: float = 0.2, seed: int = 42):
    """Exactly ceil(0.2 n) rows in 'test', uniformly at random for the seed."""
    df = samples(spark, data_dir).select("sample_id")
    return sampling.exact_split(df, ["sample_id"], test_fraction, seed).select("sample_id", "part")


def champion_challenger(spark, data_dir):
    """Accuracies of three stand-in quality predictors and the tolerance-rule decision."""
    df = samples(spark, data_dir)
    alcohol = F.col("alcohol")
    base = F.lit(6)
    mx = F.when(alcohol < 10, 5).otherwise(6)
    product = F.when(alcohol < 10, 5).when(alcohol > 12, 7).otherwise(6)
    q = F.col("quality")
    acc = df.agg(
        F.avg(F.when(q == base, 1.0).otherwise(0.0)).alias("base_accuracy"),
        F.avg(F.when(q == mx, 1.0).otherwise(0.0)).alias("max_accuracy"),
        F.avg(F.when(q == product, 1.0).otherwise(0.0)).alias("product_accuracy"),
    )
    return acc.withColumn(
        "decision",
        evaluation.champion_challenger(F.col("base_accuracy"), F.col("max_accuracy"), F.col("product_accuracy")),
    )


CHAMPION_CHALLENGER_SQL = """
WITH a AS (SELECT avg(CASE WHEN quality = 6 THEN 1.0 ELSE 0.0 END) AS base_accuracy,
                  avg(CASE WHEN quality = (CASE WHEN alcohol < 10 THEN 5 ELSE 6 END) THEN 1.0 ELSE 0.0 END) AS max_accuracy,
                  avg(CASE WHEN quality = (CASE WHEN alcohol < 10 THEN 5 WHEN alcohol > 12 THEN 7 ELSE 6 END) THEN 1.0 ELSE 0.0 END) AS product_accuracy
           FROM wine_samples)
SELECT base_accuracy::DOUBLE AS base_accuracy, max_accuracy::DOUBLE AS max_accuracy, product_accuracy::DOUBLE AS product_accuracy,
       CASE WHEN greatest(max_accuracy, product_accuracy) - base_accuracy < -0.01 THEN 'base'
            WHEN max_accuracy > product_accuracy THEN 'max' ELSE 'product' END AS decision
FROM a
"""


def table_reload(spark, data_dir, table: str | None = None):
    """Replace the stored wine table with the samples (drop and recreate) and read it back."""
    table = table or f"{fresh_database(spark, 'wine_flow')}.wine_samples"
    return catalog.replace_table(samples(spark, data_dir), table)


# ---------------------------------------------------------------- models

TEST_SEED = 42


def _exact_parts(df: DataFrame, test_fraction: float = 0.2, seed: int = TEST_SEED):
    """Exact-size train/test parts; rows sharing a sample_id are identical copies."""
    parted = sampling.exact_split(df, ["sample_id"], test_fraction, seed).persist()
    return parted.where(F.col("part") == "train").drop("part"), parted.where(F.col("part") == "test").drop("part")


def _multinomial():
    from pyspark.ml.classification import LogisticRegression

    return LogisticRegression(family="multinomial", maxIter=100, regParam=0.0)


def _accuracy(scored: DataFrame, label: str = "quality") -> float:
    return scored.agg(F.avg(F.when(F.col("prediction") == F.col(label), 1.0).otherwise(0.0))).first()[0]


def multiclass_logistic(spark, data_dir):
    """Multinomial logistic model of quality on the 11 measurements with an exact 20%
    holdout; (train_rows, test_rows, accuracy)."""
    from tabprep.operators import models

    df = samples(spark, data_dir).dropna()
    train, test = _exact_parts(df)
    _, scored = models.fit_and_score(train, test, MEASUREMENTS, "quality", _multinomial())
    acc = _accuracy(scored)
    return spark.createDataFrame(
        [(train.count(), test.count(), float(acc))], "train_rows bigint, test_rows bigint, accuracy double"
    )


def noisy_accuracy(model, test: DataFrame, feature_cols: list[str], trials: int, sd: float, seed: int, label: str = "quality") -> DataFrame:
    """Accuracy of ``model`` on ``test`` with N(0, sd^2) noise added to every feature,
    in ``trials`` repetitions run as one job: the test rows are repeated once per trial
    (a fixed fan-out), noised with hashed normal draws and scored together; one row per
    trial (trial, accuracy)."""
    from tabprep.functions import standard_normal
    from tabprep.operators import models

    # The repeated rows are many times the stored ones, whose few files would leave them to few tasks.
    spread = int(test.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    keyed = test.withColumn("__row", F.monotonically_increasing_id()).repartition(spread, "__row")
    repeated = keyed.withColumn("trial", F.explode(F.sequence(F.lit(1), F.lit(trials))))
    # One expression draws for all features: a projection with a formula for each is too long for the JVM to compile.
    draws = F.transform(F.array(*map(F.lit, feature_cols)), lambda c: standard_normal(["__row", "trial"], seed, c))
    drawn = repeated.withColumn("__noise", draws)
    noised = drawn.withColumns({c: F.col(c).cast("double") + F.lit(sd) * F.col("__noise")[i] for i, c in enumerate(feature_cols)})
    scored = model.transform(models.as_doubles(noised, feature_cols))
    return scored.groupBy("trial").agg(F.avg(F.when(F.col("prediction") == F.col(label), 1.0).otherwise(0.0)).alias("accuracy"))


def _interval(trial_acc: DataFrame, trials: int) -> dict:
    s = trial_acc.agg(F.avg("accuracy").alias("m"), F.stddev_pop("accuracy").alias("sd")).first()
    se = (s["sd"] or 0.0) / trials ** 0.5
    return {"mean": s["m"], "se": se, "lo": s["m"] - 1.959964 * se, "hi": s["m"] + 1.959964 * se}


def noise_robustness(spark, data_dir, trials: int = 50, sd: float = 1.2, seed: int = 11):
    """Clean test accuracy of the multinomial model (min-max scaling fitted on train,
    applied to both parts), then mean, standard error and 95% interval of the accuracy
    over ``trials`` noisy copies of the scaled test features."""
    from tabprep.operators import models

    df = samples(spark, data_dir).dropna()
    train, test = _exact_parts(df)
    scaling = features.fit_minmax(train, MEASUREMENTS)
    train, test = features.apply_minmax(train, scaling), features.apply_minmax(test, scaling)
    model, scored = models.fit_and_score(train, test, MEASUREMENTS, "quality", _multinomial())
    clean_acc = _accuracy(scored)
    ci = _interval(noisy_accuracy(model, test, MEASUREMENTS, trials, sd, seed), trials)
    return spark.createDataFrame(
        [(float(clean_acc), trials, float(ci["mean"]), float(ci["se"]), float(ci["lo"]), float(ci["hi"]))],
        "clean_accuracy double, trials int, mean_accuracy double, std_error double, ci_low double, ci_high double",
    )


def feature_set_selection(spark, data_dir, trials: int = 50, sd: float = 1.2, seed: int = 11, database: str | None = None):
    """The daily model-selection flow over named tables: clean (complete rows, z-score
    filter, colour code), exact 80/20 split, min-max scaling fitted on train, the base,
    pairwise-max and pairwise-product feature sets, a multinomial model per set, the
    champion/challenger choice and a noise test of the chosen set."""
    from tabprep.operators import models

    db = database or fresh_database(spark, "wine_flow")
    raw = catalog.replace_table(samples(spark, data_dir), f"{db}.wine_raw")

    def clean_step(raw_df):
        return {f"{db}.wine_clean": with_color_code(complete_filtered(raw_df))}

    clean_df = catalog.stage_tables(spark, [f"{db}.wine_raw"], clean_step, consumed=[f"{db}.wine_raw"])[f"{db}.wine_clean"]

    def split_step(clean_df):
        train, test = _exact_parts(clean_df)
        return {f"{db}.wine_train": train, f"{db}.wine_test": test}

    parts = catalog.stage_tables(spark, [f"{db}.wine_clean"], split_step)
    scaling = features.fit_minmax(parts[f"{db}.wine_train"], MEASUREMENTS)

    def scale_step(train, test):
        return {f"{db}.wine_train_scaled": features.apply_minmax(train, scaling), f"{db}.wine_test_scaled": features.apply_minmax(test, scaling)}

    scaled = catalog.stage_tables(spark, [f"{db}.wine_train", f"{db}.wine_test"], scale_step, consumed=[f"{db}.wine_train", f"{db}.wine_test"])
    base_cols = MEASUREMENTS + ["color_encoded"]
    max_names = [f"max_{a}_{b}" for i, a in enumerate(MEASUREMENTS) for b in MEASUREMENTS[i + 1:]]
    prod_names = [f"{a}_{b}" for i, a in enumerate(MEASUREMENTS) for b in MEASUREMENTS[i + 1:]]
    sets = {"base": base_cols, "max": base_cols + max_names, "product": base_cols + prod_names}

    def feature_step(train, test):
        out = {}
        for part, frame in (("train", train), ("test", test)):
            out[f"{db}.wine_{part}_max"] = features.pairwise_max(frame, MEASUREMENTS)
            out[f"{db}.wine_{part}_product"] = features.pairwise_products(frame, MEASUREMENTS)
        return out

    feats = catalog.stage_tables(spark, [f"{db}.wine_train_scaled", f"{db}.wine_test_scaled"], feature_step)
    frames = {
        "base": (scaled[f"{db}.wine_train_scaled"], scaled[f"{db}.wine_test_scaled"]),
        "max": (feats[f"{db}.wine_train_max"], feats[f"{db}.wine_test_max"]),
        "product": (feats[f"{db}.wine_train_product"], feats[f"{db}.wine_test_product"]),
    }
    fitted, accs = {}, {}
    for name, cols in sets.items():
        tr, te = frames[name]
        fitted[name], scored = models.fit_and_score(tr, te, cols, "quality", _multinomial())
        accs[name] = float(_accuracy(scored))
    best_challenger = max(accs["max"], accs["product"])
    if best_challenger - accs["base"] < -0.01:
        chosen = "base"
    else:
        chosen = "max" if accs["max"] > accs["product"] else "product"
    ci = _interval(noisy_accuracy(fitted[chosen], frames[chosen][1], sets[chosen], trials, sd, seed), trials)
    rows = []
    for name in ("base", "max", "product"):
        on = name == chosen
        rows.append((name, accs[name], on, ci["mean"] if on else None, ci["se"] if on else None, ci["lo"] if on else None, ci["hi"] if on else None))
    return spark.createDataFrame(
        rows,
        "feature_set string, test_accuracy double, chosen boolean, noisy_mean_accuracy double, std_error double, ci_low double, ci_high double",
    )


def _sequential_filter_sql() -> str:
    """DuckDB statement of the sequential z-score filter: one CTE per measurement."""
    all_cols = ["sample_id", "color"] + MEASUREMENTS + ["quality"]
    ctes = ["s0 AS (SELECT * FROM wine_samples WHERE " + " AND ".join(f"{c} IS NOT NULL" for c in all_cols) + ")"]
    for i, c in enumerate(MEASUREMENTS, start=1):
        prev = f"s{i - 1}"
        sd = f"(SELECT stddev_samp({c}) FROM {prev})"
        mean = f"(SELECT avg({c}) FROM {prev})"
        ctes.append(
            f"s{i} AS (SELECT * FROM {prev} WHERE coalesce({sd}, 0) = 0 OR abs({c} - {mean}) / {sd} - 3 < 0.01)"
        )
    return "WITH " + ",\n".join(ctes) + f"\nSELECT * FROM s{len(MEASUREMENTS)}"


ZSCORE_FILTER_SQL = _sequential_filter_sql()

TABLE_RELOAD_SQL = "SELECT * FROM wine_samples"
