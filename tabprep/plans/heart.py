"""Heart-exam preparation: age coercion, imputation, range rules, outliers, scaling,
encoding, stand-in rule scoring, and warehouse loads.

The raw table has one row per exam (``exam_id``), 56 clinical columns and the 0/1
``target``; exact repeats of a row are kept and counted in every statistic.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tabprep.functions import positive_decimal, standard_normal
from tabprep.operators import clean, evaluation, features, sampling, stats
from tabprep.session import fresh_database, load_table
from tabprep.sources import catalog

MEASUREMENTS = ["trestbps", "chol", "thalach", "thaldur", "oldpeak"]
MODE_COLUMNS = ["painloc", "painexer", "cp", "exang", "slope", "restecg"]
MAX_COLUMNS = ["painloc", "painexer", "sex", "cp"]
FLAG_COLUMNS = ["fbs", "prop", "nitr", "pro", "diuretic"]
ZSCORE_COLUMNS = ["trestbps", "chol", "thalach", "thalrest", "thaldur", "oldpeak"]
# The 18 columns the heart models use, in output order.
MODEL_COLUMNS = [
    "age", "sex", "painloc", "painexer", "cp", "trestbps", "smoke", "fbs", "prop", "nitr",
    "pro", "diuretic", "thaldur", "thalach", "exang", "oldpeak", "slope", "target",
]
# Fixed code lists of the one-hot encoded categoricals.
ONE_HOT_CODES = {"cp": [1, 2, 3, 4], "restecg": [0, 1, 2], "slope": [1, 2, 3]}
# Stand-in rules ranked by the leaderboard, in position order.
RULES = [
    ("r_thalach", "thalach < 140"),
    ("r_oldpeak", "oldpeak >= 1"),
    ("r_exang", "exang = 1"),
    ("r_cp", "cp = 4"),
    ("r_age", "age > 55"),
]
# Declared column types of the stored raw table (age coerced to a number).
RAW_TYPES = (
    "exam_id bigint, age double, sex int, painloc int, painexer int, relrest int, pncaden int, "
    "thaldur double, thaltime double, cp int, trestbps int, htn int, chol int, smoke int, cigs int, "
    "years int, fbs int, dm int, famhist int, restecg int, ekgmo int, ekgday int, ekgyr int, dig int, "
    "prop int, nitr int, pro int, diuretic int, proto int, met int, thalach int, thalrest int, "
    "tpeakbps int, tpeakbpd int, dummy int, trestbpd int, exang int, xhypo int, oldpeak double, "
    "slope int, rldv5 int, rldv5e int, ca int, restckm int, exerckm int, restef int, restwm int, "
    "exeref int, exerwm int, thal int, thalsev int, thalpul int, earlobe int, cmo int, cday int, "
    "cyr int, target int"
)


def exams(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, "heart_exams")


def with_numeric_age(df: DataFrame) -> DataFrame:
    """``age`` as a double: trimmed decimal text above 0, else NULL."""
    return df.withColumn("age", positive_decimal("age"))


def rule_prediction(df: DataFrame) -> DataFrame:
    """Stand-in classifier: 1 when thalach < 140 or oldpeak >= 2 (a NULL side is false)."""
    pred = F.coalesce(F.col("thalach") < 140, F.lit(False)) | F.coalesce(F.col("oldpeak") >= 2, F.lit(False))
    return df.select(F.col("target").alias("label"), pred.cast("int").alias("prediction"))


# ---------------------------------------------------------------- single-operator jobs


def age_coerce(spark, data_dir):
    """Free-text age as a number; impossible ages become NULL."""
    df = exams(spark, data_dir)
    return df.select("exam_id", F.col("age").alias("age_text"), positive_decimal("age").alias("age"))


AGE_COERCE_SQL = """
SELECT exam_id, age AS age_text,
       CASE WHEN regexp_full_match(trim(age), '[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)')
             AND CAST(trim(age) AS DOUBLE) > 0 THEN CAST(trim(age) AS DOUBLE) END AS age
FROM heart_exams
"""


def median_impute(spark, data_dir):
    """NULL measurements become the column's interpolated median (doubles)."""
    df = exams(spark, data_dir).select("exam_id", *MEASUREMENTS)
    return clean.impute_median(df, MEASUREMENTS)


MEDIAN_IMPUTE_SQL = """
WITH m AS (SELECT """ + ", ".join(f"median({c}::DOUBLE) AS {c}" for c in MEASUREMENTS) + """ FROM heart_exams)
SELECT h.exam_id, """ + ", ".join(f"coalesce(h.{c}::DOUBLE, (SELECT {c} FROM m)) AS {c}" for c in MEASUREMENTS) + """
FROM heart_exams h
"""


def discrete_median_impute(spark, data_dir):
    """NULL measurements become the discrete median, an observed value; types kept."""
    df = exams(spark, data_dir).select("exam_id", *MEASUREMENTS)
    return clean.impute_discrete_median(df, MEASUREMENTS)


DISCRETE_MEDIAN_IMPUTE_SQL = """
WITH m AS (SELECT """ + ", ".join(f"quantile_disc({c}, 0.5) AS {c}" for c in MEASUREMENTS) + """ FROM heart_exams)
SELECT h.exam_id, """ + ", ".join(f"coalesce(h.{c}, (SELECT {c} FROM m)) AS {c}" for c in MEASUREMENTS) + """
FROM heart_exams h
"""


def mode_impute(spark, data_dir):
    """NULL coded attributes become the most frequent value, the smallest on ties."""
    df = exams(spark, data_dir).select("exam_id", *MODE_COLUMNS)
    return clean.impute_mode(df, MODE_COLUMNS)


MODE_IMPUTE_SQL = """
WITH m AS (SELECT """ + ", ".join(
    f"(SELECT {c} FROM heart_exams WHERE {c} IS NOT NULL GROUP BY {c} ORDER BY count(*) DESC, {c} LIMIT 1) AS {c}"
    for c in MODE_COLUMNS
) + """)
SELECT h.exam_id, """ + ", ".join(f"coalesce(h.{c}, (SELECT {c} FROM m)) AS {c}" for c in MODE_COLUMNS) + """
FROM heart_exams h
"""


def max_impute(spark, data_dir):
    """NULL coded attributes become the column maximum, out-of-range codes included."""
    df = exams(spark, data_dir).select("exam_id", *MAX_COLUMNS)
    return clean.impute_max(df, MAX_COLUMNS)


MAX_IMPUTE_SQL = """
WITH m AS (SELECT """ + ", ".join(f"max({c}) AS {c}" for c in MAX_COLUMNS) + """ FROM heart_exams)
SELECT h.exam_id, """ + ", ".join(f"coalesce(h.{c}, (SELECT {c} FROM m)) AS {c}" for c in MAX_COLUMNS) + """
FROM heart_exams h
"""


def range_constant_replace(spark, data_dir):
    """trestbps under 100 becomes 120; oldpeak outside [0, 4] becomes 1.0; NULL kept."""
    df = exams(spark, data_dir).select("exam_id", "trestbps", "oldpeak")
    return clean.replace_where(
        df,
        {
            "trestbps": (F.col("trestbps") < 100, 120),
            "oldpeak": ((F.col("oldpeak") < 0) | (F.col("oldpeak") > 4), 1.0),
        },
    )


RANGE_CONSTANT_REPLACE_SQL = """
SELECT exam_id,
       CASE WHEN trestbps < 100 THEN 120 ELSE trestbps END AS trestbps,
       CASE WHEN oldpeak < 0 OR oldpeak > 4 THEN 1.0 ELSE oldpeak END AS oldpeak
FROM heart_exams
"""

_RANGE_RULES = {
    "trestbps": lambda: F.col("trestbps") < 100,
    "oldpeak": lambda: (F.col("oldpeak") < 0) | (F.col("oldpeak") > 4),
}


def range_median_replace(spark, data_dir):
    """Bad values get the median of all values; NULLs then get the recomputed median."""
    df = exams(spark, data_dir).select("exam_id", "trestbps", "oldpeak")
    return clean.replace_range_median(df, {c: r() for c, r in _RANGE_RULES.items()})


RANGE_MEDIAN_REPLACE_SQL = """
WITH m1 AS (SELECT median(trestbps::DOUBLE) t, median(oldpeak) o FROM heart_exams),
s1 AS (SELECT h.exam_id,
              CASE WHEN h.trestbps < 100 THEN (SELECT t FROM m1) ELSE h.trestbps::DOUBLE END AS trestbps,
              CASE WHEN h.oldpeak < 0 OR h.oldpeak > 4 THEN (SELECT o FROM m1) ELSE h.oldpeak END AS oldpeak
       FROM heart_exams h),
m2 AS (SELECT median(trestbps) t, median(oldpeak) o FROM s1)
SELECT exam_id, coalesce(trestbps, (SELECT t FROM m2)) AS trestbps, coalesce(oldpeak, (SELECT o FROM m2)) AS oldpeak FROM s1
"""


def flag_sanitize(spark, data_dir):
    """Flags above 1 become 0; 0, 1, negatives and NULLs are unchanged."""
    df = exams(spark, data_dir).select("exam_id", *FLAG_COLUMNS)
    return clean.sanitize_flags(df, FLAG_COLUMNS)


FLAG_SANITIZE_SQL = (
    "SELECT exam_id, "
    + ", ".join(f"CASE WHEN {c} > 1 THEN 0 ELSE {c} END AS {c}" for c in FLAG_COLUMNS)
    + " FROM heart_exams"
)


def zscore_replace(spark, data_dir):
    """Values more than three population deviations from the mean become the median."""
    df = exams(spark, data_dir).select("exam_id", *ZSCORE_COLUMNS)
    return clean.zscore_replace(df, ZSCORE_COLUMNS)


ZSCORE_REPLACE_SQL = """
WITH s AS (SELECT """ + ", ".join(
    f"avg({c}::DOUBLE) AS {c}_m, stddev_pop({c}::DOUBLE) AS {c}_s, median({c}::DOUBLE) AS {c}_q" for c in ZSCORE_COLUMNS
) + """ FROM heart_exams)
SELECT h.exam_id, """ + ", ".join(
    f"CASE WHEN (SELECT {c}_s FROM s) > 0 AND abs((h.{c} - (SELECT {c}_m FROM s)) / (SELECT {c}_s FROM s)) > 3 THEN (SELECT {c}_q FROM s) ELSE h.{c}::DOUBLE END AS {c}"
    for c in ZSCORE_COLUMNS
) + """
FROM heart_exams h
"""


def column_modes(spark, data_dir):
    """Most frequent value and its count for every integer column (52 columns)."""
    df = exams(spark, data_dir)
    cols = [f.name for f in df.schema.fields if f.dataType.typeName() == "integer"]
    return stats.value_modes(df, cols).select("column", F.col("mode").cast("int").alias("mode"), "frequency")


def correlation_matrix(spark, data_dir):
    """Pearson correlation of each ordered pair of key measurements, pairwise complete."""
    cols = ["age", "trestbps", "chol", "thalach", "oldpeak", "thaldur", "target"]
    df = with_numeric_age(exams(spark, data_dir)).select(*cols)
    return stats.correlation_long(df, cols)


def standardize(spark, data_dir):
    """(x - mean) / population deviation of age and key measurements."""
    cols = ["age", "trestbps", "chol", "thalach", "oldpeak"]
    df = with_numeric_age(exams(spark, data_dir)).select("exam_id", *cols)
    return features.standardize(df, cols)


STANDARDIZE_SQL = """
WITH h AS (SELECT exam_id,
                  CASE WHEN regexp_full_match(trim(age), '[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)')
                        AND CAST(trim(age) AS DOUBLE) > 0 THEN CAST(trim(age) AS DOUBLE) END AS age,
                  trestbps::DOUBLE trestbps, chol::DOUBLE chol, thalach::DOUBLE thalach, oldpeak FROM heart_exams),
s AS (SELECT """ + ", ".join(f"avg({c}) {c}_m, stddev_pop({c}) {c}_s" for c in ["age", "trestbps", "chol", "thalach", "oldpeak"]) + """ FROM h)
SELECT exam_id, """ + ", ".join(
    f"CASE WHEN (SELECT {c}_s FROM s) = 0 THEN CASE WHEN h.{c} IS NOT NULL THEN 0.0 END ELSE (h.{c} - (SELECT {c}_m FROM s)) / (SELECT {c}_s FROM s) END AS {c}"
    for c in ["age", "trestbps", "chol", "thalach", "oldpeak"]
) + """
FROM h
"""


def one_hot(spark, data_dir):
    """Indicators of chest-pain type, resting ECG and slope over their fixed code lists."""
    df = exams(spark, data_dir).select("exam_id", *ONE_HOT_CODES)
    return features.one_hot(df, ONE_HOT_CODES)


ONE_HOT_SQL = (
    "SELECT exam_id, "
    + ", ".join(
        f"CASE WHEN {c} = {v} THEN 1 ELSE 0 END AS {c}_{v}" for c, vs in ONE_HOT_CODES.items() for v in vs
    )
    + " FROM heart_exams"
)


def rule_weighted_metrics(spark, data_dir):
    """Accuracy and support-weighted precision, recall and F1 of the stand-in rule."""
    return evaluation.weighted_metrics(rule_prediction(exams(spark, data_dir)))


def rule_binary_metrics(spark, data_dir):
    """Class-1 counts, accuracy, precision, recall and F1 of the stand-in rule."""
    return evaluation.binary_metrics(rule_prediction(exams(spark, data_dir)))


RULE_BINARY_METRICS_SQL = """
WITH p AS (SELECT target AS y, CASE WHEN coalesce(thalach < 140, false) OR coalesce(oldpeak >= 2, false) THEN 1 ELSE 0 END AS p
           FROM heart_exams),
c AS (SELECT count(*) FILTER (WHERE y = 1 AND p = 1) tp, count(*) FILTER (WHERE y <> 1 AND p = 1) fp,
             count(*) FILTER (WHERE y = 1 AND p <> 1) fn, count(*) FILTER (WHERE y <> 1 AND p <> 1) tn FROM p)
SELECT tp, fp, fn, tn, (tp + tn) / (tp + fp + fn + tn)::DOUBLE AS accuracy,
       coalesce(tp / nullif(tp + fp, 0)::DOUBLE, 0) AS precision,
       coalesce(tp / nullif(tp + fn, 0)::DOUBLE, 0) AS recall,
       coalesce(2 * tp / nullif(2 * tp + fp + fn, 0)::DOUBLE, 0) AS f1
FROM c
"""


def rule_leaderboard_best(spark, data_dir):
    """Accuracy of five stand-in rules, the best marked; earlier rules win ties."""
    df = with_numeric_age(exams(spark, data_dir))
    preds = [(name, F.coalesce(F.expr(cond), F.lit(False)).cast("int")) for name, cond in RULES]
    return evaluation.accuracy_leaderboard(df, "target", preds).select("model", "position", "accuracy", "best")


def _rule_clean_scikit(df: DataFrame, keep: tuple = ()) -> DataFrame:
    """Mode / median cleaning of the 18 model columns (``keep`` columns ride along)."""
    df = with_numeric_age(df).select(*keep, *MODEL_COLUMNS)
    modes = clean.fit_modes(df, ["painloc", "painexer", "sex", "cp", "exang", "slope"])
    df = clean.apply_fill(df, modes)
    df = clean.replace_range_median(df, {c: r() for c, r in _RANGE_RULES.items()}, fill=("thaldur", "thalach"))
    df = clean.sanitize_flags(df, FLAG_COLUMNS, fill_missing=True)
    return df.select(*keep, *MODEL_COLUMNS)


def rule_clean(spark, data_dir):
    """The 18 model columns with the mode/median cleaning rules."""
    return _rule_clean_scikit(exams(spark, data_dir))


def _rule_clean_spark(df: DataFrame, keep: tuple = ()) -> DataFrame:
    """Maxima / discrete-median / fixed-value cleaning of the 18 model columns."""
    df = with_numeric_age(df).select(*keep, *MODEL_COLUMNS)
    df = clean.apply_fill(df, clean.fit_maxima(df, MAX_COLUMNS))
    df = clean.apply_fill(df, clean.fit_discrete_medians(df, ["trestbps", "oldpeak", "thaldur", "thalach"]))
    df = clean.replace_where(
        df,
        {
            "trestbps": (F.col("trestbps") < 100, 120),
            "oldpeak": ((F.col("oldpeak") < 0) | (F.col("oldpeak") > 4), 1.0),
        },
    )
    df = clean.sanitize_flags(df, FLAG_COLUMNS, fill_missing=False)
    return df.select(*keep, *MODEL_COLUMNS)


def rule_clean_spark_preset(spark, data_dir):
    """The 18 model columns with the maxima / discrete-median / fixed-value preset."""
    return _rule_clean_spark(exams(spark, data_dir))


def stratified_split(spark, data_dir, seed: int = 42):
    """A 10% test part with each target class getting its proportional share."""
    df = exams(spark, data_dir).select("exam_id", "target")
    return sampling.stratified_split(df, "target", ["exam_id"], 0.1, seed).select("exam_id", "target", "part")


def cv_folds(spark, data_dir, seed: int = 42):
    """Five folds, balanced within each target class."""
    df = exams(spark, data_dir).select("exam_id", "target")
    return sampling.stratified_folds(df, "target", ["exam_id"], 5, seed).select("exam_id", "target", "fold")


def feature_perturbation(spark, data_dir, sd: float = 1.2, seed: int = 7, trial: int = 1):
    """Long form (exam_id, column, original, perturbed) with N(0, sd^2) noise added."""
    cols = ["trestbps", "chol", "thalach", "oldpeak"]
    df = exams(spark, data_dir)
    content = F.xxhash64(*df.columns)  # with a number for each exact copy, so that noise depends on no file layout
    df = df.withColumn("__row", content).withColumn("__occ", F.row_number().over(Window.partitionBy("__row").orderBy("__row")))
    long = df.select(
        "exam_id",
        "__row",
        "__occ",
        F.inline(F.array(*[F.struct(F.lit(c).alias("column"), F.col(c).cast("double").alias("original")) for c in cols])),
    )
    noise = F.lit(sd) * standard_normal(["__row", "__occ", "column"], seed, trial)
    return long.select("exam_id", "column", "original", (F.col("original") + noise).alias("perturbed"))


def raw_append_load(spark, data_dir, table: str | None = None):
    """Coerce raw exams to the declared types and append them to a stored table that is
    created when absent; returns the stored table read back."""
    table = table or f"{fresh_database(spark, 'heart_store')}.heart_raw"
    df = with_numeric_age(exams(spark, data_dir))
    return catalog.append_with_types(df, table, RAW_TYPES)


def warehouse_prep(spark, data_dir, database: str | None = None):
    """Store the raw exams, impute medians (measurements) and modes (codes), replace
    z-score outliers, standardize the measurements, one-hot encode the categoricals and
    store the clean table; returns the clean table read back."""
    database = database or fresh_database(spark, "heart_warehouse")
    raw = catalog.append_with_types(with_numeric_age(exams(spark, data_dir)), f"{database}.heart_raw", RAW_TYPES)
    continuous = ["age", "trestbps", "chol", "thalach", "thalrest", "thaldur", "thaltime", "oldpeak"]
    coded = [c for c in ["sex", "cp", "restecg", "slope", "exang", "fbs", "painloc", "painexer"]]
    df = clean.impute_median(raw, continuous)
    df = clean.impute_mode(df, coded)
    df = clean.zscore_replace(df, continuous)
    df = features.standardize(df, continuous)
    df = features.one_hot(df, ONE_HOT_CODES)
    return catalog.replace_table(df, f"{database}.heart_clean")


# ---------------------------------------------------------------- enrichment from stored pages


class _PageRates:
    """The stored pages exploded once (cells and list items, persisted) and the rate
    tables derived from them, so choosing pages and joining rates parse each page once."""

    def __init__(self, spark, data_dir):
        from tabprep.plans import pages

        stored = pages.pages(spark, data_dir)
        self.fetched = stored.select("page_id", "fetched_at")
        self.cells = pages.html.table_cells(stored).persist()
        self.items = pages.html.list_items(stored).persist()
        self.age_table = pages.expand_bands(pages.age_band_rows(self.cells))
        self.age_list = pages.age_list_rates_from(self.items)
        self.sex = pages.sex_rates_from(self.items)
        self.bands = pages.age_band_rows(self.cells)

    def _latest(self, usable: DataFrame):
        """The most recently fetched of the pages in ``usable``, the smallest id among equals."""
        fetched = self.fetched.join(usable.select("page_id").distinct(), "page_id", "left_semi")
        latest = fetched.agg(F.max(F.struct("fetched_at", (-F.col("page_id")).alias("page"))).alias("latest")).first()["latest"]
        return None if latest is None else -latest["page"]

    def choose(self, page_a=None, page_b=None):
        """Page A: the most recently fetched page with a usable age-band table; page B: the
        most recently fetched with age-group list rates and both the 'men' and 'women' rates."""
        if page_a is None:
            page_a = self._latest(self.age_table)
        if page_b is None:
            sexes = self.sex.where(F.col("sex").isin("men", "women"))
            both = sexes.groupBy("page_id").agg(F.count_distinct("sex").alias("n")).where("n = 2")
            page_b = self._latest(both.join(self.age_list, "page_id", "left_semi"))
        return page_a, page_b

    def rates(self, page_a, page_b):
        """rate_a(age) and rate_b(age) frames (one row per age) and page B's men / women ratio."""
        rate_a = self.age_table.where(F.col("page_id") == F.lit(page_a)).select(F.col("age").alias("k"), F.col("rate").alias("rate_a"))
        rate_b = self.age_list.where(F.col("page_id") == F.lit(page_b)).select(F.col("age").alias("k"), F.col("rate").alias("rate_b"))
        ratio = self.sex.where(F.col("page_id") == F.lit(page_b)).agg(
            F.try_divide(
                F.max(F.when(F.col("sex") == "men", F.col("rate"))), F.max(F.when(F.col("sex") == "women", F.col("rate")))
            ).alias("ratio")
        ).first()["ratio"]
        return rate_a, rate_b, ratio


def _integer_age(df: DataFrame) -> DataFrame:
    return with_numeric_age(df).withColumn("k", F.expr("try_cast(floor(age) AS INT)"))


def add_smoking_sources(spark, data_dir, df: DataFrame, page_a=None, page_b=None) -> DataFrame:
    """Add smoke_source1 (observed smoke, else page A's rate for the integer age) and
    smoke_source2 (observed smoke, else page B's rate, times men / women when sex is 1).

    ``df`` needs a numeric ``age``, ``sex`` and ``smoke``; the rate tables are those of one page, with one
    row per age: they are broadcast, and the joins keep every input row exactly once.
    """
    source = _PageRates(spark, data_dir)
    rate_a, rate_b, ratio = source.rates(*source.choose(page_a, page_b))
    out = df.withColumn("k", F.expr("try_cast(floor(age) AS INT)")).join(F.broadcast(rate_a), "k", "left").join(F.broadcast(rate_b), "k", "left")
    ratio_col = F.lit(ratio).cast("double")
    source2 = F.when(F.col("sex") == 0, F.col("rate_b")).when(F.col("sex") == 1, F.col("rate_b") * ratio_col)
    return out.withColumns(
        {
            "smoke_source1": F.coalesce(F.col("smoke").cast("double"), F.col("rate_a")),
            "smoke_source2": F.coalesce(F.col("smoke").cast("double"), source2),
        }
    ).drop("k", "rate_a", "rate_b")


def smoking_enrich(spark, data_dir, page_a=None, page_b=None):
    """Two imputations of missing smoking status: smoke_source1 from page A's age-band
    rates, smoke_source2 from page B's age-group rates scaled by men / women for sex 1."""
    df = with_numeric_age(exams(spark, data_dir)).select("exam_id", "age", "sex", "smoke")
    return add_smoking_sources(spark, data_dir, df, page_a, page_b).select(
        "exam_id", "age", "sex", "smoke_source1", "smoke_source2"
    )


def smoke_lookup_inner(spark, data_dir, page_a=None, page_b=None):
    """Both page rates attached by integer age; exams without a page-A rate are dropped
    and the observed smoke column is not used."""
    source = _PageRates(spark, data_dir)
    rate_a, rate_b, ratio = source.rates(*source.choose(page_a, page_b))
    df = _integer_age(exams(spark, data_dir)).select("exam_id", "age", "sex", "k")
    df = df.join(F.broadcast(rate_a), "k", "inner").join(F.broadcast(rate_b), "k", "left")  # one row for each age
    ratio_col = F.lit(ratio).cast("double")
    source2 = F.when(ratio_col.isNotNull(), F.when(F.col("sex") == 0, F.col("rate_b")).otherwise(F.col("rate_b") * ratio_col))
    return df.select(
        "exam_id", "age", "sex", F.col("rate_a").alias("smoking_source1"), source2.alias("smoking_source2")
    )


def age_band_join(spark, data_dir, page_a=None):
    """Each exam with the band of page A's age-band table holding its (possibly
    fractional) age, the later row winning; exams without a band are kept with NULLs.

    A band [lo, hi] with integer bounds holds age a exactly when it holds k = floor(a) and,
    for a fractional a, k + 1 as well; so for each k the winning band for whole and for
    fractional ages is resolved on the small band table and joined on k.
    """
    source = _PageRates(spark, data_dir)
    page_a, _ = source.choose(page_a, -1)
    bands = source.bands.where(F.col("page_id") == F.lit(page_a))
    per_k = bands.withColumn("k", F.explode(F.sequence("lo", "hi")))
    whole = per_k.groupBy("k").agg(F.max_by(F.struct("band", "rate"), "position").alias("w"))
    frac = per_k.where(F.col("k") < F.col("hi")).groupBy("k").agg(F.max_by(F.struct("band", "rate"), "position").alias("f"))
    table = whole.join(frac, "k", "full")
    df = _integer_age(exams(spark, data_dir)).select("exam_id", "age", "k").join(table, "k", "left")
    pick = F.when(F.col("age") == F.col("k"), F.col("w")).otherwise(F.col("f"))
    return df.select("exam_id", "age", pick["band"].alias("band"), pick["rate"].alias("rate"))


# ---------------------------------------------------------------- reference SQL of the exact jobs above

_DUCK_AGE = (
    "CASE WHEN regexp_full_match(trim(age), '[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)') AND CAST(trim(age) AS DOUBLE) > 0 "
    "THEN CAST(trim(age) AS DOUBLE) END"
)
_INT_COLUMNS = [
    n.split()[0] for n in RAW_TYPES.split(", ") if n.split()[1] == "int"
]

COLUMN_MODES_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column, (SELECT {c} FROM heart_exams WHERE {c} IS NOT NULL GROUP BY {c} ORDER BY count(*) DESC, {c} LIMIT 1) AS mode, "
    f"(SELECT count(*) FROM heart_exams WHERE {c} IS NOT NULL GROUP BY {c} ORDER BY count(*) DESC, {c} LIMIT 1) AS frequency"
    for c in _INT_COLUMNS
).replace(") AS frequency", "), 0)::BIGINT AS frequency").replace("(SELECT count(*) FROM heart_exams WHERE", "coalesce((SELECT count(*) FROM heart_exams WHERE")

RULE_WEIGHTED_METRICS_SQL = """
WITH p AS (SELECT target AS y, CASE WHEN coalesce(thalach < 140, false) OR coalesce(oldpeak >= 2, false) THEN 1 ELSE 0 END AS p FROM heart_exams),
c AS (SELECT y AS c, count(*) AS support, count(*) FILTER (WHERE p = y) AS tp FROM p GROUP BY y),
k AS (SELECT c.c, c.support, c.tp, (SELECT count(*) FROM p WHERE p.p = c.c) AS predicted FROM c),
m AS (SELECT support, tp, coalesce(tp / nullif(predicted, 0)::DOUBLE, 0) AS prec, tp / support::DOUBLE AS rec FROM k)
SELECT sum(support)::BIGINT AS rows, sum(tp) / sum(support)::DOUBLE AS accuracy,
       sum(support * prec) / sum(support) AS weighted_precision, sum(support * rec) / sum(support) AS weighted_recall,
       sum(support * coalesce(2 * prec * rec / nullif(prec + rec, 0), 0)) / sum(support) AS weighted_f1
FROM m
"""

RULE_LEADERBOARD_BEST_SQL = (
    "WITH h AS (SELECT *, " + _DUCK_AGE + " AS age_num FROM heart_exams), a AS ("
    + " UNION ALL ".join(
        f"SELECT '{name}' AS model, {i + 1} AS position, avg(CASE WHEN (CASE WHEN coalesce({cond.replace('age', 'age_num')}, false) THEN 1 ELSE 0 END) = target THEN 1.0 ELSE 0.0 END)::DOUBLE AS accuracy FROM h"
        for i, (name, cond) in enumerate(RULES)
    )
    + ") SELECT model, position, accuracy, row_number() OVER (ORDER BY accuracy DESC, position) = 1 AS best FROM a"
)

_RULE_COLS = ", ".join(MODEL_COLUMNS)

RULE_CLEAN_SQL = f"""
WITH h AS (SELECT {_DUCK_AGE} AS age, sex, painloc, painexer, cp, trestbps, smoke, fbs, prop, nitr, pro, diuretic, thaldur, thalach,
                  exang, oldpeak, slope, target FROM heart_exams),
modes AS (SELECT """ + ", ".join(
    f"(SELECT {c} FROM h WHERE {c} IS NOT NULL GROUP BY {c} ORDER BY count(*) DESC, {c} LIMIT 1) AS {c}"
    for c in ["sex", "painloc", "painexer", "cp", "exang", "slope"]
) + """),
m1 AS (SELECT median(trestbps::DOUBLE) t, median(oldpeak) o, median(thaldur) d, median(thalach::DOUBLE) a FROM h),
s1 AS (SELECT h.*, CASE WHEN trestbps < 100 THEN (SELECT t FROM m1) ELSE trestbps::DOUBLE END AS t1,
              CASE WHEN oldpeak < 0 OR oldpeak > 4 THEN (SELECT o FROM m1) ELSE oldpeak END AS o1 FROM h),
m2 AS (SELECT median(t1) t, median(o1) o FROM s1)
SELECT age, """ + ", ".join(
    f"coalesce({c}, (SELECT {c} FROM modes)) AS {c}" for c in ["sex", "painloc", "painexer", "cp"]
) + """, coalesce(t1, (SELECT t FROM m2)) AS trestbps, smoke, """ + ", ".join(
    f"CASE WHEN {c} IS NULL OR {c} > 1 THEN 0 ELSE {c} END AS {c}" for c in FLAG_COLUMNS
) + """, coalesce(thaldur, (SELECT d FROM m1)) AS thaldur, coalesce(thalach::DOUBLE, (SELECT a FROM m1)) AS thalach,
       coalesce(exang, (SELECT exang FROM modes)) AS exang, coalesce(o1, (SELECT o FROM m2)) AS oldpeak,
       coalesce(slope, (SELECT slope FROM modes)) AS slope, target
FROM s1
"""

RULE_CLEAN_SPARK_PRESET_SQL = f"""
WITH h AS (SELECT {_DUCK_AGE} AS age, sex, painloc, painexer, cp, trestbps, smoke, fbs, prop, nitr, pro, diuretic, thaldur, thalach,
                  exang, oldpeak, slope, target FROM heart_exams),
mx AS (SELECT max(sex) sex, max(painloc) painloc, max(painexer) painexer, max(cp) cp FROM h),
md AS (SELECT quantile_disc(trestbps, 0.5) t, quantile_disc(oldpeak, 0.5) o, quantile_disc(thaldur, 0.5) d, quantile_disc(thalach, 0.5) a FROM h),
f AS (SELECT age, """ + ", ".join(f"coalesce({c}, (SELECT {c} FROM mx)) AS {c}" for c in ["sex", "painloc", "painexer", "cp"]) + """,
             coalesce(trestbps, (SELECT t FROM md)) AS trestbps, smoke, fbs, prop, nitr, pro, diuretic,
             coalesce(thaldur, (SELECT d FROM md)) AS thaldur, coalesce(thalach, (SELECT a FROM md)) AS thalach, exang,
             coalesce(oldpeak, (SELECT o FROM md)) AS oldpeak, slope, target FROM h)
SELECT age, sex, painloc, painexer, cp, CASE WHEN trestbps < 100 THEN 120 ELSE trestbps END AS trestbps, smoke, """ + ", ".join(
    f"CASE WHEN {c} > 1 THEN 0 ELSE {c} END AS {c}" for c in FLAG_COLUMNS
) + """, thaldur, thalach, exang, CASE WHEN oldpeak < 0 OR oldpeak > 4 THEN 1.0 ELSE oldpeak END AS oldpeak, slope, target
FROM f
"""

_CORR_COLUMNS = ["age", "trestbps", "chol", "thalach", "oldpeak", "thaldur", "target"]


def _correlation_sql() -> str:
    """DuckDB statement of the pairwise-complete correlation matrix from regression sums."""
    rows = []
    for a in _CORR_COLUMNS:
        for b in _CORR_COLUMNS:
            if a == b:
                corr = f"CASE WHEN regr_count({a}, {a}) >= 2 AND regr_sxx({a}, {a}) > 0 THEN 1.0 END"
            else:
                corr = (
                    f"CASE WHEN regr_sxx({b}, {a}) * regr_syy({b}, {a}) > 0 "
                    f"THEN regr_sxy({b}, {a}) / sqrt(regr_sxx({b}, {a}) * regr_syy({b}, {a})) END"
                )
            rows.append(f"SELECT '{a}' AS col_a, '{b}' AS col_b, ({corr})::DOUBLE AS corr FROM h")
    cols = ", ".join(f"{c}::DOUBLE AS {c}" for c in _CORR_COLUMNS if c != "age")
    return f"WITH h AS (SELECT {_DUCK_AGE} AS age, {cols} FROM heart_exams)\n" + "\nUNION ALL ".join(rows)


CORRELATION_MATRIX_SQL = _correlation_sql()

RAW_APPEND_LOAD_SQL = "SELECT " + ", ".join(
    (f"{_DUCK_AGE} AS age" if n == "age" else n) for n in [part.split()[0] for part in RAW_TYPES.split(", ")]
) + " FROM heart_exams"
