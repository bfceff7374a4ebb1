"""Census lines: typed parsing, audits, integer interactions, a marital-status mean and
an outer join with the marital-status shares by sex."""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabprep.operators import evaluation, features, models, relational, stats
from tabprep.operators.encoding import MeanCodes, content_part, cross_predict
from tabprep.session import load_table, new_run_dir
from tabprep.sources import files
from tabprep.sources.lines import CENSUS_FIELDS, CENSUS_INTEGER_FIELDS, census_fields, census_truncate_floats

FIELD_NAMES = [n for n, _ in CENSUS_FIELDS]
PRODUCT_NAMES = [
    f"{a}_x_{b}" for i, a in enumerate(CENSUS_INTEGER_FIELDS) for b in CENSUS_INTEGER_FIELDS[i:]
]


def typed_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Non-empty census lines as typed rows, floats truncated to int."""
    return census_truncate_floats(census_fields(load_table(spark, data_dir, "census_lines")))


def marital_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, "marital_rates")


def bad_lines(spark, data_dir):
    """Lines that cannot become a complete typed row: empty, not 15 fields, or a NULL field."""
    parsed = census_fields(load_table(spark, data_dir, "census_lines"), keep_empty=True)
    any_null = F.lit(False)
    for n in FIELD_NAMES:
        any_null = any_null | F.col(n).isNull()
    bad = F.col("__empty") | (F.col("__fields") != 15) | any_null
    return parsed.where(bad).select("line_id", "file_name", "value")


_DUCK_FIELD = "trim(string_split(value, ',')[{i}])"
_DUCK_TYPED = ", ".join(
    (f"{_DUCK_FIELD.format(i=i + 1)} AS {n}" if t == "string" else f"TRY_CAST({_DUCK_FIELD.format(i=i + 1)} AS {'INTEGER' if t == 'int' else 'FLOAT'}) AS {n}")
    for i, (n, t) in enumerate(CENSUS_FIELDS)
)
_DUCK_LINES = f"SELECT line_id, file_name, value, len(string_split(value, ',')) AS nf, {_DUCK_TYPED} FROM census_lines WHERE trim(value) <> ''"

BAD_LINES_SQL = f"""
WITH p AS ({_DUCK_LINES})
SELECT line_id, file_name, value FROM census_lines
WHERE line_id NOT IN (SELECT line_id FROM p WHERE nf = 15 AND {' AND '.join(f'{n} IS NOT NULL' for n in FIELD_NAMES)})
"""


def capital_gain_by_marital(spark, data_dir):
    """Lines and mean capital gain per marital status (NULL status is a group)."""
    df = typed_lines(spark, data_dir)
    return df.groupBy("marital_status").agg(
        F.count(F.lit(1)).alias("rows"), F.avg("capital_gain").alias("average_capital_gain")
    )


CAPITAL_GAIN_BY_MARITAL_SQL = f"""
WITH p AS ({_DUCK_LINES})
SELECT marital_status, count(*) AS rows, avg(trunc(capital_gain)::INTEGER) AS average_capital_gain FROM p GROUP BY marital_status
"""


def integer_interactions(spark, data_dir):
    """a * b as bigint for each pair of the six integer fields, squares included."""
    df = typed_lines(spark, data_dir).select("line_id", *CENSUS_INTEGER_FIELDS)
    return features.integer_products(df, CENSUS_INTEGER_FIELDS).select("line_id", *PRODUCT_NAMES)


INTEGER_INTERACTIONS_SQL = f"""
WITH p AS ({_DUCK_LINES}),
t AS (SELECT line_id, {', '.join(f'trunc({n})::BIGINT AS {n}' for n in CENSUS_INTEGER_FIELDS)} FROM p)
SELECT line_id, {', '.join(f'{a} * {b} AS {a}_x_{b}' for i, a in enumerate(CENSUS_INTEGER_FIELDS) for b in CENSUS_INTEGER_FIELDS[i:])} FROM t
"""


def marital_outer_join(spark, data_dir):
    """Full outer join of parsed lines to the marital-status shares; both sides kept."""
    df = typed_lines(spark, data_dir).select("line_id", "marital_status")
    rates = marital_rates(spark, data_dir)
    return relational.full_join_small_dimension(df, rates, "marital_status", "marital_status_statistics").select(
        "line_id", "marital_status", "marital_status_statistics", "male", "female"
    )


MARITAL_OUTER_JOIN_SQL = f"""
WITH p AS ({_DUCK_LINES})
SELECT line_id, marital_status, marital_status_statistics, male, female
FROM p FULL OUTER JOIN marital_rates ON p.marital_status = marital_rates.marital_status_statistics
"""


def typed_etl(spark, data_dir, out_dir: str | None = None):
    """Typed scan, trim, null audit (written beside the output), drop incomplete rows,
    integer products, full outer join with the marital shares, CSV export; returns the
    exported rows read back with their declared types."""
    out_dir = out_dir or new_run_dir(spark, "census_etl")
    df = typed_lines(spark, data_dir).select(*FIELD_NAMES)
    audit = stats.missing_counts(df)
    audit.coalesce(1).write.mode("errorifexists").option("header", True).csv(f"{out_dir}/null_audit")
    complete = df.dropna(subset=FIELD_NAMES)
    wide = features.integer_products(complete, CENSUS_INTEGER_FIELDS)
    rates = marital_rates(spark, data_dir)
    joined = relational.full_join_small_dimension(wide, rates, "marital_status", "marital_status_statistics").select(
        *FIELD_NAMES, *PRODUCT_NAMES, "marital_status_statistics", "male", "female"
    )
    return files.write_csv_and_read_back(joined, f"{out_dir}/joined", schema=joined.schema)


TYPED_ETL_SQL = f"""
WITH p AS ({_DUCK_LINES}),
t AS (SELECT {', '.join(n if dict(CENSUS_FIELDS)[n] == 'string' else f'trunc({n})::INTEGER AS {n}' for n in FIELD_NAMES)} FROM p
      WHERE {' AND '.join(f'{n} IS NOT NULL' for n in FIELD_NAMES)}),
w AS (SELECT *, {', '.join(f'{a}::BIGINT * {b}::BIGINT AS {a}_x_{b}' for i, a in enumerate(CENSUS_INTEGER_FIELDS) for b in CENSUS_INTEGER_FIELDS[i:])} FROM t)
SELECT w.*, marital_status_statistics, male, female FROM w FULL OUTER JOIN marital_rates ON w.marital_status = marital_rates.marital_status_statistics
"""


def middle_age_describe(spark, data_dir, low: int = 30, high: int = 50):
    """Summary statistics (count, mean, sample std, min, quartiles, max) of the integer
    census fields over complete typed rows whose age lies in [low, high], both inclusive."""
    df = typed_lines(spark, data_dir).select(*FIELD_NAMES).dropna(subset=FIELD_NAMES)
    return stats.describe(df.where(F.col("age").between(low, high)), CENSUS_INTEGER_FIELDS)


MIDDLE_AGE_DESCRIBE_SQL = f"""
WITH p AS ({_DUCK_LINES}),
t AS (SELECT {', '.join(n if dict(CENSUS_FIELDS)[n] == 'string' else f'trunc({n})::INTEGER AS {n}' for n in FIELD_NAMES)} FROM p
      WHERE {' AND '.join(f'{n} IS NOT NULL' for n in FIELD_NAMES)})
""" + " UNION ALL ".join(
    f"SELECT '{c}' AS column, count({c}) AS count, avg({c}::DOUBLE) AS mean, stddev_samp({c}::DOUBLE) AS std, min({c})::DOUBLE AS min, "
    f"quantile_cont({c}::DOUBLE, 0.25) AS q25, quantile_cont({c}::DOUBLE, 0.5) AS q50, quantile_cont({c}::DOUBLE, 0.75) AS q75, "
    f"max({c})::DOUBLE AS max FROM t WHERE age BETWEEN 30 AND 50"
    for c in CENSUS_INTEGER_FIELDS
)


_CODED = ["workclass", "education", "marital_status", "occupation", "relationship", "race", "sex", "native_country"]


def _predict_income(others: DataFrame, lines: DataFrame) -> DataFrame:
    """Probability of a high income by a logistic model of the other lines."""
    codes = MeanCodes(others, _CODED, "high", "code_part", 5)
    columns = [*(f"{c}_code" for c in _CODED), "age", "age_squared", "education_num", "hours_per_week", "log_gain", "log_loss"]
    _, scored = models.fit_and_score(codes.encode(others, leave_out_part=True), codes.encode(lines), columns, "high", LogisticRegression(maxIter=50, regParam=1e-3))
    return models.positive_probability(scored)


def income_bias(spark, data_dir, parts: int = 3, seed: int = 5):
    """Per marital status, and for all lines (null): share of high incomes, predicted and actual.

    A predicted share far from the actual one shows that the model treats a group differently
    from what its other fields explain; ``auc`` tells how well it ranks within the group.  Each
    complete line is scored by a model that never saw it, nor a line with the same fields.
    """
    lines = typed_lines(spark, data_dir).select(*FIELD_NAMES).dropna(subset=FIELD_NAMES)
    log = lambda c: F.log1p(F.greatest(F.col(c), F.lit(0)).cast("double"))
    lines = lines.withColumns({
        "high": (F.regexp_replace("income", r"\.$", "") == ">55K").cast("int"),
        "age_squared": F.col("age").cast("double") * F.col("age"),
        "log_gain": log("capital_gain"),
        "log_loss": log("capital_loss"),
        "part": content_part(FIELD_NAMES[:-1], parts, seed),
        "code_part": content_part(FIELD_NAMES[:-1], 5, seed + 1),
    })
    lines = files.write_parquet_and_read_back(lines, new_run_dir(spark, "income_bias") + "/lines")
    scored = cross_predict(lines, "part", parts, _predict_income).select("marital_status", "high", "p1")
    scored = files.write_parquet_and_read_back(scored, new_run_dir(spark, "income_bias") + "/scored")
    shares = scored.rollup("marital_status").agg(F.count(F.lit(1)).alias("lines"), F.avg("high").alias("actual_share"), F.avg("p1").alias("predicted_share"))
    auc = evaluation.grouped_roc_auc(scored, "high", "p1", "marital_status").select(F.col("marital_status").alias("group"), "auc")
    return shares.join(auc, F.col("marital_status").eqNullSafe(F.col("group")), "left").select("marital_status", "lines", "actual_share", "predicted_share", "auc")
