"""Cleaning and imputation: fill, replace out-of-range values, and filter outliers.

Each statistic-driven operator has a ``fit`` that runs one aggregate over all listed
columns and an ``apply`` that is a single projection with the statistics as literals.
An all-NULL column has a NULL statistic and stays NULL.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabprep.operators.stats import quantiles_of_counts, stored_value_counts, value_counts, value_modes


def _one_row(df: DataFrame, aggs: dict[str, Column]) -> dict:
    if not aggs:
        return {}
    row = df.agg(*[a.alias(k) for k, a in aggs.items()]).first()
    return row.asDict()


def fit_medians(df: DataFrame, cols: list[str]) -> dict:
    """Interpolated median of each column's non-null values (1, 2, 3, 10 gives 2.5)."""
    return _medians(df, cols, "interpolated")


def fit_discrete_medians(df: DataFrame, cols: list[str]) -> dict:
    """Smallest observed value whose cumulative share reaches one half (1, 2, 3, 10 gives 2)."""
    return _medians(df, cols, "discrete")


def _medians(df: DataFrame, cols: list[str], kind: str) -> dict:
    return _medians_of_counts(value_counts(df, cols, numeric=True), cols, kind)


def _medians_of_counts(counts: DataFrame, cols: list[str], kind: str = "interpolated") -> dict:
    return {r["column"]: r[kind] for r in quantiles_of_counts(counts, cols, (0.5,)).collect()}  # one row for each column


def fit_means(df: DataFrame, cols: list[str]) -> dict:
    return _one_row(df, {c: F.avg(F.col(c).cast("double")) for c in cols})


def fit_maxima(df: DataFrame, cols: list[str]) -> dict:
    return _one_row(df, {c: F.max(c) for c in cols})


def fit_modes(df: DataFrame, cols: list[str]) -> dict:
    """Most frequent non-null value per column, the smallest on ties (3, 3, 1, 1, 2 gives 1)."""
    return {r["column"]: r["mode"] for r in value_modes(df, cols).collect()}


def apply_fill(df: DataFrame, fills: dict, cast: str | None = None) -> DataFrame:
    """NULLs of each column become its fill value; a NULL fill leaves the column as it is.

    ``cast`` widens the column first (an int column filled with 2.5 must become double).
    """
    exprs = {}
    for c, v in fills.items():
        col = F.col(c).cast(cast) if cast else F.col(c)
        exprs[c] = col if v is None else F.coalesce(col, F.lit(v).cast(cast or df.schema[c].dataType))
    return df.withColumns(exprs)


def impute_median(df: DataFrame, cols: list[str]) -> DataFrame:
    """Fill NULLs with the interpolated median; outputs are doubles."""
    return apply_fill(df, fit_medians(df, cols), cast="double")


def impute_discrete_median(df: DataFrame, cols: list[str]) -> DataFrame:
    """Fill NULLs with the discrete median, an observed value; column types are kept."""
    return apply_fill(df, fit_discrete_medians(df, cols))


def impute_mode(df: DataFrame, cols: list[str]) -> DataFrame:
    return apply_fill(df, fit_modes(df, cols))


def impute_max(df: DataFrame, cols: list[str]) -> DataFrame:
    return apply_fill(df, fit_maxima(df, cols))


def impute_mean_columns(df: DataFrame, cols: list[str], prefix: str = "Imputed") -> DataFrame:
    """Add ``<prefix><col>``: the value, or the column mean when NULL; originals are kept."""
    means = fit_means(df, cols)
    return df.withColumns(
        {
            f"{prefix}{c}": F.col(c).cast("double")
            if means[c] is None
            else F.coalesce(F.col(c).cast("double"), F.lit(means[c]))
            for c in cols
        }
    )


def replace_where(df: DataFrame, rules: dict[str, tuple[Column, object]]) -> DataFrame:
    """For each column, values where the predicate holds become the constant; NULL is kept."""
    return df.withColumns({c: F.when(pred, F.lit(v)).otherwise(F.col(c)) for c, (pred, v) in rules.items()})


def replace_range_median(df: DataFrame, rules: dict[str, Column], fill: tuple[str, ...] = ()) -> DataFrame:
    """Bad values (predicate true) get m1, the median of all non-null values, bad ones
    included; NULLs then get m2, the median recomputed after that replacement.

    Columns of ``fill`` have no bad values; their NULLs get the median.  The rows are read once
    for all columns: both medians come from the stored counts of the values.  Outputs are doubles.
    """
    counts = stored_value_counts(df, [*rules, *fill])
    m1 = _medians_of_counts(counts, [*rules, *fill])
    of = lambda c: F.when(F.col("column") == c, F.col("value"))
    bad = [F.when(F.col("column") == c, F.when(F.col(f"__bad_{c}"), F.lit(m1[c]))) for c in rules]
    judged = counts.withColumns({c: of(c) for c in rules}).withColumns({f"__bad_{c}": pred for c, pred in rules.items()})
    replaced = judged.select("column", F.coalesce(*bad, "value").alias("value"), "n").groupBy("column", "value").agg(F.sum("n").alias("n"))
    m2 = m1 | _medians_of_counts(replaced.where(F.col("column").isin(list(rules))), list(rules))
    step1 = df.withColumns({c: F.when(pred, F.lit(m1[c])).otherwise(F.col(c).cast("double")) for c, pred in rules.items()})
    return apply_fill(step1, m2, cast="double")


def sanitize_flags(df: DataFrame, cols: list[str], fill_missing: bool = False) -> DataFrame:
    """Codes above 1 become 0; with ``fill_missing`` NULL becomes 0 as well."""
    exprs = {}
    for c in cols:
        e = F.when(F.col(c) > 1, F.lit(0)).otherwise(F.col(c))
        exprs[c] = F.coalesce(e, F.lit(0)) if fill_missing else e
    return df.withColumns(exprs)


def zscore_replace(df: DataFrame, cols: list[str], threshold: float = 3.0) -> DataFrame:
    """Values with |x - mean| / population sd above ``threshold`` become the column median.

    Mean, deviation and median all come from the input; a constant column is untouched;
    outputs are doubles.
    """
    aggs = {}
    for c in cols:
        x = F.col(c).cast("double")
        aggs[f"{c}__mean"] = F.avg(x)
        aggs[f"{c}__sd"] = F.stddev_pop(x)
    s, medians = _one_row(df, aggs), fit_medians(df, cols)
    exprs = {}
    for c in cols:
        x = F.col(c).cast("double")
        mean, sd, med = s[f"{c}__mean"], s[f"{c}__sd"], medians[c]
        if sd is None or sd == 0:
            exprs[c] = x
        else:
            exprs[c] = F.when(F.abs((x - F.lit(mean)) / F.lit(sd)) > threshold, F.lit(med)).otherwise(x)
    return df.withColumns(exprs)


def zscore_filter_sequential(
    df: DataFrame, cols: list[str], threshold: float = 3.0, tolerance: float = 0.01
) -> DataFrame:
    """Column by column, keep rows with |x - mean| / sd - threshold < tolerance, where the
    mean and sample deviation are recomputed on the rows that survived earlier columns.

    The input is persisted once; each pass collects two scalars and adds one filter with
    literals, so the plan grows by one filter per column instead of one join.  A column
    with zero or undefined deviation removes nothing.
    """
    base = df.persist()
    current = base
    for c in cols:
        x = F.col(c).cast("double")
        s = current.agg(F.avg(x).alias("m"), F.stddev_samp(x).alias("sd")).first()
        if s["sd"] is None or s["sd"] == 0 or s["m"] is None:
            continue
        current = current.where(F.abs(x - F.lit(s["m"])) / F.lit(s["sd"]) - F.lit(threshold) < F.lit(tolerance))
    return current
