"""Column statistics computed as distributed aggregates.

Exact quantiles, modes and distinct counts start from a table of value counts, which is
combined before the shuffle; no task has to hold or order all values of a column.
Approximate variants (``percentile_approx``, ``approx_count_distinct``) cost less where an
estimate will do.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

from tabprep.session import new_run_dir
from tabprep.sources import files

NUMERIC_TYPES = (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType, T.DoubleType, T.DecimalType)
FLOAT_TYPES = (T.FloatType, T.DoubleType)


def numeric_columns(df: DataFrame, exclude=()) -> list[str]:
    """Names of the numeric columns of ``df`` in schema order, minus ``exclude``."""
    return [f.name for f in df.schema.fields if isinstance(f.dataType, NUMERIC_TYPES) and f.name not in exclude]


def columns_of_type(df: DataFrame, types, exclude=()) -> list[str]:
    """Names of the columns whose type is one of ``types``."""
    return [f.name for f in df.schema.fields if isinstance(f.dataType, types) and f.name not in exclude]


def is_missing(df: DataFrame, name: str) -> Column:
    """NULL, or NaN in a floating-point column (``isnan`` on text would raise)."""
    c = F.col(name)
    if isinstance(df.schema[name].dataType, FLOAT_TYPES):
        return c.isNull() | F.isnan(c)
    return c.isNull()


EXACT_DOUBLE_TYPES = (T.ByteType, T.ShortType, T.IntegerType, T.FloatType, T.DoubleType)


def _typed_long(df: DataFrame, cols: list[str], numeric: bool, keys: tuple[str, ...] = ()) -> DataFrame:
    """Unpivot ``cols`` to narrow (``keys``, column, value) rows of non-null values.

    ``numeric``: values as doubles (exact for int and float columns, -0.0 folded into 0.0);
    otherwise values as text (long, decimal and string columns compare exactly as text).
    """
    structs = []
    for c in cols:
        x = F.col(c)
        if numeric:
            x = x.cast("double")
            x = F.when(x == 0, F.lit(0.0)).otherwise(x)
        else:
            x = x.cast("string")
        structs.append(F.struct(F.lit(c).alias("column"), x.alias("value")))
    return df.select(*keys, F.inline(F.array(*structs))).where(F.col("value").isNotNull())


def value_counts(df: DataFrame, cols: list[str], numeric: bool, keys: tuple[str, ...] = ()) -> DataFrame:
    """(``keys``, column, value, n): how often each non-null value occurs in each column, for each of ``keys``.

    One narrow unpivot and a code-generated hash aggregate with map-side combining; the
    result has one row per distinct (column, value) and feeds distinct counts, exact
    quantiles and modes without per-value hash maps inside an aggregate buffer.
    """
    return _typed_long(df, cols, numeric, keys).groupBy(*keys, "column", "value").agg(F.count(F.lit(1)).alias("n"))


def _split_by_exactness(df: DataFrame, cols: list[str]) -> tuple[list[str], list[str]]:
    exact = [c for c in cols if isinstance(df.schema[c].dataType, EXACT_DOUBLE_TYPES)]
    return exact, [c for c in cols if c not in exact]


def store_ranges(counts: DataFrame, keys: list[str], value: str) -> DataFrame:
    """Store value counts in ranges of neighbouring values (``__range``), one for each shuffle partition.

    Spark cuts the ranges by a sample of the values, so each holds about as many distinct ones,
    however close together they lie.  Statistics that read the stored table several times share
    one scan of the data.
    """
    ranges = int(counts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranged = counts.repartitionByRange(ranges, *keys, value).withColumn("__range", F.spark_partition_id())
    return files.write_parquet_and_read_back(ranged, new_run_dir(counts.sparkSession, "value_counts") + "/counts")


def stored_value_counts(df: DataFrame, cols: list[str]) -> DataFrame:
    """``value_counts`` of number columns, stored in ranges."""
    return store_ranges(value_counts(df, cols, numeric=True), ["column"], "value")


def running_totals(counts: DataFrame, keys: list[str], value: str, n: str) -> DataFrame:
    """Add ``cum``, the sum of ``n`` up to and including each ``value`` (double), and ``tot``, that of all.

    Only the sums of the ranges (see ``store_ranges``) are added up group by group; the rows are
    ordered within their range, so the distinct values of one column are spread over many tasks.
    """
    if "__range" not in counts.columns:
        counts = store_ranges(counts, keys, value)
    sums = counts.groupBy(*keys, "__range").agg(F.sum(n).alias("__sum"))
    group = Window.partitionBy(*keys)
    upto = F.sum("__sum").over(group.orderBy("__range").rowsBetween(Window.unboundedPreceding, 0))
    starts = sums.select(
        *[F.col(k).alias(f"__key{i}") for i, k in enumerate(keys)],
        F.col("__range").alias("__at"),
        (upto - F.col("__sum")).alias("__before"),
        F.sum("__sum").over(group).alias("tot"),
    )
    same = F.col("__range") == F.col("__at")
    for i, k in enumerate(keys):
        same = same & F.col(k).eqNullSafe(F.col(f"__key{i}"))
    inside = Window.partitionBy(*keys, "__range").orderBy(value).rowsBetween(Window.unboundedPreceding, 0)
    out = counts.join(starts, same).withColumn("cum", F.col("__before") + F.sum(n).over(inside))
    return out.select(*(c for c in counts.columns if c != "__range"), "cum", "tot")


def quantiles_from_counts(counts: DataFrame, probs, keys: tuple = ("column",)) -> DataFrame:
    """Exact quantiles from a (column, value, n) table of numeric values.

    interpolated: position h = 1 + p(n - 1) between the order statistics at floor(h) and
    ceil(h); discrete: the smallest value whose cumulative share reaches p.  Running
    totals over the distinct values locate the order statistics.  Returns (column,
    distinct_count, q{i}, d{i}) for each probability, where distinct_count is the number
    of distinct values.
    """
    keys = list(keys)
    cum = running_totals(counts, keys, "value", "n")
    aggs = []
    for i, p in enumerate(probs):
        h = F.lit(1.0) + F.lit(float(p)) * (F.col("tot") - 1)
        lo_rank, hi_rank = F.floor(h), F.ceil(h)
        aggs += [
            F.min(F.when(F.col("cum") >= lo_rank, F.col("value"))).alias(f"__lo{i}"),
            F.min(F.when(F.col("cum") >= hi_rank, F.col("value"))).alias(f"__hi{i}"),
            F.max(h - lo_rank).alias(f"__f{i}"),
            F.min(F.when(F.col("cum") / F.col("tot") >= F.lit(float(p)), F.col("value"))).alias(f"d{i}"),
        ]
    agg = cum.groupBy(*keys).agg(*aggs, F.count(F.lit(1)).alias("distinct_count"))
    return agg.select(
        *keys,
        "distinct_count",
        *[
            (F.col(f"__lo{i}") + F.col(f"__f{i}") * (F.col(f"__hi{i}") - F.col(f"__lo{i}"))).alias(f"q{i}")
            for i in range(len(probs))
        ],
        *[F.col(f"d{i}") for i in range(len(probs))],
    )


def _long_form(row_df: DataFrame, names: list[str], fields: dict[str, callable], name_col: str = "column") -> DataFrame:
    """Turn a one-row wide aggregate into one row per column via an array of structs."""
    structs = [
        F.struct(F.lit(n).alias(name_col), *[expr(n).alias(k) for k, expr in fields.items()])
        for n in names
    ]
    return row_df.select(F.inline(F.array(*structs)))


def missing_counts(df: DataFrame, cols: list[str] | None = None) -> DataFrame:
    """Per column, the number of NULL (or NaN) values, in one aggregate: (column, missing)."""
    cols = cols or df.columns
    agg = df.agg(*[F.count_if(is_missing(df, c)).alias(f"m{i}") for i, c in enumerate(cols)])
    idx = {c: i for i, c in enumerate(cols)}
    return _long_form(agg, cols, {"missing": lambda n: F.col(f"m{idx[n]}")})


def missing_ratio(df: DataFrame, cols: list[str] | None = None, digits: int = 2) -> DataFrame:
    """Missing share per column rounded half-even to ``digits``; only shares still above 0.

    The shares are filtered inside the array of per-column structs, before it is exploded,
    which keeps the plan a single aggregate and projection.
    """
    from tabprep.functions import round_half_even

    cols = cols or df.columns
    aggs = [F.count(F.lit(1)).alias("rows")] + [
        F.count_if(is_missing(df, c)).alias(f"m{i}") for i, c in enumerate(cols)
    ]
    agg = df.agg(*aggs)
    structs = F.array(
        *[
            F.struct(F.lit(c).alias("column"), round_half_even(F.col(f"m{i}") / F.col("rows"), digits).alias("missing_ratio"))
            for i, c in enumerate(cols)
        ]
    )
    return agg.select(F.inline(F.filter(structs, lambda s: s["missing_ratio"] > 0)))


def summary_from_counts(counts: DataFrame, probs=(0.25, 0.5, 0.75)) -> DataFrame:
    """count, mean, sample std, min, max, distinct count and exact quantiles per column,
    all from a (column, value, n) table of numeric values.

    The table has one row per distinct value, so these second-stage computations are
    cheap; the deviation is a two-pass sum of n (v - mean)^2 for accuracy.  Returns
    (column, count, mean, std, min, max, distinct_count, q{i}...).
    """
    n = F.col("n").cast("double")
    means = counts.groupBy("column").agg((F.sum(n * F.col("value")) / F.sum(n)).alias("__mean"))
    centred = counts.join(F.broadcast(means), "column")  # one row for each column
    moments = centred.groupBy("column").agg(
        F.sum("n").alias("count"),
        F.first("__mean").alias("mean"),
        F.sum(n * (F.col("value") - F.col("__mean")) * (F.col("value") - F.col("__mean"))).alias("__ss"),
        F.min("value").alias("min"),
        F.max("value").alias("max"),
    )
    std = F.when(F.col("count") > 1, F.sqrt(F.col("__ss") / (F.col("count") - 1)))
    q = quantiles_from_counts(counts, probs)
    return moments.select("column", "count", "mean", std.alias("std"), "min", "max").join(q, "column")


def _moments(df: DataFrame, cols: list[str]) -> DataFrame:
    """count, mean, sample std, min and max of numeric columns: one code-generated aggregate."""
    aggs = []
    for i, c in enumerate(cols):
        x = F.col(c).cast("double")
        aggs += [
            F.count(x).alias(f"n{i}"),
            F.avg(x).alias(f"mean{i}"),
            F.stddev_samp(x).alias(f"sd{i}"),
            F.min(x).alias(f"min{i}"),
            F.max(x).alias(f"max{i}"),
        ]
    idx = {c: i for i, c in enumerate(cols)}
    return _long_form(
        df.agg(*aggs),
        cols,
        {
            "count": lambda n: F.col(f"n{idx[n]}"),
            "mean": lambda n: F.col(f"mean{idx[n]}"),
            "std": lambda n: F.col(f"sd{idx[n]}"),
            "min": lambda n: F.col(f"min{idx[n]}"),
            "max": lambda n: F.col(f"max{idx[n]}"),
        },
    )


def _quartiles(df: DataFrame, cols: list[str]) -> DataFrame:
    q = quantiles_from_counts(value_counts(df, cols, numeric=True), (0.25, 0.5, 0.75))
    return q.select("column", F.col("q0").alias("q25"), F.col("q1").alias("q50"), F.col("q2").alias("q75"))


def describe(df: DataFrame, cols: list[str] | None = None) -> DataFrame:
    """count, mean, sample std, min, interpolated quartiles and max of numeric columns.

    Quartiles interpolate between order statistics (1, 2, 3, 10 gives 1.75, 2.5, 4.75),
    which ``DataFrame.summary`` does not do.  One scan builds the value-count table and
    every statistic is computed from it; a column without values has count 0.
    """
    cols = cols or numeric_columns(df)
    exact, other = _split_by_exactness(df, cols)
    if other:
        # Long and decimal columns: exact moments from one aggregate, quartiles from counts.
        out = _moments(df, cols).join(_quartiles(df, cols), "column", "left")
        return out.select("column", "count", "mean", "std", "min", "q25", "q50", "q75", "max")
    summary = summary_from_counts(stored_value_counts(df, cols))
    names = df.sparkSession.createDataFrame([(c,) for c in cols], "column string")
    return names.join(summary, "column", "left").select(
        "column",
        F.coalesce(F.col("count"), F.lit(0)).cast("long").alias("count"),
        "mean", "std", "min",
        F.col("q0").alias("q25"), F.col("q1").alias("q50"), F.col("q2").alias("q75"),
        "max",
    )


def profile(df: DataFrame, continuous_from: int = 100) -> DataFrame:
    """One row per column: describe statistics (NULL for non-numeric columns), missing
    share, distinct non-null values, and 'Continuous' when those reach ``continuous_from``.

    Three scans: a row and NULL count aggregate, the numeric value-count table (moments,
    quartiles and distinct counts of int and floating-point columns) and the text
    value-count table (distinct counts of the other columns, and their moments when
    numeric, such as long columns).
    """
    cols = df.columns
    numeric = numeric_columns(df)
    exact, text = _split_by_exactness(df, cols)
    idx = {c: i for i, c in enumerate(cols)}
    aggs = [F.count(F.lit(1)).alias("rows")]
    aggs += [F.count(F.col(c)).alias(f"n{i}") for i, c in enumerate(cols)]
    base = _long_form(
        df.agg(*aggs),
        cols,
        {"count": lambda n: F.col(f"n{idx[n]}"), "missing_percent": lambda n: (F.col("rows") - F.col(f"n{idx[n]}")) / F.col("rows")},
    )
    null_d = F.lit(None).cast("double")
    pieces = []
    if exact:
        summary = summary_from_counts(stored_value_counts(df, exact))
        pieces.append(
            summary.select(
                "column", "distinct_count", "mean", "std", "min",
                F.col("q0").alias("q25"), F.col("q1").alias("q50"), F.col("q2").alias("q75"), "max",
            )
        )
    if text:
        d = value_counts(df, text, numeric=False).groupBy("column").agg(F.count(F.lit(1)).alias("distinct_count"))
        d = d.select("column", "distinct_count", *[null_d.alias(k) for k in ("mean", "std", "min", "q25", "q50", "q75", "max")])
        other_numeric = [c for c in text if c in numeric]
        if other_numeric:
            d = d.where(~F.col("column").isin(other_numeric)).unionByName(
                describe(df, other_numeric).drop("count").join(
                    d.select("column", "distinct_count").where(F.col("column").isin(other_numeric)), "column"
                )
            )
        pieces.append(d)
    per_value = pieces[0] if len(pieces) == 1 else pieces[0].unionByName(pieces[1])
    out = base.join(per_value, "column", "left")
    unique = F.coalesce(F.col("distinct_count"), F.lit(0).cast("long"))
    var_type = F.when(unique >= continuous_from, "Continuous").otherwise("Categorical")
    return out.select(
        "column", "count", "mean", "std", "min", "q25", "q50", "q75", "max", "missing_percent",
        unique.alias("unique_val"), var_type.alias("var_type"),
    )


def _per_column(df: DataFrame, cols: list[str], counted: DataFrame, name: str, zero) -> DataFrame:
    names = df.sparkSession.createDataFrame([(c, i) for i, c in enumerate(cols)], "column string, __pos int")
    return names.join(counted, "column", "left").select("column", F.coalesce(F.col(name), zero).alias(name))


def distinct_counts(df: DataFrame, cols: list[str] | None = None) -> DataFrame:
    """Exact distinct non-null values per column: (column, distinct_count).

    Values are unpivoted to narrow (column, value) rows, typed so that equal values are
    equal (numbers as doubles, longs and text as text), de-duplicated with map-side
    combining and counted per column.
    """
    cols = cols or df.columns
    exact, text = _split_by_exactness(df, cols)
    parts = []
    for group, numeric in ((exact, True), (text, False)):
        if group:
            parts.append(value_counts(df, group, numeric).groupBy("column").agg(F.count(F.lit(1)).alias("distinct_count")))
    counted = parts[0] if len(parts) == 1 else parts[0].unionByName(parts[1])
    return _per_column(df, cols, counted, "distinct_count", F.lit(0).cast("long"))


def distinct_counts_approx(df: DataFrame, cols: list[str] | None = None, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct non-null values per column: (column, distinct_estimate).

    Values are unpivoted to narrow typed (column, value) rows and sketched per column, so
    each task keeps one fixed-size sketch per column and the final merges run in parallel
    across columns; ``rsd`` is the relative standard deviation (0.01: a 5% error is five
    deviations out).
    """
    cols = cols or df.columns
    exact, text = _split_by_exactness(df, cols)
    parts = []
    for group, numeric in ((exact, True), (text, False)):
        if group:
            parts.append(
                _typed_long(df, group, numeric)
                .groupBy("column")
                .agg(F.approx_count_distinct("value", rsd).cast("double").alias("distinct_estimate"))
            )
    counted = parts[0] if len(parts) == 1 else parts[0].unionByName(parts[1])
    return _per_column(df, cols, counted, "distinct_estimate", F.lit(0.0))


def quantiles(df: DataFrame, cols: list[str], probs=(0.25, 0.5, 0.75)) -> DataFrame:
    """Exact quantiles per column and probability: (column, p, interpolated, discrete).

    interpolated: position 1 + p(n-1) between order statistics; discrete: smallest value
    whose cumulative share reaches p (1, 2, 3, 10 and p 0.5 give 2.5 and 2).  A column
    without values gives NULLs.
    """
    return quantiles_of_counts(value_counts(df, cols, numeric=True), cols, probs)


def quantiles_of_counts(counts: DataFrame, cols: list[str], probs=(0.25, 0.5, 0.75)) -> DataFrame:
    """``quantiles`` from a table of value counts (column, value, n)."""
    q = quantiles_from_counts(counts, probs)
    names = counts.sparkSession.createDataFrame([(c,) for c in cols], "column string")
    q = names.join(q, "column", "left")
    structs = [
        F.struct(F.lit(float(p)).alias("p"), F.col(f"q{i}").alias("interpolated"), F.col(f"d{i}").alias("discrete"))
        for i, p in enumerate(probs)
    ]
    return q.select("column", F.inline(F.array(*structs)))


def grouped_quantiles_approx(df: DataFrame, key: str, value: str, probs=(0.5, 0.9, 0.99), accuracy: int = 10000) -> DataFrame:
    """Greenwald-Khanna quantiles per group with rank error at most 1/accuracy: (key, p, value).

    The sketch is fixed-size per group, so a hot group costs no more memory than a cold one.
    """
    ps = [float(p) for p in probs]
    agg = (
        df.where(F.col(value).isNotNull())
        .groupBy(key)
        .agg(F.percentile_approx(F.col(value).cast("double"), F.array(*[F.lit(p) for p in ps]), accuracy).alias("qs"))
    )
    return agg.select(
        key, F.inline(F.arrays_zip(F.array(*[F.lit(p) for p in ps]).alias("p"), F.col("qs").alias("value")))
    )


INTEGRAL_TYPES = (T.ByteType, T.ShortType, T.IntegerType, T.LongType)


def value_modes(df: DataFrame, cols: list[str]) -> DataFrame:
    """Most frequent non-null value of each column, the smallest on ties: (column, mode, frequency).

    Counted as (column, value) groups with map-side partial counts, so it works for any
    cardinality; an all-null column gives a NULL mode and frequency 0.  Columns are
    grouped by type family (integers as long, floating point as double, others as text),
    and ``mode`` takes the family's type when all columns share one, else text.
    """
    families = {"long": [], "double": [], "string": []}
    for c in cols:
        t = df.schema[c].dataType
        fam = "long" if isinstance(t, INTEGRAL_TYPES) else "double" if isinstance(t, FLOAT_TYPES) else "string"
        families[fam].append(c)
    used = [f for f, cs in families.items() if cs]
    out_type = used[0] if len(used) == 1 else "string"
    parts = []
    for fam in used:
        long = df.select(
            F.inline(F.array(*[F.struct(F.lit(c).alias("column"), F.col(c).cast(fam).alias("value")) for c in families[fam]]))
        ).where(F.col("value").isNotNull())
        counts = long.groupBy("column", "value").agg(F.count(F.lit(1)).alias("frequency"))
        best = counts.groupBy("column").agg(F.min(F.struct((-F.col("frequency")).alias("rank"), "value")).alias("best"))
        parts.append(best.select("column", F.col("best.value").cast(out_type).alias("value"), (-F.col("best.rank")).alias("frequency")))
    best = parts[0]
    for p in parts[1:]:
        best = best.unionByName(p)
    names = df.sparkSession.createDataFrame([(c, i) for i, c in enumerate(cols)], "column string, position int")
    return names.join(best, "column", "left").select(
        "column", F.col("value").alias("mode"), F.coalesce("frequency", F.lit(0)).alias("frequency"), "position"
    )


def grouped_skewness(df: DataFrame, key: str, value: str) -> DataFrame:
    """Mean and bias-corrected sample skewness G1 per group: (key, value_mean, value_skew).

    G1 = sqrt(n(n-1))/(n-2) * g1; NULL when n < 3 and 0 when the group is constant.
    """
    x = F.col(value).cast("double")
    agg = df.where(x.isNotNull()).groupBy(key).agg(
        F.avg(x).alias("_mean"), F.skewness(x).alias("_g1"), F.count(x).alias("_n"), F.var_pop(x).alias("_v")
    )
    n = F.col("_n").cast("double")
    skew = (
        F.when(F.col("_n") < 3, F.lit(None).cast("double"))
        .when(F.col("_v") == 0, F.lit(0.0))
        .otherwise(F.col("_g1") * F.sqrt(n * (n - 1)) / (n - 2))
    )
    return agg.select(key, F.col("_mean").alias(f"{value}_mean"), skew.alias(f"{value}_skew"))


def correlation_long(df: DataFrame, cols: list[str]) -> DataFrame:
    """Pearson correlation of every ordered pair over pairwise complete rows: (col_a, col_b, corr).

    Built from ``regr_sxy / sqrt(regr_sxx * regr_syy)``, which skip rows where either side
    is NULL, and ``try_divide``: NULL with fewer than two rows or a constant side.
    One aggregate covers the upper triangle; the lower one is mirrored.
    """
    aggs = []
    pairs = [(i, j) for i in range(len(cols)) for j in range(i, len(cols))]
    for i, j in pairs:
        a, b = F.col(cols[i]).cast("double"), F.col(cols[j]).cast("double")
        if i == j:
            aggs += [F.regr_sxx(a, a).alias(f"xx{i}_{j}"), F.regr_count(a, a).alias(f"n{i}_{j}")]
        else:
            aggs += [
                F.regr_sxy(b, a).alias(f"xy{i}_{j}"),
                F.regr_sxx(b, a).alias(f"xx{i}_{j}"),
                F.regr_syy(b, a).alias(f"yy{i}_{j}"),
            ]
    agg = df.agg(*aggs)
    structs = []
    for i, j in pairs:
        if i == j:
            corr = F.when((F.col(f"n{i}_{j}") >= 2) & (F.col(f"xx{i}_{j}") > 0), F.lit(1.0))
            structs.append(F.struct(F.lit(cols[i]).alias("col_a"), F.lit(cols[j]).alias("col_b"), corr.alias("corr")))
        else:
            corr = F.try_divide(F.col(f"xy{i}_{j}"), F.sqrt(F.col(f"xx{i}_{j}") * F.col(f"yy{i}_{j}")))
            corr = F.when(F.col(f"xx{i}_{j}") * F.col(f"yy{i}_{j}") > 0, corr)
            for a_, b_ in ((cols[i], cols[j]), (cols[j], cols[i])):
                structs.append(F.struct(F.lit(a_).alias("col_a"), F.lit(b_).alias("col_b"), corr.alias("corr")))
    return agg.select(F.inline(F.array(*structs)))


def equal_width_histogram(df: DataFrame, value: str, bins: int = 25) -> DataFrame:
    """Counts of ``value`` in ``bins`` equal-width bins on [min, max]: (bin, bin_lo, bin_hi, count).

    Bin i covers [lo + (i-1)w, lo + iw), the maximum falls in the last bin, empty bins
    count 0, and a constant column puts every value in bin 1 with all bounds equal to lo.
    """
    spark = df.sparkSession
    x = F.col(value).cast("double")
    stats = df.agg(F.min(x).alias("lo"), F.max(x).alias("hi")).first()
    lo, hi = stats["lo"], stats["hi"]
    if lo is None:
        return spark.createDataFrame([], "bin int, bin_lo double, bin_hi double, count bigint")
    if lo == hi:
        b = F.lit(1)
    else:
        b = F.least(F.floor(F.lit(float(bins)) * (x - F.lit(lo)) / F.lit(hi - lo)).cast("int") + 1, F.lit(bins))
    counts = df.where(x.isNotNull()).groupBy(b.alias("bin")).agg(F.count(F.lit(1)).alias("count"))
    grid = spark.range(1, bins + 1).select(F.col("id").cast("int").alias("bin"))
    width = (hi - lo) / bins
    return (
        grid.join(counts, "bin", "left")
        .select(
            "bin",
            (F.lit(lo) + (F.col("bin") - 1) * F.lit(width)).alias("bin_lo"),
            (F.lit(lo) + F.col("bin") * F.lit(width)).alias("bin_hi"),
            F.coalesce("count", F.lit(0)).cast("long").alias("count"),
        )
    )


def grouped_box_stats(df: DataFrame, key: str, value: str, whisker: float = 1.5) -> DataFrame:
    """Box-plot numbers per group: interpolated quartiles, whiskers at the furthest values
    inside the fences q1 - 1.5 iqr and q3 + 1.5 iqr, and counts of values beyond each fence.

    Rows are reduced once to (group, value, n); quartiles, fences, whiskers and outlier
    counts are all computed on that table, so no per-group statistic is joined back to
    the rows and a group holding most of the rows costs only its distinct values.
    """
    x = F.col(value).cast("double")
    counts = (
        df.where(x.isNotNull())
        .groupBy(F.col(key), F.when(x == 0, F.lit(0.0)).otherwise(x).alias("value"))
        .agg(F.count(F.lit(1)).alias("n"))
    )
    counts = store_ranges(counts, [key], "value")
    q = quantiles_from_counts(counts, (0.25, 0.5, 0.75), keys=(key,)).select(
        key, F.col("q0").alias("q1"), F.col("q1").alias("median"), F.col("q2").alias("q3")
    ).withColumn("iqr", F.col("q3") - F.col("q1"))
    lo_f = F.col("q1") - whisker * F.col("iqr")
    hi_f = F.col("q3") + whisker * F.col("iqr")
    fenced = counts.join(q, key).groupBy(key, "q1", "median", "q3", "iqr").agg(
        F.min(F.when(F.col("value") >= lo_f, F.col("value"))).alias("whisker_low"),
        F.max(F.when(F.col("value") <= hi_f, F.col("value"))).alias("whisker_high"),
        F.sum(F.when(F.col("value") < lo_f, F.col("n")).otherwise(0)).cast("long").alias("outliers_low"),
        F.sum(F.when(F.col("value") > hi_f, F.col("n")).otherwise(0)).cast("long").alias("outliers_high"),
    )
    return fenced.select(key, "q1", "median", "q3", "iqr", "whisker_low", "whisker_high", "outliers_low", "outliers_high")
