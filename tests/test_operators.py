"""Operators on small hand-built inputs, checked against brute-force Python."""

import math
import random
import statistics

import pandas as pd
import pytest
from pyspark.sql import functions as F

from tabprep.functions import clip_lower, decimal_text_to_double, positive_decimal, recode, round_half_even, split_on_space
from tabprep.operators import clean, evaluation, relational, sampling, stats


def test_medians_and_modes(spark):
    df = spark.createDataFrame([(1,), (2,), (3,), (10,), (None,)], "x int")
    assert clean.fit_medians(df, ["x"]) == {"x": 2.5}
    assert clean.fit_discrete_medians(df, ["x"]) == {"x": 2}
    modes = spark.createDataFrame([(3,), (3,), (1,), (1,), (2,), (None,)], "x int")
    assert clean.fit_modes(modes, ["x"]) == {"x": 1}
    empty = spark.createDataFrame([(None,), (None,)], "x int")
    assert clean.fit_modes(empty, ["x"]) == {"x": None}
    filled = clean.impute_median(df, ["x"]).collect()
    assert [r.x for r in filled] == [1.0, 2.0, 3.0, 10.0, 2.5]


def test_all_null_column_stays_null(spark):
    df = spark.createDataFrame([(None, 1), (None, 2)], "x int, y int")
    out = clean.impute_median(df, ["x", "y"]).collect()
    assert [r.x for r in out] == [None, None]
    assert clean.impute_max(df, ["x"]).collect()[0].x is None


def test_describe_interpolates_quartiles(spark):
    df = spark.createDataFrame([(1.0,), (2.0,), (3.0,), (10.0,), (None,)], "x double")
    r = stats.describe(df, ["x"]).collect()[0]
    assert (r["count"], r["q25"], r["q50"], r["q75"]) == (4, 1.75, 2.5, 4.75)
    assert r["std"] == pytest.approx(statistics.stdev([1, 2, 3, 10]))
    one = stats.describe(spark.createDataFrame([(5.0,)], "x double"), ["x"]).collect()[0]
    assert one["std"] is None and one["count"] == 1


def test_running_totals_spread_one_column_over_ranges(spark):
    rng = random.Random(8)
    inf = float("inf")
    values = [rng.uniform(-1000, 1000) for _ in range(3000)] + [0.0, 5e-324, -5e-324, inf, -inf, 1e300, -1e300]
    rows = [(k, v, rng.randint(1, 4)) for k in ("a", None) for v in values]
    df = spark.createDataFrame(rows, "k string, v double, n long")
    got = {(r.k, r.v): (r.cum, r.tot) for r in stats.running_totals(df, ["k"], "v", "n").collect()}
    for key in ("a", None):
        total, own = 0, sorted((v, n) for k, v, n in rows if k == key)
        for v, n in own:
            total += n
            assert got[(key, v)] == (total, sum(n for _, n in own))


def test_close_values_are_spread_over_ranges(spark):
    """A day of seconds, far from zero: every range holds about as many."""
    seconds = spark.range(86_400).select(F.lit("t").alias("column"), (F.col("id") + 1.7e9).alias("value"), F.lit(1).alias("n"))
    sizes = [r["count"] for r in stats.store_ranges(seconds, ["column"], "value").groupBy("__range").count().collect()]
    assert len(sizes) == int(spark.conf.get("spark.sql.shuffle.partitions")) and max(sizes) < 2 * min(sizes)


def test_range_median_uses_two_medians(spark):
    # trestbps: 50 is bad; m1 is the median of all values, m2 after replacement.
    df = spark.createDataFrame([(50,), (120,), (130,), (None,)], "t int")
    out = clean.replace_range_median(df, {"t": F.col("t") < 100}).collect()
    m1 = statistics.median([50, 120, 130])
    m2 = statistics.median([m1, 120, 130])
    assert [r.t for r in out] == [m1, 120.0, 130.0, m2]


def test_zscore_replace_population_deviation(spark):
    values = [10.0] * 20 + [100.0, None]
    df = spark.createDataFrame([(v,) for v in values], "x double")
    got = [r.x for r in clean.zscore_replace(df, ["x"]).collect()]
    present = [v for v in values if v is not None]
    mean, sd = statistics.fmean(present), statistics.pstdev(present)
    med = statistics.median(present)
    expected = [(med if abs((v - mean) / sd) > 3 else v) if v is not None else None for v in values]
    assert got == expected
    const = spark.createDataFrame([(1.0,), (1.0,)], "x double")
    assert [r.x for r in clean.zscore_replace(const, ["x"]).collect()] == [1.0, 1.0]


def test_zscore_filter_matches_sequential_pandas(spark):
    rng = random.Random(3)
    rows = [(rng.gauss(0, 1), rng.gauss(5, 2)) for _ in range(300)] + [(40.0, 5.0), (0.0, 90.0), (0.0, 90.0)]
    df = spark.createDataFrame(rows, "a double, b double")
    got = clean.zscore_filter_sequential(df, ["a", "b"]).toPandas()
    pdf = pd.DataFrame(rows, columns=["a", "b"])
    for c in ["a", "b"]:
        z = (pdf[c] - pdf[c].mean()).abs() / pdf[c].std()
        pdf = pdf[z - 3 < 0.01]
    assert sorted(map(tuple, got.values.tolist())) == sorted(map(tuple, pdf.values.tolist()))


def test_flags_and_replacements(spark):
    df = spark.createDataFrame([(0,), (1,), (2,), (9,), (-1,), (None,)], "f int")
    assert [r.f for r in clean.sanitize_flags(df, ["f"]).collect()] == [0, 1, 0, 0, -1, None]
    assert [r.f for r in clean.sanitize_flags(df, ["f"], fill_missing=True).collect()] == [0, 1, 0, 0, -1, 0]


def test_scalar_functions(spark):
    df = spark.createDataFrame(
        [(0.125, -3.0, " 54 ", 1), (1.015, None, "54.0", 7), (2.5, 2.0, "?", 9), (None, 0.0, "-1", None)],
        "p double, d double, age string, dow int",
    )
    r = df.select(
        round_half_even("p").alias("p"),
        clip_lower("d").alias("d"),
        positive_decimal("age").alias("age"),
        decimal_text_to_double("age").alias("raw"),
        recode("dow", {1: "Monday", 7: "Sunday"}).alias("day"),
    ).collect()
    assert [x.p for x in r] == [0.12, 1.01, 2.5, None]
    assert [x.d for x in r] == [0.0, None, 2.0, 0.0]
    assert [x.age for x in r] == [54.0, 54.0, None, None]
    assert [x.raw for x in r] == [54.0, 54.0, None, -1.0]
    assert [x.day for x in r] == ["Monday", "Sunday", "9", None]


def test_split_on_space_keeps_empty_tokens(spark):
    df = spark.createDataFrame([("",), ("a  b ",), ("The\tthe",)], "v string")
    got = [r.t for r in df.select(split_on_space("v").alias("t")).collect()]
    assert got == [[""], ["a", "", "b", ""], ["The\tthe"]]


def test_skewness_histogram_and_box(spark):
    rows = [("a", float(x)) for x in [1, 2, 3, 10]] + [("b", 5.0)] * 3 + [("c", 1.0), ("c", 2.0), ("d", None)]
    df = spark.createDataFrame(rows, "k string, x double")
    got = {r.k: r.x_skew for r in stats.grouped_skewness(df, "k", "x").collect()}
    assert set(got) == {"a", "b", "c"}
    assert got["a"] == pytest.approx(pd.Series([1, 2, 3, 10.0]).skew())
    assert got["b"] == 0.0 and got["c"] is None
    hist = stats.equal_width_histogram(df, "x", 3).collect()
    assert [h["count"] for h in hist] == [5, 3, 1]
    const = stats.equal_width_histogram(spark.createDataFrame([(4.0,), (4.0,)], "x double"), "x", 5).collect()
    assert [h["count"] for h in const] == [2, 0, 0, 0, 0] and const[0]["bin_lo"] == const[0]["bin_hi"] == 4.0
    box = {r.k: r for r in stats.grouped_box_stats(df, "k", "x").collect()}
    a = box["a"]
    assert (a.q1, a.median, a.q3) == (1.75, 2.5, 4.75)
    assert a.whisker_high == 3.0 and a.outliers_high == 1 and a.outliers_low == 0


def test_correlation_pairwise_and_constant(spark):
    df = spark.createDataFrame([(1.0, 2.0, 1.0), (2.0, 4.1, 1.0), (3.0, None, 1.0), (4.0, 8.2, 1.0)], "a double, b double, c double")
    got = {(r.col_a, r.col_b): r.corr for r in stats.correlation_long(df, ["a", "b", "c"]).collect()}
    pdf = pd.DataFrame({"a": [1, 2, 3, 4.0], "b": [2, 4.1, None, 8.2]})
    assert got[("a", "b")] == pytest.approx(pdf.corr().loc["a", "b"]) == got[("b", "a")]
    assert got[("a", "a")] == 1.0 and got[("c", "a")] is None and got[("c", "c")] is None
    assert len(got) == 9


def test_value_modes_and_distinct(spark):
    df = spark.createDataFrame([(1, None), (1, None), (2, None), (2, None), (3, None)], "x int, y int")
    modes = {r.column: (r.mode, r.frequency) for r in stats.value_modes(df, ["x", "y"]).collect()}
    assert modes == {"x": (1, 2), "y": (None, 0)}
    d = {r.column: r.distinct_count for r in stats.distinct_counts(df).collect()}
    assert d == {"x": 3, "y": 0}
    a = {r.column: r.distinct_estimate for r in stats.distinct_counts_approx(df).collect()}
    assert a == {"x": 3.0, "y": 0.0}


def test_dense_row_ids_with_a_hot_key(spark):
    # A third of the rows share one key; ids must still be dense and ordered.
    rows = [("hot", i % 5) for i in range(600)] + [(f"k{i:04d}", i) for i in range(1200)] + [(None, 1)] * 3
    df = spark.createDataFrame(rows, "k string, v int").repartition(7)
    out = relational.dense_row_ids(df, [F.col("k").asc_nulls_first(), F.col("v")]).toPandas()
    assert sorted(out.row_id) == list(range(len(rows)))
    ordered = out.sort_values("row_id")
    keys = [(k is not None, k or "", v) for k, v in zip(ordered.k, ordered.v)]
    assert keys == sorted(keys)


def test_first_per_key_and_codes(spark):
    # Made-up listings: the same model in several files and formats.
    rows = [("m1", 2, "b.csv", 3, 10.0), ("m1", 1, "z.csv", 9, 11.0), ("m1", 1, "z.csv", 2, 12.0), (None, 3, "a", 1, 1.0), (None, 1, "a", 5, 2.0)]
    df = spark.createDataFrame(rows, "model string, rank int, file string, line int, price double")
    got = {r.model: r.price for r in relational.first_per_key(df, ["model"], ["rank", "file", "line"]).collect()}
    assert got == {"m1": 12.0, None: 2.0}
    words = spark.createDataFrame([(w,) for w in ["b", "b", "c", "a", None]], "w string")
    freq = {r.w: r.code for r in relational.code_by_rank(words, "w", "frequency", "code").collect()}
    assert freq == {"b": 0.0, "a": 1.0, "c": 2.0}
    alpha = {r.w: r.code for r in relational.code_by_rank(words, "w", "alphabet", "code").collect()}
    assert alpha == {"a": 0.0, "b": 1.0, "c": 2.0}


def test_splits_are_exact_and_partition_independent(spark):
    rows = [(i, i % 3) for i in range(1000)] + [(5, 2)] * 40
    df = spark.createDataFrame(rows, "id long, y int")
    one = sampling.exact_split(df.coalesce(1), ["id"], 0.2, 42).toPandas()
    many = sampling.exact_split(df.repartition(9), ["id"], 0.2, 42).toPandas()
    assert (one.part == "test").sum() == math.ceil(0.2 * len(rows)) == (many.part == "test").sum()
    assert sorted(one[one.part == "test"].id) == sorted(many[many.part == "test"].id)
    strat = sampling.stratified_split(df, "y", ["id"], 0.1, 7).toPandas()
    t = math.ceil(0.1 * len(rows))
    assert (strat.part == "test").sum() == t
    for c, g in strat.groupby("y"):
        share = t * len(g) / len(rows)
        assert (g.part == "test").sum() in (math.floor(share), math.ceil(share))
    folds = sampling.stratified_folds(df, "y", ["id"], 5, 1).toPandas()
    for _, g in folds.groupby("y"):
        sizes = g.fold.value_counts().reindex(range(5), fill_value=0)
        assert sizes.max() - sizes.min() <= 1
    with_null = spark.createDataFrame([(i, None if i % 4 == 0 else i % 2) for i in range(200)], "id long, y int")
    marked = sampling.stratified_split(with_null, "y", ["id"], 0.1, 3).toPandas()
    assert len(marked) == 200 and (marked.part == "test").sum() == 20
    parts_a = sampling.random_part(df.coalesce(1), ["id"], 0.2, 7576).toPandas().sort_values("id").part.tolist()
    parts_b = sampling.random_part(df.repartition(5), ["id"], 0.2, 7576).toPandas().sort_values("id").part.tolist()
    assert parts_a == parts_b


def test_sample_n_is_exact_and_layout_free(spark):
    rows = [(i, f"r{i % 50}") for i in range(500)] + [(1, "r1")] * 5
    df = spark.createDataFrame(rows, "a long, b string")
    s1 = sampling.sample_n(df.coalesce(1), 100, 3).toPandas()
    s2 = sampling.sample_n(df.repartition(6), 100, 3).toPandas()
    assert len(s1) == 100
    assert sorted(map(tuple, s1.values.tolist())) == sorted(map(tuple, s2.values.tolist()))
    assert sampling.sample_n(df, 10_000, 3).count() == len(rows)


def test_largest_remainder_quotas():
    assert sampling.largest_remainder_quotas({0: 5, 1: 5}, 3) in ({0: 2, 1: 1}, {0: 1, 1: 2})
    assert sampling.largest_remainder_quotas({0: 70, 1: 25, 2: 5}, 11) == {0: 8, 1: 3, 2: 0}


def test_metrics_match_brute_force(spark):
    rng = random.Random(5)
    pairs = [(rng.randint(0, 2), rng.randint(0, 2)) for _ in range(400)]
    df = spark.createDataFrame(pairs, "label int, prediction int")
    w = evaluation.weighted_metrics(df).collect()[0]
    n = len(pairs)
    wp = wr = wf = 0.0
    for c in {y for y, _ in pairs}:
        tp = sum(1 for y, p in pairs if y == c and p == c)
        pc = sum(1 for _, p in pairs if p == c)
        lc = sum(1 for y, _ in pairs if y == c)
        prec = tp / pc if pc else 0.0
        rec = tp / lc
        f1 = 2 * prec * rec / (prec + rec) if prec + rec else 0.0
        wp, wr, wf = wp + lc / n * prec, wr + lc / n * rec, wf + lc / n * f1
    assert (w.weighted_precision, w.weighted_recall, w.weighted_f1) == pytest.approx((wp, wr, wf))
    assert w.accuracy == pytest.approx(w.weighted_recall)
    empty = spark.createDataFrame([(0, 0), (0, 0)], "label int, prediction int")
    b = evaluation.binary_metrics(empty).collect()[0]
    assert (b.precision, b.recall, b.f1, b.accuracy) == (0.0, 0.0, 0.0, 1.0)


def test_roc_auc_matches_pair_count(spark):
    rng = random.Random(9)
    rows = [(rng.randint(1, 2), rng.randint(0, 1), float(rng.randint(0, 6))) for _ in range(200)] + [(3, 1, 1.0)]
    df = spark.createDataFrame(rows, "g int, y int, s double")
    got = {r.g: r for r in evaluation.grouped_roc_auc(df, "y", "s", "g").collect()}

    def brute(rs):
        pos = [s for _, y, s in rs if y == 1]
        neg = [s for _, y, s in rs if y != 1]
        if not pos or not neg:
            return None
        wins = sum(1.0 if p > q else 0.5 if p == q else 0.0 for p in pos for q in neg)
        return wins / (len(pos) * len(neg))

    assert got[None].auc == pytest.approx(brute(rows))
    for g in (1, 2):
        assert got[g].auc == pytest.approx(brute([r for r in rows if r[0] == g]))
    assert got[3].auc is None


def test_sample_n_large_uses_buckets(spark):
    rows = [(i, i % 7) for i in range(15000)] + [(3, 3)] * 20
    df = spark.createDataFrame(rows, "a long, b long")
    s1 = sampling.sample_n(df.coalesce(2), 12000, 5).toPandas()
    s2 = sampling.sample_n(df.repartition(11), 12000, 5).toPandas()
    assert len(s1) == 12000 == len(s2)
    assert sorted(map(tuple, s1.values.tolist())) == sorted(map(tuple, s2.values.tolist()))


def test_modes_of_mixed_types(spark):
    df = spark.createDataFrame([(1.5, "b", 2), (1.5, "a", 2), (2.5, "a", None), (None, None, None)], "x double, s string, i int")
    got = {r.column: (r.mode, r.frequency) for r in stats.value_modes(df, ["x", "s", "i"]).collect()}
    assert got == {"x": ("1.5", 2), "s": ("a", 2), "i": ("2", 2)}
    assert clean.fit_modes(df, ["x"]) == {"x": 1.5}
    filled = clean.impute_mode(df, ["x", "i"]).collect()
    assert [(r.x, r.i) for r in filled] == [(1.5, 2), (1.5, 2), (2.5, 2), (1.5, 2)]


def test_profile_mixed_types(spark):
    rows = [(1, 10_000_000_000, 1.0, "a"), (2, 10_000_000_000, 2.0, None), (2, None, None, "b"), (None, 5, 10.0, "b")]
    df = spark.createDataFrame(rows, "i int, l long, d double, s string")
    got = {r.column: r for r in stats.profile(df).collect()}
    pdf = pd.DataFrame(rows, columns=["i", "l", "d", "s"])
    for c in ["i", "l", "d"]:
        v = pdf[c].dropna().astype(float)
        r = got[c]
        assert (r["count"], r.unique_val) == (len(v), v.nunique())
        assert r.mean == pytest.approx(v.mean()) and r.std == pytest.approx(v.std())
        assert (r.min, r.max) == (v.min(), v.max())
        assert (r.q25, r.q50, r.q75) == pytest.approx(tuple(v.quantile([0.25, 0.5, 0.75])))
        assert r.missing_percent == pytest.approx(pdf[c].isna().mean())
    s = got["s"]
    assert (s["count"], s.unique_val, s.mean, s.var_type) == (3, 2, None, "Categorical")


def test_full_join_small_dimension_matches_full_outer(spark):
    facts = spark.createDataFrame([(1, "a"), (2, "a"), (3, "b"), (4, None), (5, "z")], "id long, k string")
    dim = spark.createDataFrame([("a", 1.0), ("b", 2.0), ("c", 3.0), (None, 4.0)], "dk string, v double")
    expected = facts.join(dim, facts["k"] == dim["dk"], "full")
    cols = ["id", "k", "dk", "v"]
    got = relational.full_join_small_dimension(facts, dim, "k", "dk").select(cols)
    assert got.exceptAll(expected.select(cols)).count() == 0
    assert expected.select(cols).exceptAll(got).count() == 0


def test_empty_columns(spark):
    df = spark.createDataFrame([(None, 1.0), (None, 2.0)], "x double, y double")
    assert stats.equal_width_histogram(df, "x", 25).count() == 0
    q = {(r.column, r.p): (r.interpolated, r.discrete) for r in stats.quantiles(df, ["x", "y"], (0.5,)).collect()}
    assert q == {("x", 0.5): (None, None), ("y", 0.5): (1.5, 1.0)}
    d = {r.column: r for r in stats.describe(df, ["x", "y"]).collect()}
    assert d["x"]["count"] == 0 and d["x"].mean is None and d["y"]["count"] == 2


def test_grouped_quantiles_approx_rank_error(spark):
    rng = random.Random(4)
    rows = [("hot", float(rng.randint(-30, 300))) for _ in range(3000)] + [("cold", float(v)) for v in range(50)] + [("none", None)]
    df = spark.createDataFrame(rows, "k string, x double")
    got = stats.grouped_quantiles_approx(df, "k", "x").collect()
    assert {r.k for r in got} == {"hot", "cold"}
    for r in got:
        vals = [x for k, x in rows if k == r.k and x is not None]
        n = len(vals)
        assert r.value in vals
        assert sum(v < r.value for v in vals) <= (r.p + 0.01) * n
        assert sum(v <= r.value for v in vals) >= (r.p - 0.01) * n


def test_text_labels_and_groups(spark):
    from tabprep.operators import evaluation, sampling

    df = spark.createDataFrame([(k, "ab"[k % 2], k % 3 == 0, float(k)) for k in range(40)], "k long, label string, y boolean, s double").withColumn("y", F.col("y").cast("int"))
    parts = sampling.stratified_split(df, "label", ["k"], 0.25, 3).groupBy("label", "part").count().collect()
    assert {(r.label, r.part): r["count"] for r in parts} == {(c, p): n for c in "ab" for p, n in (("test", 5), ("train", 15))}
    assert {r["label"] for r in evaluation.grouped_roc_auc(df, "y", "s", "label").collect()} == {None, "a", "b"}


def test_typed_append_with_decimal(spark):
    from tabprep.session import fresh_database
    from tabprep.sources import catalog

    df = spark.createDataFrame([("1.25", "x")], "a string, b string")
    stored = catalog.append_with_types(df, f"{fresh_database(spark, 'decimals')}.t", "a decimal(10,2), b string")
    assert str(stored.first()["a"]) == "1.25"
