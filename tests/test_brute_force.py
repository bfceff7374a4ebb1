"""Jobs without reference SQL, checked against plain pandas / Python versions written
from their descriptions, at the small scale."""

import math
import re
from html.parser import HTMLParser

import numpy as np
import pandas as pd
import pytest

from tabprep.plans import cars, flights, heart, heart_models, wine

WINE_MEASURES = wine.MEASUREMENTS


@pytest.fixture(scope="module")
def heart_pdf(spark, sf001):
    return pd.read_parquet(f"{sf001}/heart_exams.parquet")


def _age(series):
    t = series.str.strip()
    ok = t.str.fullmatch(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)").eq(True)
    v = pd.to_numeric(t.where(ok), errors="coerce")
    return v.where(v > 0)


def _mode(s):
    vc = s.dropna().value_counts()
    if vc.empty:
        return None
    top = vc.max()
    return min(vc[vc == top].index)


def test_column_modes(spark, sf001, heart_pdf):
    got = {r.column: (r.mode, r.frequency) for r in heart.column_modes(spark, sf001).collect()}
    int_cols = [c for c in heart_pdf.columns if c not in ("exam_id", "age", "thaldur", "thaltime", "oldpeak")]
    assert len(got) == len(int_cols) == 52
    for c in int_cols:
        m = _mode(heart_pdf[c])
        assert got[c] == ((int(m), int((heart_pdf[c] == m).sum())) if m is not None else (None, 0))


def test_correlation_matrix(spark, sf001, heart_pdf):
    cols = ["age", "trestbps", "chol", "thalach", "oldpeak", "thaldur", "target"]
    pdf = heart_pdf.assign(age=_age(heart_pdf["age"]))[cols].astype(float)
    expected = pdf.corr()
    got = heart.correlation_matrix(spark, sf001).toPandas()
    assert len(got) == 49
    for r in got.itertuples():
        assert r.corr == pytest.approx(expected.loc[r.col_a, r.col_b], abs=1e-9)


def test_rule_scores(spark, sf001, heart_pdf):
    pred = ((heart_pdf.thalach < 140).fillna(False) | (heart_pdf.oldpeak >= 2).fillna(False)).astype(int)
    y = heart_pdf.target
    n = len(y)
    wm = heart.rule_weighted_metrics(spark, sf001).collect()[0]
    wp = wr = wf = 0.0
    for c in sorted(y.unique()):
        tp = ((y == c) & (pred == c)).sum()
        prec = tp / (pred == c).sum() if (pred == c).sum() else 0.0
        rec = tp / (y == c).sum()
        f1 = 2 * prec * rec / (prec + rec) if prec + rec else 0.0
        w = (y == c).sum() / n
        wp, wr, wf = wp + w * prec, wr + w * rec, wf + w * f1
    assert (wm.rows, wm.accuracy) == (n, pytest.approx((pred == y).mean()))
    assert (wm.weighted_precision, wm.weighted_recall, wm.weighted_f1) == pytest.approx((wp, wr, wf))
    age = _age(heart_pdf["age"])
    rules = [heart_pdf.thalach < 140, heart_pdf.oldpeak >= 1, heart_pdf.exang == 1, heart_pdf.cp == 4, age > 55]
    accs = [((r.fillna(False).astype(int)) == y).mean() for r in rules]
    board = heart.rule_leaderboard_best(spark, sf001).toPandas().sort_values("position")
    assert board.accuracy.tolist() == pytest.approx(accs)
    best = max(range(5), key=lambda i: (accs[i], -i))
    assert board.best.tolist() == [i == best for i in range(5)]


def _median(s):
    s = s.dropna()
    return None if s.empty else float(s.median())


def _discrete_median(s):
    s = np.sort(s.dropna().to_numpy())
    if len(s) == 0:
        return None
    return s[math.ceil(0.5 * len(s)) - 1]


def test_rule_clean_presets(spark, sf001, heart_pdf):
    h = heart_pdf.assign(age=_age(heart_pdf["age"]))
    sk = h[heart.MODEL_COLUMNS].copy()
    for c in ["painloc", "painexer", "sex", "cp", "exang", "slope"]:
        sk[c] = sk[c].fillna(_mode(sk[c]))
    for c, bad in (("trestbps", sk.trestbps < 100), ("oldpeak", (sk.oldpeak < 0) | (sk.oldpeak > 4))):
        m1 = _median(sk[c])
        sk[c] = sk[c].astype(float).mask(bad, m1)
        sk[c] = sk[c].fillna(_median(sk[c]))
    for c in ["thaldur", "thalach"]:
        sk[c] = sk[c].astype(float).fillna(_median(sk[c]))
    for c in heart.FLAG_COLUMNS:
        sk[c] = sk[c].mask(sk[c] > 1, 0).fillna(0)
    got = heart.rule_clean(spark, sf001).toPandas()
    from conftest import assert_frames_match

    assert_frames_match(got.astype(float), sk.astype(float))

    sp = h[heart.MODEL_COLUMNS].copy()
    for c in heart.MAX_COLUMNS:
        sp[c] = sp[c].fillna(sp[c].max())
    for c in ["trestbps", "oldpeak", "thaldur", "thalach"]:
        sp[c] = sp[c].fillna(_discrete_median(sp[c]))
    sp["trestbps"] = sp.trestbps.mask(sp.trestbps < 100, 120)
    sp["oldpeak"] = sp.oldpeak.mask((sp.oldpeak < 0) | (sp.oldpeak > 4), 1.0)
    for c in heart.FLAG_COLUMNS:
        sp[c] = sp[c].mask(sp[c] > 1, 0)
    assert_frames_match(heart.rule_clean_spark_preset(spark, sf001).toPandas().astype(float), sp.astype(float))


def test_wine_zscore_filter(spark, sf001):
    pdf = pd.read_parquet(f"{sf001}/wine_samples.parquet").dropna()
    for c in WINE_MEASURES:
        sd = pdf[c].std()
        if not sd or math.isnan(sd):
            continue
        pdf = pdf[(pdf[c] - pdf[c].mean()).abs() / sd - 3 < 0.01]
    got = wine.zscore_filter(spark, sf001).toPandas()
    from conftest import assert_frames_match

    assert_frames_match(got, pdf.reset_index(drop=True))


def test_wine_reload_and_raw_append_round_trip(spark, sf001):
    src = spark.read.parquet(f"{sf001}/wine_samples.parquet")
    stored = wine.table_reload(spark, sf001)
    assert stored.exceptAll(src).count() == 0 and src.exceptAll(stored).count() == 0
    raw = heart.raw_append_load(spark, sf001)
    exams = heart.with_numeric_age(spark.read.parquet(f"{sf001}/heart_exams.parquet")).select(raw.columns)
    assert raw.exceptAll(exams).count() == 0 and exams.exceptAll(raw).count() == 0


def test_approximate_distincts_and_quantiles(spark, sf001):
    exact = {r.column: r.distinct_count for r in flights.distinct_counts(spark, sf001).collect()}
    for r in flights.distinct_counts_approx(spark, sf001).collect():
        assert abs(r.distinct_estimate - exact[r.column]) <= 0.05 * exact[r.column]
    legs = pd.read_parquet(f"{sf001}/flight_legs.parquet")
    for r in flights.delay_quantiles_approx(spark, sf001).collect():
        vals = legs.loc[legs.Reporting_Airline == r.Reporting_Airline, "ArrDelay"].dropna().to_numpy()
        n = len(vals)
        assert r.value in set(vals)
        assert (vals < r.value).sum() <= (r.p + 0.01) * n and (vals <= r.value).sum() >= (r.p - 0.01) * n


def test_csv_schema_inference(spark, sf001):
    import csv

    feed = pd.read_parquet(f"{sf001}/car_feed_lines.parquet")
    rows = feed[(feed.format == "csv") & (feed.line_no > 1)].payload
    columns = [[] for _ in range(4)]
    for line in rows:
        for i, v in enumerate(next(csv.reader([line]))[:4]):
            if v != "":
                columns[i].append(v)

    def kind(values):
        if not values:
            return "string"
        if all(re.fullmatch(r"[+-]?[0-9]+", v) and -(2**31) <= int(v) < 2**31 for v in values):
            return "int"
        if all(re.fullmatch(r"[+-]?[0-9]+", v) and -(2**63) <= int(v) < 2**63 for v in values):
            return "bigint"
        if all(re.fullmatch(r"[+-]?(([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?|NaN|Infinity)", v) for v in values):
            return "double"
        return "string"

    got = cars.csv_schema_inference(spark, sf001).toPandas()
    assert got.column.tolist() == ["car_model", "year_of_manufacture", "price", "fuel"]
    assert got.inferred_type.tolist() == [kind(v) for v in columns]


class _Cards(HTMLParser):
    """Minimal extraction of table rows and card items, written separately for the test."""

    def __init__(self):
        super().__init__()
        self.tables, self.cards, self.stack, self.cur = [], [], [], None
        self.depth = 0

    def handle_starttag(self, tag, attrs):
        a = dict(attrs)
        if tag == "table":
            self.tables.append([])
        elif tag in ("thead", "tbody") and self.tables:
            self.tables[-1].append([])
        elif tag == "tr" and self.tables:
            if not self.tables[-1]:
                self.tables[-1].append([])
            self.tables[-1][-1].append([])
        elif tag in ("th", "td") and self.tables:
            self.cur = [tag, ""]
            self.tables[-1][-1][-1].append(self.cur)
        elif tag == "div":
            self.stack.append("card-body" in (a.get("class") or "").split())
            if self.stack[-1]:
                self.cards.append([])
        elif tag == "li" and any(self.stack):
            self.cur = [a.get("class"), ""]
            self.cards[-1].append(self.cur)

    def handle_endtag(self, tag):
        if tag in ("th", "td", "li"):
            self.cur = None
        elif tag == "div" and self.stack:
            self.stack.pop()

    def handle_data(self, data):
        if self.cur is not None and self.lasttag not in ("script",):
            self.cur[1] += data


@pytest.mark.parametrize("job", [heart_models.logistic_regression, heart_models.linear_svm])
def test_holdout_models_beat_the_majority(spark, sf001, job):
    p = job(spark, sf001).toPandas()
    majority = max(p.target.mean(), 1 - p.target.mean())
    assert (p.prediction == p.target).mean() >= majority + 0.05
