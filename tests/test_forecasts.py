"""Predictions of rows that a model never saw, and comparisons over time, with their laws and expected quality."""

import datetime

import pytest
from pyspark.sql import functions as F

from tabprep.operators import evaluation
from tabprep.operators.encoding import MeanCodes, content_part
from tabprep.operators.relational import current_and_previous
from tabprep.plans import cars, census, flight_models, heart_models


def test_mean_codes_leave_out_the_own_part(spark):
    rows = [("a", 0, 1.0), ("a", 0, 1.0), ("a", 1, 0.0), ("b", 1, 0.0), (None, 0, 1.0), ("c", 0, None)]
    train = spark.createDataFrame(rows, "k string, part int, y double")
    codes = MeanCodes(train, ["k"], "y", "part", 2, strength=1.0)
    mean = 3 / 5
    expected = {"a": (2 + mean) / 4, "b": mean / 2, "c": mean, None: mean, "new": mean}
    unseen = spark.createDataFrame([(k,) for k in expected], "k string")
    assert {r.k: r.k_code for r in codes.encode(unseen).collect()} == pytest.approx(expected)
    own = {(r.k, r.part): r.k_code for r in codes.encode(train, leave_out_part=True).collect()}
    assert own["a", 0] == 0 and own["a", 1] == pytest.approx((2 + 1) / 3) and own["b", 1] == 1  # overall means 0 and 1 without the own part


def test_parts_keep_copies_together(spark):
    df = spark.range(2000).select((F.col("id") % 1000).alias("a"), F.when(F.col("id") % 2 == 0, F.col("id") % 1000).alias("b"))
    sizes = df.withColumn("part", content_part(["a", "b"], 3, 1)).groupBy("a").agg(F.count_distinct("part").alias("n"), F.min("part").alias("part"))
    assert sizes.where("n > 1").count() == 0
    assert all(250 < r["count"] < 420 for r in sizes.groupBy("part").count().collect())


def test_late_arrival_forecast(spark, sf001, tmp_path):
    scored = flight_models.late_arrival_forecast(spark, sf001).persist()
    legs = spark.read.parquet(f"{sf001}/flight_legs.parquet")
    assert scored.count() == legs.where("Month = 7 AND ArrDelay IS NOT NULL").count()
    late, right = scored.agg(F.avg("late"), F.avg((F.col("late") == F.col("prediction")).cast("int"))).first()
    assert right >= max(late, 1 - late) + 0.05
    assert evaluation.grouped_roc_auc(scored, "late", "probability").first()["auc"] > 0.85
    # What becomes known after departure changes no probability.
    later = {c: F.when(F.col("Month") == 1, F.col(c)).otherwise(F.lit(7.0)) for c in ("TaxiOut", "AirTime", "ArrTime", "CarrierDelay", "ActualElapsedTime")}
    later["ArrDelay"] = F.when((F.col("Month") == 1) | F.col("ArrDelay").isNull(), F.col("ArrDelay")).otherwise(-F.col("ArrDelay"))
    legs.withColumns(later).write.parquet(str(tmp_path / "flight_legs.parquet"))
    key = ["Reporting_Airline", "Flight_Number_Reporting_Airline", "DayofMonth", "Origin", "Dest", "CRSDepTime", F.round("probability", 6)]
    again = flight_models.late_arrival_forecast(spark, str(tmp_path))
    assert scored.select(*key).exceptAll(again.select(*key)).count() == 0


def test_used_car_prices(spark, sf001):
    priced = cars.price_check(spark, sf001).toPandas()
    listed = cars.records(spark, sf001).where("car_model IS NOT NULL AND year_of_manufacture IS NOT NULL AND price > 0").count()
    assert len(priced) == listed and priced.line_id.is_unique and (priced.predicted_price > 0).all()
    error = (priced.price - priced.predicted_price).abs() / priced.price
    plain = (priced.price - priced.price.median()).abs() / priced.price
    assert error.median() <= plain.median() / 2
    copies = priced.groupby(["car_model", "year_of_manufacture", "price", "fuel"], dropna=False).predicted_price.nunique()
    assert copies.max() == 1  # copies are priced by the same model


def test_census_income_bias(spark, sf001):
    got = census.income_bias(spark, sf001).toPandas().set_index("marital_status")
    every = got[got.index.isna()].iloc[0]
    assert every["lines"] == got[got.index.notna()]["lines"].sum()
    assert every.auc > 0.65 and abs(every.predicted_share - every.actual_share) < 0.03


def test_current_and_previous(spark):
    rows = [("x", 1, "a"), ("x", 3, "c"), ("x", 2, "b"), ("y", 5, "e"), (None, 1, "n"), (None, 2, None)]
    got = current_and_previous(spark.createDataFrame(rows, "k string, t int, v string"), ["k"], ["t"]).collect()
    assert {r.k: (r.current.v, r.previous and r.previous.v) for r in got} == {"x": ("c", "b"), "y": ("e", None), None: (None, "n")}


def test_feature_importance(spark, sf001):
    got = heart_models.feature_importance(spark, sf001).toPandas()
    assert sorted(got.feature) == sorted(heart_models.FEATURES) and got.accuracy.nunique() == 1
    share = spark.read.parquet(f"{sf001}/heart_exams.parquet").agg(F.avg("target")).first()[0]
    assert 1 >= got.accuracy[0] >= max(share, 1 - share) + 0.05
    assert got.importance.max() > 0.02 and got.importance.min() > -0.05
