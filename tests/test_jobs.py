"""Job-level properties at a small scale, and every job on the odd tables."""

import math

import pytest

from tabprep.plans import cars, census, flights, heart, words


def test_row_ids_follow_the_order(spark, sf001):
    ids = flights.row_ids(spark, sf001).toPandas().sort_values("row_id")
    assert ids.row_id.tolist() == list(range(len(ids)))
    keys = list(zip(*[ids[c].fillna("").tolist() if ids[c].dtype == object else ids[c].tolist() for c in flights.ROW_ORDER]))
    assert keys == sorted(keys)


def test_perturbation_noise_statistics(spark, sf001):
    pdf = heart.feature_perturbation(spark, sf001).toPandas()
    for c, g in pdf.dropna(subset=["original"]).groupby("column"):
        e = g.perturbed - g.original
        m = len(e)
        assert abs(e.mean()) <= 4 * 1.2 / math.sqrt(m)
        assert abs((e.abs() > 2.352).mean() - 0.05) <= 4 * math.sqrt(0.0475 / m)
    assert pdf[pdf.original.isna()].perturbed.isna().all()


def test_word_count_writes_text(spark, sf001):
    counts = words.word_count_threshold(spark, sf001)
    assert counts.where("count < 3").count() == 0
    assert counts.count() > 0


def test_bad_lines_and_records_partition_the_feed(spark, sf001):
    feed = spark.read.parquet(f"{sf001}/car_feed_lines.parquet")
    good = cars.records(spark, sf001).count()
    bad = cars.bad_lines(spark, sf001).count()
    structure = feed.where("(format = 'csv' AND line_no = 1) OR (format = 'xml' AND payload NOT LIKE '%<row>%')").count()
    assert good + bad + structure == feed.count()
    etl = cars.feed_etl(spark, sf001).toPandas()
    assert not etl.car_model.duplicated().any()
    assert ((etl.price.dropna() * 100).round(6) % 1 == 0).all()
    inferred = cars.csv_schema_inference(spark, sf001).toPandas()
    assert inferred.position.tolist() == [1, 2, 3, 4]


def test_census_etl_round_trip(spark, sf001):
    out = census.typed_etl(spark, sf001)
    assert out.where("marital_status IS NULL AND marital_status_statistics IS NOT NULL").count() >= 1
