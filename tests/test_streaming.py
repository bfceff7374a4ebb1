"""File-stream jobs: results equal the batch result, also across a stop and restart."""

import os
import time

from pyspark.sql import functions as F

from tabprep.plans.words import token_counts
from tabprep.streaming import jobs


def _land(spark, df, folder, name, index):
    """Write ``df`` as a single Parquet file ``folder/<index>-<name>.parquet``."""
    tmp = os.path.join(os.path.dirname(folder), "staging", f"{index}-{name}")
    df.coalesce(1).write.parquet(tmp)
    part = next(p for p in os.listdir(tmp) if p.endswith(".parquet"))
    target = os.path.join(folder, f"{index:03d}-{name}.parquet")
    os.replace(os.path.join(tmp, part), target)
    stamp = time.time() - 100 + index
    os.utime(target, (stamp, stamp))


def test_leg_ingest_resumes_without_loss_or_repeats(spark, sf001, tmp_path):
    legs = spark.read.parquet(f"{sf001}/flight_legs.parquet")
    files = sorted(r[0] for r in legs.select("source_file").distinct().collect())
    landing = tmp_path / "landing"
    landing.mkdir()
    table, ckpt = str(tmp_path / "table"), str(tmp_path / "ckpt")
    _land(spark, legs.where(F.col("source_file") == files[0]), str(landing), files[0], 0)
    first = jobs.distinct_legs(spark, str(landing), legs.schema, table, ckpt).count()
    for i, name in enumerate(files[1:], start=1):
        _land(spark, legs.where(F.col("source_file") == name), str(landing), name, i)
    final = jobs.distinct_legs(spark, str(landing), legs.schema, table, ckpt)
    again = jobs.distinct_legs(spark, str(landing), legs.schema, table, ckpt)
    keys = [c for c in legs.columns if c != "source_file"]
    expected = legs.groupBy(*keys).agg(F.min("source_file").alias("source_file"))
    assert first <= final.count() == again.count() == expected.count()
    assert final.select(legs.columns).exceptAll(expected.select(legs.columns)).count() == 0


def test_carrier_delays_and_word_counts_match_batch(spark, sf001, tmp_path):
    legs = spark.read.parquet(f"{sf001}/flight_legs.parquet")
    landing = tmp_path / "legs"
    landing.mkdir()
    for i, name in enumerate(sorted(r[0] for r in legs.select("source_file").distinct().collect())):
        _land(spark, legs.where(F.col("source_file") == name), str(landing), name, i)
    got = jobs.carrier_month_delays(spark, str(landing), legs.schema, str(tmp_path / "t1"), str(tmp_path / "c1"))
    keys = [c for c in legs.columns if c != "source_file"]
    distinct = legs.dropDuplicates(keys)
    expected = distinct.groupBy("Reporting_Airline", "Month").agg(
        F.count(F.lit(1)).alias("legs"),
        F.sum(F.when(F.col("Cancelled") == 1, 1).otherwise(0)).cast("long").alias("cancelled"),
        F.avg("ArrDelay").alias("mean_arr_delay"),
    )
    g = {(r.Reporting_Airline, r.Month): r for r in got.collect()}
    e = {(r.Reporting_Airline, r.Month): r for r in expected.collect()}
    assert g.keys() == e.keys()
    for k in e:
        assert (g[k].legs, g[k].cancelled) == (e[k].legs, e[k].cancelled)
        assert abs(g[k].mean_arr_delay - e[k].mean_arr_delay) < 1e-9

    corpus = spark.read.parquet(f"{sf001}/corpus_lines.parquet")
    half = corpus.where("line_no % 2 = 0")
    other = corpus.where("line_no % 2 = 1")
    words_in = tmp_path / "words"
    words_in.mkdir()
    _land(spark, half, str(words_in), "a", 0)
    jobs.word_counts(spark, str(words_in), corpus.schema, str(tmp_path / "t2"), str(tmp_path / "c2"))
    _land(spark, other, str(words_in), "b", 1)
    streamed = jobs.word_counts(spark, str(words_in), corpus.schema, str(tmp_path / "t2"), str(tmp_path / "c2"))
    batch = token_counts(corpus)
    assert streamed.exceptAll(batch).count() == 0 and batch.exceptAll(streamed).count() == 0


def test_many_small_files_take_few_batches(spark, tmp_path):
    lines = spark.createDataFrame([(f"w{i % 3} x",) for i in range(12)], "value string")
    landing = tmp_path / "many"
    landing.mkdir()
    for i in range(12):
        _land(spark, lines.limit(i + 1), str(landing), "f", i)
    got = jobs.word_counts(spark, str(landing), lines.schema, str(tmp_path / "t"), str(tmp_path / "c"))
    assert {r["word"]: r["count"] for r in got.collect()}["x"] == 78
    assert len([p for p in os.listdir(tmp_path / "c" / "commits") if p.isdigit()]) == 1


def test_a_large_backlog_takes_more_batches(spark, tmp_path, monkeypatch):
    lines = spark.createDataFrame([(f"w{i % 3} x",) for i in range(12)], "value string")
    landing = tmp_path / "backlog"
    landing.mkdir()
    for i in range(6):
        _land(spark, lines, str(landing), "f", i)
    two_files = 2 * max(p.stat().st_size for p in landing.iterdir())
    monkeypatch.setattr(jobs, "TASK_BYTES", two_files // int(spark.conf.get("spark.sql.shuffle.partitions")) + 1)
    got = jobs.word_counts(spark, str(landing), lines.schema, str(tmp_path / "t"), str(tmp_path / "c"))
    assert {r["word"]: r["count"] for r in got.collect()} == {"x": 72, "w0": 24, "w1": 24, "w2": 24}
    assert len([p for p in os.listdir(tmp_path / "c" / "commits") if p.isdigit()]) == 3
