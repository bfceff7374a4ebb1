"""File readers and sinks: the line tables written out as real files read back the same."""

import os

from pyspark.sql import functions as F

from tabprep.sources import files, lines


def _write_lines(df, folder, name):
    """Write the ``payload``/``value`` lines of one file as a text file called ``name``."""
    tmp = os.path.join(folder, "_tmp_" + name)
    df.coalesce(1).write.text(tmp)
    part = next(p for p in os.listdir(tmp) if p.startswith("part-"))
    os.replace(os.path.join(tmp, part), os.path.join(folder, name))


def test_listing_files_read_like_the_line_parser(spark, sf001, tmp_path):
    feed = spark.read.parquet(f"{sf001}/car_feed_lines.parquet")
    folder = str(tmp_path / "listings")
    os.makedirs(folder)
    for r in feed.select("file_name").distinct().collect():
        one = feed.where(F.col("file_name") == r.file_name).orderBy("line_no").select(F.col("payload").alias("value"))
        _write_lines(one, folder, r.file_name)
    from_files = files.read_listing_folder(spark, folder)
    good = lines.car_records(feed)
    # Records that are complete in every format agree field by field.
    cols = ["format", "file_name", "car_model", "year_of_manufacture", "price", "fuel"]
    complete = good.where(F.col("car_model").isNotNull() & F.col("price").isNotNull() & F.col("year_of_manufacture").isNotNull() & F.col("fuel").isNotNull())
    assert complete.select(cols).exceptAll(from_files.select(cols)).count() == 0


def test_census_files_and_sinks(spark, sf001, tmp_path):
    census = spark.read.parquet(f"{sf001}/census_lines.parquet")
    folder = str(tmp_path / "census")
    os.makedirs(folder)
    _write_lines(census.orderBy("line_id").select("value"), folder, "census.data")
    from_files = files.read_census_files(spark, os.path.join(folder, "*.data"))
    parsed = lines.census_truncate_floats(lines.census_fields(census))
    names = [n for n, _ in lines.CENSUS_FIELDS]
    complete_files = from_files.dropna()
    complete_lines = parsed.select(names).dropna()
    assert complete_files.exceptAll(complete_lines).count() == 0
    assert complete_lines.exceptAll(complete_files).count() == 0
    out = files.write_csv_and_read_back(complete_lines.limit(50), str(tmp_path / "csv"))
    assert out.count() == 50 and out.columns == names
    text = files.write_text_lines(complete_lines.limit(5), str(tmp_path / "txt"), "(%s, %d)", "education", "age")
    assert text.count() == 5
    sizes = files.partition_sizes(complete_lines, 8).collect()
    assert sum(r.rows for r in sizes) == complete_lines.count()
    lines_back = files.read_text_lines(spark, os.path.join(folder, "census.data"))
    assert lines_back.count() == census.count()


def test_csv_round_trip_keeps_every_text(spark, tmp_path):
    # Made-up values: padding, empty text, quotes, backslashes, line breaks and NULL.
    texts = [" padded ", "", None, 'say "hi"', '"', "back\\slash\\", "two\nlines", "a,b", "\\N", "tab\t"]
    df = spark.createDataFrame([(str(k), t) for k, t in enumerate(texts)], "k string, v string")
    back = files.write_csv_and_read_back(df, str(tmp_path / "faithful"))
    assert sorted(map(tuple, back.collect())) == sorted(map(tuple, df.collect()))
