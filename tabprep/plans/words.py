"""Word counts over text lines: tokens split on the single space character, kept as
written (case, punctuation, empty tokens), and a threshold on the count."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabprep.functions import split_on_space
from tabprep.session import load_table, new_run_dir


def token_counts(lines: DataFrame, value: str = "value", min_count: int = 3) -> DataFrame:
    """(word, count) of every token occurring at least ``min_count`` times.

    ``groupBy().count()`` combines counts map-side, so a very frequent token is reduced
    in every task before the shuffle.
    """
    tokens = lines.select(F.explode(split_on_space(value)).alias("word"))
    return tokens.groupBy("word").agg(F.count(F.lit(1)).alias("count")).where(F.col("count") >= min_count)


def word_count_threshold(spark, data_dir, min_count: int = 3, out_dir: str | None = None):
    """Thresholded word counts of the corpus lines, staged once as Parquet and written as
    one '(word, count)' text line per word; returns the staged counts."""
    out_dir = out_dir or new_run_dir(spark, "word_count")
    counts = token_counts(load_table(spark, data_dir, "corpus_lines"), min_count=min_count)
    counts.write.mode("errorifexists").parquet(f"{out_dir}/counts")
    staged = spark.read.parquet(f"{out_dir}/counts")
    staged.select(F.format_string("('%s', %d)", "word", "count").alias("value")).write.mode("errorifexists").text(
        f"{out_dir}/text"
    )
    return staged


WORD_COUNT_THRESHOLD_SQL = """
SELECT word, count(*) AS count FROM (SELECT unnest(string_split(value, ' ')) AS word FROM corpus_lines)
GROUP BY word HAVING count(*) >= 3
"""
