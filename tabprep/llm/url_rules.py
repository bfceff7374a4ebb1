"""Allow and block URLs by host and path rules, with hashed expressions and an equi-join."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabprep.session import load_table

#: Host, path and verdict of the site rules used for page tables.
SITE_RULES = [
    ("org", "/", "allow"),
    ("example.org", "/es/", "block"),
    ("example.org", "/en/1", "block"),
    ("com", "/fr/", "allow"),
    ("com", "/de/", "block"),
]


def judge_urls(pages: DataFrame, rules: DataFrame, url_column: str = "url", default: str = "allow") -> DataFrame:
    """``pages`` with ``host, path, rule, verdict``.

    ``rules`` has ``host, path, verdict``.  A rule fits its host and all subdomains, for paths
    that start with its path; the longest rule wins, a block before an allow of equal length.
    Without a fitting rule the verdict is ``default``.

    Each distinct host and path is expanded into all its host suffixes and the path prefixes
    of the lengths that rules have (at most as many as a path has characters).  The first 32
    bits of the expressions' SHA-256 are joined with those of the rules; the full digests
    then confirm.  Null urls and those without ``://`` have an empty host and path.  Repeated
    rows are judged alike; columns with the new names are replaced.
    """
    url = F.coalesce(F.col(f"`{url_column}`"), F.lit(""))
    rest = F.when(F.instr(url, "://") > 0, F.expr("substring(_url, instr(_url, '://') + 3)")).otherwise(F.lit(""))
    pages = pages.drop("host", "path", "rule", "verdict").withColumn("_url", url).withColumn("_rest", rest).drop("_url")
    host = F.regexp_extract("_rest", r"^([^/?#]*)", 1)
    pages = pages.withColumns({"host": F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), "path": F.regexp_extract("_rest", r"^[^/?#]*([^?#]*)", 1)}).drop("_rest")
    digest = lambda host, path: F.sha2(F.concat(host, path), 256)
    known = rules.select(F.concat("host", "path").alias("rule"), "verdict", F.length("path").alias("path_length"), digest(F.col("host"), F.col("path")).alias("rule_digest"))
    known = known.groupBy("rule", "rule_digest", "path_length").agg(F.max("verdict").alias("verdict"))  # "block" sorts after "allow"
    lengths = [r[0] for r in known.select("path_length").distinct().collect()]  # bounded by the longest path
    labels = F.split("host", r"\.", -1)
    suffixes = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    prefixes = F.filter(F.array(*map(F.lit, lengths)) if lengths else F.array().cast("array<int>"), lambda n: n <= F.length("path"))
    places = pages.select("host", "path").distinct().withColumn("suffix", F.explode(suffixes)).withColumn("n", F.explode(prefixes))
    places = places.select("host", "path", digest(F.col("suffix"), F.expr("substring(path, 1, n)")).alias("digest"))
    hits = places.withColumn("short", F.substring("digest", 1, 8)).join(known.withColumn("short", F.substring("rule_digest", 1, 8)), "short").where("digest = rule_digest")
    best = hits.groupBy("host", "path").agg(F.max(F.struct(F.length("rule").alias("n"), "path_length", "verdict", "rule")).alias("best"))
    best = best.select("host", "path", "best.rule", "best.verdict")
    return pages.join(best, ["host", "path"], "left").withColumn("verdict", F.coalesce("verdict", F.lit(default)))


def url_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per page: host and path of its URL, the site rule that fits, and the verdict."""
    rules = spark.sql("SELECT * FROM VALUES " + ", ".join(map(str, SITE_RULES)) + " AS rules(host, path, verdict)")
    return judge_urls(load_table(spark, sf_dir, "pages").select("page_id", "url"), rules).select("page_id", "host", "path", "rule", "verdict")
