"""Mix sources to target weights: capped water-filling, then seeded repetitions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tabprep.llm.staging import Stages
from tabprep.operators.relational import dense_row_ids
from tabprep.session import load_table

_WORD = r"[^\x20\x09-\x0D]+"
#: A document's place in its source's random order has LEVELS * BITS bits, and a cut is found BITS at a time.
BITS, LEVELS = 12, 3


def count_words(text: Column) -> Column:
    """Runs of characters other than ASCII white space; a null has none."""
    return F.coalesce(F.regexp_count(text, F.lit(_WORD)), F.lit(0)).cast("long")


def weights_in_order(docs: DataFrame, source_column: str, cycle: tuple[float, ...]) -> DataFrame:
    """``source, weight`` for each source: the weights of ``cycle`` in turn, by code point, null last."""
    sources = docs.select(F.col(f"`{source_column}`").alias("source")).distinct()
    ranked = dense_row_ids(sources, [F.asc_nulls_last("source")], "rank")
    return ranked.select("source", F.get(F.array(*map(F.lit, cycle)), (F.col("rank") % len(cycle)).cast("int")).cast("double").alias("weight"))


def _level(sources: DataFrame, total: float) -> float:
    """Words for each unit of weight, so that the targets, none above its ``cap``, add up to ``total``.

    Sources that the level fills stay at their caps, and what they leave is shared among the
    others, which raises the level and may fill more of them.  One row comes back each time.
    """
    level = 0.0
    while True:
        full = F.col("weight") * level >= F.col("cap")
        filled, weight = sources.agg(F.sum(F.when(full, F.col("cap"))), F.sum(F.when(~full, F.col("weight")))).first()
        if not weight:
            return float("inf")
        higher = (total - (filled or 0)) / weight
        if higher <= level * (1 + 1e-12):
            return level
        level = higher


def _cuts(places: DataFrame, sources: DataFrame) -> DataFrame:
    """``source, cut, part, at_cut``: where the last repetition of a source ends in its random order.

    Sizes are summed by the leading bits of the places, and only the range that holds the end
    is opened further, so no task sorts a source.  ``part`` of the ``at_cut`` words at the
    place ``cut`` belong to the mix.
    """
    opened = sources.where("part > 0").select("source", "part", F.lit(0).cast("long").alias("cut"))
    for shift in range(BITS * (LEVELS - 1), -1, -BITS):
        inside = places.withColumnRenamed("source", "of").join(opened, F.col("of").eqNullSafe(F.col("source")) & (F.shiftright("place", shift + BITS) == F.col("cut")))
        summed = inside.groupBy("source", "part", F.shiftright("place", shift).alias("cut")).agg(F.sum("size").alias("at_cut"))
        before = F.sum("at_cut").over(Window.partitionBy("source").orderBy("cut")) - F.col("at_cut")
        opened = summed.withColumn("before", before).where("before < part AND part <= before + at_cut").select("source", (F.col("part") - F.col("before")).alias("part"), "cut", "at_cut")
    return opened


def mix_sources(
    docs: DataFrame, weights: DataFrame, id_column: str = "doc_id", size_column: str = "size", source_column: str = "source",
    total: float | None = None, max_epochs: float = 3, seed: int = 0,
) -> DataFrame:
    """``docs`` with ``source_size`` (long), ``target`` (double) and ``taken`` (long), in units of ``size_column``.

    The sources of ``weights`` (``source, weight``) share ``total`` (by default the size of all
    documents) by weight.  No source gives more than ``max_epochs`` times its size: what it
    can't take goes to the others by weight, until none is above, or all are at their limit.

    A source that is taken 2.4 times gives each document twice, and once more the documents
    that come first in a random order, up to the target.  The document at the cut gives a part
    of its words, so a source's ``taken`` add up to its rounded target.  The order depends on
    ``seed``, identifier and size alone, so reruns and other partitionings agree.

    A null source is a source of its own.  Null and negative sizes count as 0, sources without
    a weight get nothing, and repeated rows are documents of their own.  Columns named as the
    new ones are replaced.
    """
    stages = Stages(docs.sparkSession, "mixing")
    new = ["source_size", "target", "taken"]
    size = F.greatest(F.coalesce(F.col(f"`{size_column}`").cast("long"), F.lit(0)), F.lit(0))
    place = F.shiftrightunsigned(F.xxhash64(F.lit(seed), F.col(f"`{id_column}`"), size), 64 - BITS * LEVELS)
    keyed = docs.select(F.struct(*(F.col(f"`{c}`") for c in docs.columns if c not in new)).alias("doc"), F.col(f"`{source_column}`").alias("of"), size.alias("own"), place.alias("place"))
    places = stages.keep(keyed.groupBy(F.col("of").alias("source"), "place").agg(F.sum("own").alias("size")), "places")
    sizes = places.groupBy(F.col("source").alias("of")).agg(F.sum("size").alias("source_size"))
    weight = F.greatest(F.coalesce(F.col("weight").cast("double"), F.lit(0.0)), F.lit(0.0))
    sources = sizes.join(weights, F.col("of").eqNullSafe(F.col("source")), "left").select(F.col("of").alias("source"), "source_size", weight.alias("weight"), (F.col("source_size") * float(max_epochs)).alias("cap"))
    sources = stages.keep(sources, "sources")
    if total is None:
        total = sources.agg(F.sum("source_size")).first()[0] or 0
    target = F.when(F.col("weight") > 0, F.least(F.col("weight") * _level(sources, total), "cap")).otherwise(0.0)
    sources = sources.withColumn("target", target).withColumn("whole", F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0))
    sources = sources.withColumn("part", F.round("target").cast("long") - F.col("whole") * F.col("source_size"))
    cuts = _cuts(places, sources).withColumnRenamed("source", "cut_source")
    plan = stages.keep(sources.drop("part", "weight", "cap").join(cuts, F.col("source").eqNullSafe(F.col("cut_source")), "left").drop("cut_source"), "plan")
    once_more = F.when(F.col("place") < F.col("cut"), F.col("own")).when(F.col("place") == F.col("cut"), F.expr("own * part div at_cut")).otherwise(0)
    mixed = keyed.join(plan, F.col("of").eqNullSafe(F.col("source")))
    return mixed.select("doc.*", "source_size", "target", (F.col("whole") * F.col("own") + once_more).cast("long").alias("taken"))


def repeat_texts(mixed: DataFrame, text_column: str = "text", size_column: str = "size") -> DataFrame:
    """A row for each repetition that ``taken`` asks for, with the text to train on.

    A document taken in part gives its first words in that repetition, joined by spaces.
    ``mixed`` comes from ``mix_sources`` with sizes in words; texts without words give no rows.
    """
    text, size = F.col(f"`{text_column}`"), F.col(f"`{size_column}`")
    rest = (F.col("taken") % size).cast("int")
    part = F.array_join(F.slice(F.filter(F.split(text, r"[\x20\x09-\x0D]+"), lambda w: w != ""), 1, rest), " ")
    texts = F.concat(F.array_repeat(text, F.floor(F.col("taken") / size).cast("int")), F.when(rest > 0, F.array(part)).otherwise(F.array().cast("array<string>")))
    return mixed.where(size > 0).withColumn(text_column, F.explode(texts))


def mixing_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per document: how many of its words a mix of the sources takes, by the weights 5, 2 and 1 in turn."""
    docs = load_table(spark, sf_dir, "documents").select("doc_id", "source", count_words(F.col("text")).alias("size"))
    docs = Stages(spark, "mixing-sizes").keep(docs, "sizes")
    mixed = mix_sources(docs, weights_in_order(docs, "source", (5, 2, 1)))
    return mixed.select("doc_id", "size", "source_size", "target", "taken", "source")
