"""Group near-duplicate documents: MinHash tables keyed by pairs of small hash collections."""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, LongType, StructField, StructType
from pyspark.sql.window import Window

from tabprep.llm import spans as S
from tabprep.llm.components import components
from tabprep.llm.staging import Stages
from tabprep.session import load_table

#: Collections of minhashes, and minhashes in each: 24 minhashes give 66 tables keyed by 4.
COLLECTIONS, EACH = 12, 2
#: Up to this many documents, all pairs of a bucket are compared.
SMALL_BUCKET = 32
#: Crowded buckets in which a set is compared with the leader.
HOMES = 16
#: Bits of a set's parity map, in words of 64.
PARITY_WORDS = 32
_KEYS = np.random.default_rng(7).integers(1, 2**63, COLLECTIONS * EACH, np.uint64)[:, None]


def _shingle_sets(data: np.ndarray, offsets: np.ndarray, size: int):
    """Sorted distinct identifiers of the ``size``-word shingles of each row, ASCII letters lower-cased."""
    data = S.LOWER[data]
    starts, ends, borders = S.words(data, offsets)
    ids = S.word_ids(data, starts, ends)
    grams = S.gram_ids(ids, size)
    for a, b in zip(borders[:-1], borders[1:]):
        if b - a >= size:
            yield np.unique(grams[a : b - size + 1])
        elif b > a:  # too short for a shingle: the whole sequence is one
            whole = np.full(1, b - a, np.uint64)
            for k in range(a, b):
                whole = S.pair(whole, ids[k : k + 1])
            yield whole
        else:
            yield ids[:0]


def _signatures(size: int):
    def run(batches):
        for batch in batches:
            for row0, data, offsets in S.slices(batch.column("text")):
                n, content, hashes = [], [], []
                for grams in _shingle_sets(data, offsets, size):
                    n.append(len(grams))
                    content.append(int(S.pair(grams, grams).sum(dtype=np.uint64)))
                    if len(grams):
                        mixed = (grams ^ _KEYS) * np.uint64(0x9E3779B97F4A7C15)
                        hashes.append((mixed ^ (mixed >> np.uint64(32))).min(axis=1).reshape(COLLECTIONS, EACH))
                    else:
                        hashes.append(np.zeros((COLLECTIONS, EACH), np.uint64))
                groups = np.stack(hashes)
                groups = S.pair(groups[:, :, 0], groups[:, :, 1]).view(np.int64)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("id").slice(row0, len(n)), batch.column("text_key").slice(row0, len(n)), pa.array(n, pa.int64()), pa.array(np.array(content, np.uint64).view(np.int64)),
                     pa.ListArray.from_arrays(pa.array(np.arange(0, groups.size + 1, COLLECTIONS, dtype=np.int32)), pa.array(groups.ravel()))],
                    ["id", "text_key", "n_shingles", "content", "groups"],
                )

    return run


def _parity(grams: np.ndarray) -> np.ndarray:
    """For each bit whether an odd number of the shingles fall there."""
    bits = 64 * PARITY_WORDS
    return np.packbits(np.bincount((grams >> np.uint64(40)).astype(np.int64) % bits, minlength=bits) & 1).view(np.int64)


def _full_sets(size: int):
    def run(batches):
        for batch in batches:
            for row0, data, offsets in S.slices(batch.column("text")):
                sets = list(_shingle_sets(data, offsets, size))
                columns = [pa.array([x.tobytes() for x in sets], pa.binary()), pa.array([_parity(x) for x in sets], pa.list_(pa.int64()))]
                yield pa.RecordBatch.from_arrays([batch.column("content").slice(row0, len(sets)), *columns], ["content", "shingles", "parity"])

    return run


def _similar(percent: int):
    def run(batches):
        for batch in batches:
            keep = []
            for a, b in zip(*(batch.column(c) for c in ("set_a", "set_b"))):
                a, b = (np.frombuffer(x.as_buffer(), np.uint64) for x in (a, b))
                both = np.concatenate([a, b])
                both.sort(kind="stable")
                common = int((both[1:] == both[:-1]).sum())
                keep.append(100 * common >= percent * (len(both) - common))
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    return run


def _shingle_rows(batches):
    for batch in batches:
        grams = [np.frombuffer(x.as_buffer(), np.int64) for x in batch.column("shingles")]
        if grams:
            owner = pa.array(np.repeat(np.arange(len(grams)), [len(x) for x in grams]))
            yield pa.RecordBatch.from_arrays([batch.column("content").take(owner), pa.array(np.concatenate(grams))], ["content", "shingle"])


def _keyed(nodes: DataFrame) -> DataFrame:
    """A row for each set and each pair of collections, with the key of its bucket."""
    choices = F.array(*(F.array(*map(F.lit, c)) for c in combinations(range(COLLECTIONS), 2)))
    key = F.transform(choices, lambda c: F.xxhash64(c, F.transform(c, lambda i: F.col("groups")[i])))
    return nodes.select("content", "n_shingles", F.explode(key).alias("bucket"))


def _shared_buckets(keyed: DataFrame) -> DataFrame:
    """``keyed`` with the number of sets in the bucket; buckets of one set are left out."""
    return keyed.join(keyed.groupBy("bucket").agg(F.count(F.lit(1)).alias("size")).where("size > 1"), "bucket")


def _pairs_within(members: DataFrame) -> DataFrame:
    small = members.where(F.col("size") <= SMALL_BUCKET)
    a, b = (small.select("bucket", F.col("content").alias(x), F.col("n_shingles").alias(f"n_{x}")) for x in "ab")
    return a.join(b, "bucket").where("a < b").drop("bucket")


def _pairs_with_leaders(crowded: DataFrame) -> DataFrame:
    """Each set of the crowded buckets beside the leaders of its fullest ones, HOMES at most.

    A bucket's leader is the set with the most company in all its crowded buckets: the original
    of a family of variants, which most of them resemble.
    """
    fullest = F.slice(F.sort_array(F.collect_list(F.struct("size", "bucket")), asc=False), 1, HOMES)
    homes = crowded.groupBy("content").agg(F.sum("size").alias("company"), F.first("n_shingles").alias("n_a"), fullest.alias("homes"))
    homes = homes.select("company", F.col("content").alias("a"), "n_a", F.explode("homes.bucket").alias("home"))
    leaders = homes.groupBy("home").agg(F.max(F.struct("company", "a", "n_a")).alias("l")).select("home", F.col("l.a").alias("b"), F.col("l.n_a").alias("n_b"))
    return homes.drop("company").join(leaders, "home").where("a != b").drop("home")


def _near_links(members: DataFrame, sets: DataFrame, percent: int, stages: Stages) -> tuple[DataFrame, DataFrame]:
    """Links between sets that share a bucket, and the contents of the sets in crowded buckets.

    In a bucket of up to SMALL_BUCKET sets, every pair is compared; in a crowded one, each set
    is compared with its leader.  What these pairs leave apart is for ``_pairs_across`` to settle.
    """
    crowded = members.where(F.col("size") > SMALL_BUCKET)
    links = stages.keep(_links(_pairs_within(members).unionByName(_pairs_with_leaders(crowded)), sets, percent, stages), "links")
    return links, stages.keep(crowded.select("content").distinct(), "crowded")


def _early_shingles(shingles: DataFrame, roots: DataFrame, nodes: DataFrame, sets: DataFrame, percent: int, stages: Stages) -> DataFrame:
    """The shingles by which crowded sets of different groups can be found to be similar.

    Sets of different groups have only *mixed* shingles in common, those of several groups, so
    a set with too few of them is settled.  In one order for all sets, rare shingles first, the
    first shingle that two similar sets share stands so early in both that enough others can
    follow it (``left``, with itself).
    """
    owned = shingles.join(roots.withColumnRenamed("node", "content"), "content", "left").select("content", "shingle", F.coalesce("root", "content").alias("group"))
    mixed = owned.groupBy("shingle").agg(F.count(F.lit(1)).alias("documents"), F.min("group").alias("low"), F.max("group").alias("high")).where("low < high")
    mixed = stages.keep(owned.join(mixed.select("shingle", "documents"), "shingle").drop("group"), "mixed")
    enough = mixed.groupBy("content").agg(F.count(F.lit(1)).alias("n_mixed")).join(nodes.select("content", "n_shingles"), "content").where(f"100 * n_mixed >= {percent} * n_shingles").join(sets.select("content", "parity"), "content")
    place = F.row_number().over(Window.partitionBy("content").orderBy("documents", "shingle"))
    early = mixed.join(enough, "content").withColumn("place", place).where(f"100 * (n_mixed - place + 1) >= {percent} * n_shingles")
    return stages.keep(early.select("shingle", "content", "n_shingles", "parity", (F.col("n_mixed") - F.col("place") + 1).alias("left")), "early")


def _pairs_across(early: DataFrame, roots: DataFrame, percent: int, leaders_only: bool) -> DataFrame:
    """Pairs of sets in different groups that share an early shingle, with every pair that is similar enough.

    Of each shingle's largest group, sets are paired only with those of other groups: a group
    that holds together adds no pairs.  With ``leaders_only``, one set of the largest group
    stands for all, which joins most groups before their sets are compared one by one.

    A parity map tells for each bit whether an odd number of the set's shingles fall there.
    Two maps differ in no more bits than their sets in shingles, so a look at the maps ends most
    pairs of a family just below the limit, before their sets are fetched.
    """
    early = early.join(roots.withColumnRenamed("node", "content"), "content", "left").withColumn("group", F.coalesce("root", "content")).drop("root")
    groups = early.groupBy("shingle", "group").agg(F.count(F.lit(1)).alias("n"), F.max(F.struct("left", "content", "n_shingles", "parity", "group")).alias("leader"))
    largest = groups.groupBy("shingle").agg(F.max(F.struct("n", "group", "leader")).alias("l"), F.count(F.lit(1)).alias("groups")).where("groups > 1").select("shingle", F.col("l.group").alias("largest"), "l.leader")
    side = lambda df, x: df.select("shingle", F.col("content").alias(x), *(F.col(c).alias(f"{n}_{x}") for c, n in (("n_shingles", "n"), ("group", "group"), ("left", "left"), ("parity", "parity"))))
    others = side(early, "a").join(largest.select("shingle", "largest"), "shingle").where("group_a != largest")
    partners = side(largest.select("shingle", "leader.*") if leaders_only else early, "b")
    enough_left = f"{100 + percent} * least(left_a, left_b) >= {percent} * (n_a + n_b)"  # as many as similar sets of these sizes share
    differ = " + ".join(f"bit_count(parity_a[{k}] ^ parity_b[{k}])" for k in range(PARITY_WORDS))  # no more than the shingles that only one of them has
    near = f"{100 + percent} * ({differ}) <= {100 - percent} * (n_a + n_b)"
    return others.join(partners, "shingle").where("group_a != group_b").where(enough_left).where(near).select("a", "n_a", "b", "n_b")


def _links(pairs: DataFrame, sets: DataFrame, percent: int, stages: Stages) -> DataFrame:
    """The pairs ``a, b`` whose full sets are similar enough."""
    pairs = pairs.where(f"100 * least(n_a, n_b) >= {percent} * greatest(n_a, n_b)")
    pairs = stages.keep(pairs.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct(), "pairs")
    compared = pairs.join(sets.select(F.col("content").alias("a"), F.col("shingles").alias("set_a")), "a").join(sets.select(F.col("content").alias("b"), F.col("shingles").alias("set_b")), "b")
    return compared.mapInArrow(_similar(percent), "a long, b long")


def _join_groups(roots: DataFrame, links: DataFrame, stages: Stages) -> DataFrame:
    """``roots`` after ``links`` between sets of different groups."""
    for end in "ab":  # links between groups, named by their roots
        links = links.join(roots.select(F.col("node").alias(end), "root"), end, "left").withColumn(end, F.coalesce("root", end)).drop("root")
    joined = stages.keep(components(links, stages), "joined-roots").select(F.col("node").alias("root"), F.col("root").alias("joined"))
    known = roots.unionByName(joined.select(F.col("root").alias("node"), "root")).distinct()
    return stages.keep(known.join(joined, "root", "left").select("node", F.coalesce("joined", "root").alias("root")), "roots")


def _groups(nodes: DataFrame, members: DataFrame, sets: DataFrame, percent: int, stages: Stages) -> DataFrame:
    """``node, root`` for each set that is linked to another."""
    links, crowded = _near_links(members, sets, percent, stages)
    roots = stages.keep(components(links, stages), "roots")
    shingles = stages.keep(sets.join(crowded, "content").mapInArrow(_shingle_rows, "content long, shingle long"), "shingles")
    early = _early_shingles(shingles, roots, nodes, sets, percent, stages)
    for leaders_only in (True, False):
        roots = _join_groups(roots, _links(_pairs_across(early, roots, percent, leaders_only), sets, percent, stages), stages)
    return roots


def near_duplicate_groups(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", percent: int = 85, size: int = 5) -> DataFrame:
    """``docs`` with ``n_shingles`` (long), ``component_id`` and ``kept``.

    Documents whose sets of ``size``-word shingles have a Jaccard similarity of at least
    ``percent`` / 100 are linked; ``component_id`` is the least identifier that links reach
    and ``kept`` tells whether it is the document's own.  Equal sets count as one node, so
    copies add no pairs.  Candidates come from 66 hash tables whose keys combine two of twelve
    collections of two minhashes: 24 minhashes do the work of 264.  A pair at 85 % shares a
    table with probability 0.99999.  Where buckets are crowded, the sets that stay in different
    groups are joined on their rare shingles, which misses none.  Links are confirmed on the
    full sets.

    Documents without words (null, empty, white space only) have no shingles and stay alone.
    A null identifier names no group that also holds others.
    Repeated rows are copies: all carry the same identifier and are kept.  Columns named as
    the new ones are replaced.
    """
    stages = Stages(docs.sparkSession, "near-duplicates")
    text = F.col(f"`{text_column}`").cast("string")
    keyed = docs.select(F.col(f"`{id_column}`").alias("id"), F.hash(text).alias("text_key"), text.alias("text"))
    id_type = docs.schema[id_column].dataType
    schema = StructType([StructField("id", id_type), StructField("text_key", IntegerType()), StructField("n_shingles", LongType()), StructField("content", LongType()), StructField("groups", ArrayType(LongType()))])
    signed = stages.keep(keyed.mapInArrow(_signatures(size), schema), "signatures")
    filled = signed.where("n_shingles > 0")
    nodes = filled.groupBy("content").agg(F.first("n_shingles").alias("n_shingles"), F.first("groups").alias("groups"), F.min(F.struct("id", "text_key")).alias("head"), F.min("id").alias("least_id"))
    nodes = stages.keep(nodes, "nodes")
    members = stages.keep(_shared_buckets(_keyed(nodes)), "members")
    wanted = members.select("content").distinct().join(nodes, "content").select("content", "head.id", "head.text_key").withColumnsRenamed({"id": "_id", "text_key": "_key"})
    texts = keyed.join(wanted, keyed["id"].eqNullSafe(wanted["_id"]) & (keyed["text_key"] == wanted["_key"])).select("content", "text")
    sets = stages.keep(texts.mapInArrow(_full_sets(size), "content long, shingles binary, parity array<bigint>").dropDuplicates(["content"]), "sets")
    roots = _groups(nodes, members, sets, percent, stages)
    found = nodes.join(roots.withColumnRenamed("node", "content"), "content").select("content", "root", "least_id")
    found = stages.keep(found, "found")
    found = found.join(found.groupBy("root").agg(F.min("least_id").alias("component_id")), "root").select("content", "component_id")
    labels = nodes.select("content", F.col("least_id").alias("own")).join(found, "content", "left").select("content", F.coalesce("component_id", "own").alias("component_id"))
    labels = signed.select("id", "text_key", "n_shingles", "content").distinct().join(labels, "content", "left")
    labels = labels.select(F.col("id").alias("_id"), F.col("text_key").alias("_key"), "n_shingles", F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("id")).alias("component_id"))
    left = docs.drop("n_shingles", "component_id", "kept").withColumn("_own", F.hash(text))
    own = left[f"`{id_column}`"]
    out = left.join(labels, own.eqNullSafe(labels["_id"]) & (left["_own"] == labels["_key"]), "left")
    return out.withColumn("kept", own.eqNullSafe(F.col("component_id"))).drop("_own", "_id", "_key")


def near_duplicate_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per document: size of its shingle set, its near-duplicate group, and whether it represents the group."""
    docs = load_table(spark, sf_dir, "documents").select("doc_id", "text")
    return near_duplicate_groups(docs).select("doc_id", "n_shingles", "component_id", "kept")
