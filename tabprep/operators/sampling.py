"""Samples and splits that are repeatable for a seed on any partitioning.

Random draws come from ``uniform01`` (a hash of key and seed).  Exact-size selections
find the cut with a histogram of the draws: only the one histogram bucket that holds the
cut is ranked row by row, so no step sorts the whole table into one task.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabprep.functions.random import uniform01
from tabprep.operators.relational import dense_row_ids

_BUCKETS = 4096


def _map_literal(mapping: dict, key_type) -> Column:
    """A map literal from a small dictionary (one entry per class or group of type ``key_type``)."""
    items = []
    for k, v in mapping.items():
        items += [F.lit(k).cast(key_type), F.lit(v)]
    return F.create_map(*items) if items else F.lit(None)


def bernoulli_sample(df: DataFrame, fraction: float, seed: int) -> DataFrame:
    """Keep each row independently with probability ``fraction``; repeats are decided
    separately.  Spark's per-partition sampler: repeatable for a seed and input layout."""
    return df.sample(withReplacement=False, fraction=fraction, seed=seed)


def random_part(df: DataFrame, keys: list, test_fraction: float, seed: int, part_col: str = "part") -> DataFrame:
    """'test' with probability ``test_fraction`` per key, else 'train'; rows sharing a key share a part."""
    u = uniform01(keys, seed)
    return df.withColumn(part_col, F.when(u < F.lit(test_fraction), "test").otherwise("train"))


def sample_n(df: DataFrame, n: int, seed: int) -> DataFrame:
    """Exactly min(n, rows) row occurrences, uniformly, the same on any partitioning.

    Rows are ranked by a hash of their content and seed; Spark plans the ordered limit as a
    top-n in which every task keeps at most n rows.
    """
    return df.withColumn("__u", uniform01(df.columns, seed)).orderBy("__u", *df.columns).limit(n).drop("__u")


def choose_smallest(df: DataFrame, u: Column, ties: list, quotas: dict, group: str | None) -> DataFrame:
    """Mark (``__chosen``) the ``quotas[g]`` rows with the smallest (u, ties...) in each group g.

    Rows are bucketed by u; bucket counts (a table of at most groups x buckets rows) locate
    the bucket holding each group's cut.  Rows below it are chosen, rows above are not,
    and only the rows of that boundary bucket are ranked, with ``dense_row_ids``.
    """
    gcol = F.col(group) if group else F.lit(0)
    staged = df.withColumn("__u", u).withColumn("__g", gcol).withColumn(
        "__b", F.least(F.floor(F.col("__u") * _BUCKETS).cast("int"), F.lit(_BUCKETS - 1))
    )
    counts = staged.groupBy("__g", "__b").agg(F.count(F.lit(1)).alias("n")).collect()
    by_group: dict = {}
    for r in counts:
        by_group.setdefault(r["__g"], []).append((r["__b"], r["n"]))
    cut = {}  # group -> (boundary bucket, rows to take inside it); buckets below are taken whole
    for g, items in by_group.items():
        need = quotas.get(g if group else 0, 0)
        acc = 0
        boundary = (_BUCKETS, 0)  # the quota covers the whole group
        for b, n in sorted(items):
            if acc + n == need:
                boundary = (b + 1, 0)  # the cut falls on a bucket edge: nothing to rank
                break
            if acc + n > need:
                boundary = (b, need - acc)
                break
            acc += n
        cut[g] = boundary
    if not cut:
        return df.withColumn("__chosen", F.lit(False))

    kind = staged.schema["__g"].dataType

    def per_group(values: dict, default):
        # One literal entry per group; a NULL group is looked up separately.
        known = {g: v for g, v in values.items() if g is not None}
        lookup = _map_literal(known, kind)[F.col("__g")] if known else F.lit(None)
        return F.when(F.col("__g").isNull(), F.lit(values.get(None, default))).otherwise(lookup)

    staged = staged.withColumn("__cb", per_group({g: b for g, (b, _) in cut.items()}, _BUCKETS)).withColumn(
        "__ck", per_group({g: k for g, (_, k) in cut.items()}, 0)
    )
    outside = staged.where((F.col("__b") != F.col("__cb")) | (F.col("__ck") == 0)).withColumn("__chosen", F.col("__b") < F.col("__cb"))
    cols = df.columns + ["__chosen"]
    if all(k == 0 for _, k in cut.values()):
        return outside.select(*cols)
    inside = staged.where((F.col("__b") == F.col("__cb")) & (F.col("__ck") > 0))
    ranked = dense_row_ids(inside, [F.col("__g"), F.col("__u")] + [F.col(c) if isinstance(c, str) else c for c in ties], "__r")
    firsts = {r["__g"]: r["__r0"] for r in ranked.groupBy("__g").agg(F.min("__r").alias("__r0")).collect()}
    known = {g: r for g, r in firsts.items() if g is not None}
    start = F.coalesce(_map_literal(known, kind)[F.col("__g")], F.lit(firsts.get(None, 0))) if known else F.lit(firsts.get(None, 0))
    inside = ranked.withColumn("__chosen", (F.col("__r") - start) < F.col("__ck")).drop("__r")
    return outside.select(*cols).unionByName(inside.select(*cols))


def exact_split(df: DataFrame, keys: list, test_fraction: float, seed: int, part_col: str = "part") -> DataFrame:
    """Exactly ceil(test_fraction * n) rows go to 'test', uniformly at random for the seed."""
    n = df.count()
    t = math.ceil(test_fraction * n - 1e-9)
    marked = choose_smallest(df, uniform01(keys, seed), keys, {0: t}, None)
    return marked.withColumn(part_col, F.when(F.col("__chosen"), "test").otherwise("train")).drop("__chosen")


def largest_remainder_quotas(class_counts: dict, total: int) -> dict:
    """Split ``total`` over classes in proportion to their counts, by largest remainder."""
    n = sum(class_counts.values())
    if n == 0:
        return {}
    exact = {c: total * k / n for c, k in class_counts.items()}
    quotas = {c: math.floor(v) for c, v in exact.items()}
    left = total - sum(quotas.values())
    for c in sorted(exact, key=lambda c: (-(exact[c] - quotas[c]), str(c)))[:left]:
        quotas[c] += 1
    return quotas


def stratified_split(df: DataFrame, label: str, keys: list, test_fraction: float, seed: int, part_col: str = "part") -> DataFrame:
    """Exactly ceil(test_fraction * n) test rows, each class getting the floor or ceiling
    of its proportional share (largest remainder); random within a class for the seed."""
    counts = {r[label]: r["n"] for r in df.groupBy(label).agg(F.count(F.lit(1)).alias("n")).collect()}
    n = sum(counts.values())
    t = math.ceil(test_fraction * n - 1e-9)
    quotas = largest_remainder_quotas(counts, t)
    marked = choose_smallest(df, uniform01(keys, seed), keys, quotas, label)
    return marked.withColumn(part_col, F.when(F.col("__chosen"), "test").otherwise("train")).drop("__chosen")


def stratified_folds(df: DataFrame, label: str, keys: list, k: int, seed: int, fold_col: str = "fold") -> DataFrame:
    """Fold 0..k-1 for every row: rank within its class by a seeded draw, modulo k, so
    fold sizes within a class differ by at most one."""
    u = uniform01(keys, seed)
    ranked = dense_row_ids(df.withColumn("__u", u), [F.col(label).asc_nulls_first(), F.col("__u")] + [F.col(c) for c in keys], "__r")
    counts = sorted(
        ((r[label], r["n"]) for r in df.groupBy(label).agg(F.count(F.lit(1)).alias("n")).collect()),
        key=lambda t: (t[0] is not None, t[0]),
    )
    starts, acc = {}, 0
    for value, n in counts:
        starts[value] = acc
        acc += n
    start = F.coalesce(_map_literal({v: s for v, s in starts.items() if v is not None}, df.schema[label].dataType)[F.col(label)], F.lit(starts.get(None, 0)))
    return ranked.withColumn(fold_col, F.pmod(F.col("__r") - start, F.lit(k)).cast("int")).drop("__u", "__r")
