"""Keyed ordering, first-row selection, unions and range lookups.

DataFrames have no row order, so every operator that needs "first" or a row number takes
explicit key and order columns.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

_LOCAL_BITS = 33  # monotonically_increasing_id keeps the row index in the low 33 bits


def dense_row_ids(df: DataFrame, order: list[Column], id_col: str = "row_id") -> DataFrame:
    """Number rows 0..n-1 without gaps, following ``order``, on any number of partitions.

    A global sort range-partitions the rows.  Ties are broken by a hash of the row's
    content and then by its input position, so the range partitioner can split even a key
    that holds a third of the table, and only exact copies (interchangeable rows) depend
    on input order.  The sorted rows get ``monotonically_increasing_id`` (partition index
    and position) and are checkpointed to the shared folder, so both passes see the same
    rows even if executors are lost; each partition's start offset comes from a table with
    one row per partition, a size bounded by the partition count, which is broadcast.  No
    step gathers the rows into one task.
    """
    from tabprep.session import shared_dir

    shared_dir(df.sparkSession)
    tagged = df.withColumn("__content", F.xxhash64(*[F.col(c) for c in df.columns])).withColumn(
        "__tiebreak", F.monotonically_increasing_id()
    )
    ranked = (
        tagged.orderBy(*order, F.col("__content"), F.col("__tiebreak"))
        .withColumn("__mid", F.monotonically_increasing_id())
        .drop("__content", "__tiebreak")
        .checkpoint(eager=True)
    )
    part = F.shiftright(F.col("__mid"), _LOCAL_BITS)
    sizes = ranked.groupBy(part.alias("__part")).agg(F.count(F.lit(1)).alias("__n"))
    offsets = sizes.select(
        "__part",
        (F.sum("__n").over(Window.orderBy("__part").rowsBetween(Window.unboundedPreceding, -1))).alias("__start"),
    ).fillna(0, subset=["__start"])
    local = F.col("__mid").bitwiseAND(F.lit((1 << _LOCAL_BITS) - 1))
    return (
        ranked.join(F.broadcast(offsets), part == F.col("__part"))
        .withColumn(id_col, F.col("__start") + local)
        .drop("__mid", "__part", "__start")
    )


def first_per_key(df: DataFrame, keys: list[str], order: list[str]) -> DataFrame:
    """The first row of each key group by ``order`` (ascending), NULL keys forming one group.

    Implemented as ``min`` of a struct led by the order columns: a declarative aggregate
    with map-side partial results, so a key holding a large share of the rows is reduced
    before the shuffle instead of being sorted in one task.
    """
    rest = [c for c in df.columns if c not in keys and c not in order]
    packed = df.groupBy(*keys).agg(F.min(F.struct(*[F.col(c) for c in order + rest])).alias("__first"))
    return packed.select(*keys, *[F.col(f"__first.{c}").alias(c) for c in order + rest]).select(*df.columns)


def current_and_previous(df: DataFrame, keys: list[str], order: list[str]) -> DataFrame:
    """``keys, current, previous``: the last row of each key by ``order`` and the one before it, as structs.

    ``previous`` is NULL where a key has one row.  The rank limit is applied before the shuffle
    as well, so each task sends at most two rows of a key, however long its history is.
    """
    values = F.struct(*(c for c in df.columns if c not in keys))
    rank = F.row_number().over(Window.partitionBy(*keys).orderBy(*map(F.desc, order)))
    last = df.select(*keys, values.alias("__row"), rank.alias("__rank")).where(F.col("__rank") <= 2)
    of = lambda k: F.max(F.when(F.col("__rank") == k, F.col("__row")))
    return last.groupBy(*keys).agg(of(1).alias("current"), of(2).alias("previous"))


def full_join_small_dimension(facts: DataFrame, dim: DataFrame, fact_key: str, dim_key: str) -> DataFrame:
    """Full outer join of a large table with a dimension that is usually small.

    A left join keeps all facts, and an anti join against their distinct keys adds the
    dimension rows that no fact matched.  Unlike a shuffled full outer join, both can be
    broadcast by the planner where the dimension's size allows, and split where a key is
    hot.  NULL keys never match.
    """
    matched = facts.join(dim, facts[fact_key] == dim[dim_key], "left")
    keys = facts.where(F.col(fact_key).isNotNull()).select(F.col(fact_key).alias("__key")).distinct()
    unmatched = dim.join(keys, dim[dim_key] == keys["__key"], "left_anti")
    return matched.unionByName(unmatched, allowMissingColumns=True)


def union_all_by_name(frames: list[DataFrame]) -> DataFrame:
    """Union by column name; columns missing from a frame are NULL; duplicates are kept."""
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), frames)


def code_by_rank(df: DataFrame, column: str, order: str = "frequency", code_col: str | None = None) -> DataFrame:
    """Vocabulary of ``column``'s non-null values with codes 0, 1, ...: (column, code).

    ``order='frequency'``: descending count, ties by ascending value (like ``StringIndexer``);
    ``order='alphabet'``: ascending value.  The counts are a distributed group-by and the
    codes come from ``dense_row_ids``, so the vocabulary never passes through the driver.
    """
    code_col = code_col or f"{column}_code"
    counts = df.where(F.col(column).isNotNull()).groupBy(column).agg(F.count(F.lit(1)).alias("__n"))
    if order == "frequency":
        keys = [F.desc("__n"), F.asc(column)]
    elif order == "alphabet":
        keys = [F.asc(column)]
    else:
        raise ValueError(f"unknown order {order!r}")
    return dense_row_ids(counts, keys, "__code").select(column, F.col("__code").cast("double").alias(code_col))


def apply_codes(df: DataFrame, column: str, vocab: DataFrame, code_col: str, null_code: Column | float | None) -> DataFrame:
    """Attach the code of ``column`` from ``vocab``; NULL or unseen values get ``null_code``.

    One left join: a NULL never matches, and the planner broadcasts the vocabulary where its
    size allows and splits hot values otherwise.
    """
    out = df.join(vocab, on=column, how="left").select(*df.columns, code_col)
    if null_code is None:
        return out
    code = null_code if isinstance(null_code, Column) else F.lit(float(null_code))
    return out.withColumn(code_col, F.coalesce(F.col(code_col), code))
