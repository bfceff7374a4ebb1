"""Find benchmark texts in documents by greedy string tiling, whatever the order of their parts."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabprep.llm import spans as S
from tabprep.llm.staging import Stages
from tabprep.session import load_table

#: Words in the shortest match.  Sentences of this length are still found once their neighbours change.
SEED = 3
#: Size of the filter that tells whether a seed may be in the benchmark: 2**23 bits, 1 MB.
_FILTER_BITS = 23
#: ASCII letters lower-cased, digits and non-ASCII bytes kept, everything else a space.
_PLAIN = S.LOWER.copy()
_PLAIN[[b for b in range(128) if not chr(b).isalnum()]] = 0x20


def _word_codes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    data = _PLAIN[data]
    starts, ends, borders = S.words(data, offsets)
    return S.word_ids(data, starts, ends), borders


def _item_words(batches):
    for batch in batches:
        for row0, data, offsets in S.slices(batch.column("text")):
            codes, borders = _word_codes(data, offsets)
            yield pa.RecordBatch.from_arrays([batch.column("item_id").slice(row0, len(borders) - 1), pa.ListArray.from_arrays(pa.array(borders.astype(np.int32)), pa.array(codes.view(np.int64)))], ["item_id", "item_words"])


def _seeds(batches, column: str):
    """The columns of each row but ``column``, with ``at`` and ``seed`` for each seed of its words."""
    for batch in batches:
        words = batch.column(column)
        rest = [c for c in batch.schema.names if c != column]
        sizes = words.value_lengths().to_numpy()
        borders = np.concatenate([[0], np.cumsum(sizes)])
        grams = S.gram_ids(words.flatten().to_numpy().view(np.uint64), SEED)
        row = np.repeat(np.arange(len(words)), np.maximum(sizes - SEED + 1, 0))
        at = np.arange(len(row)) - np.repeat(np.cumsum(np.maximum(sizes - SEED + 1, 0)) - np.maximum(sizes - SEED + 1, 0), np.maximum(sizes - SEED + 1, 0))
        yield pa.RecordBatch.from_arrays([*(batch.column(c).take(pa.array(row)) for c in rest), pa.array(at.astype(np.int32)), pa.array(grams[borders[row] + at].view(np.int64) if len(row) else np.zeros(0, np.int64))], [*rest, "at", "seed"])


def _stretches(known: np.ndarray):
    """The words of each document around seeds that may be in the benchmark, -1 between stretches."""

    def run(batches):
        for batch in batches:
            for row0, data, offsets in S.slices(batch.column("text")):
                codes, borders = _word_codes(data, offsets)
                grams = S.gram_ids(codes, SEED)
                bit = grams & np.uint64((1 << _FILTER_BITS) - 1)
                hits = np.flatnonzero(known[(bit >> np.uint64(6)).astype(np.int64)] >> (bit & np.uint64(63)) & np.uint64(1))
                row = np.searchsorted(borders, hits, "right") - 1
                whole = hits + SEED <= borders[row + 1]
                hits, row = hits[whole], row[whole]
                rows, words = [], []
                for k in np.unique(row):
                    at = np.unique((hits[row == k][:, None] + np.arange(SEED)).ravel())
                    own = codes[at].view(np.int64)
                    rows.append(row0 + k)
                    words.append(np.insert(own, np.flatnonzero(np.diff(at) > 1) + 1, -1))
                if rows:
                    yield pa.RecordBatch.from_arrays([*(batch.column(c).take(pa.array(rows)) for c in ("id", "text_key")), pa.array(words, pa.list_(pa.int64()))], ["id", "text_key", "words"])

    return run


def tiles(item: np.ndarray, text: np.ndarray, least: int = SEED) -> list[tuple[int, int, int]]:
    """Greedy string tiling: ``(item start, text start, length)`` of matches that overlap on neither side.

    The longest match of unmarked words is marked first, then the next longest, down to
    ``least`` words.  Whether a match of some length exists is asked with the identifiers of
    all strings of that length, halving the range of lengths each time.
    """
    free = [np.ones(len(item), bool), np.ones(len(text), bool)]
    free[1] &= text.view(np.int64) != -1
    out: list[tuple[int, int, int]] = []

    def matches(length: int):
        sides = []
        for words, open_ in zip((item, text), free):
            taken = np.concatenate([[0], np.cumsum(~open_)])
            at = np.flatnonzero(taken[length:] == taken[:-length]) if len(words) >= length else np.zeros(0, np.int64)
            sides.append((at, S.gram_ids(words, length)[at]))
        (a, x), (b, y) = sides
        hit = np.isin(x, y)
        return a[hit], x[hit], b, y

    longest = min(len(item), len(text))
    while longest >= least and len(matches(least)[0]):
        low, high = least, longest
        while low < high:
            middle = (low + high + 1) // 2
            low, high = (middle, high) if len(matches(middle)[0]) else (low, middle - 1)
        a, x, b, y = matches(low)
        for i, code in zip(a, x):
            for j in b[y == code]:
                if free[0][i : i + low].all() and free[1][j : j + low].all():
                    free[0][i : i + low] = free[1][j : j + low] = False
                    out.append((int(i), int(j), low))
                    break
        longest = low
    return out


def _tile(batches):
    for batch in batches:
        covered, count = [], []
        for item, text in zip(batch.column("item_words"), batch.column("words")):
            found = tiles(*(x.values.to_numpy().view(np.uint64) for x in (item, text)))
            covered.append(sum(n for _, _, n in found))
            count.append(len(found))
        yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in ("id", "text_key", "item_id")), batch.column("item_words").value_lengths().cast(pa.int64()), pa.array(covered, pa.int64()), pa.array(count, pa.int64())], ["id", "text_key", "item_id", "item_words", "covered_words", "tiles"])


def benchmark_matches(docs: DataFrame, benchmark: DataFrame, id_column: str = "doc_id", text_column: str = "text", percent: int = 80) -> DataFrame:
    """``id, text_key, item_id, item_words, covered_words, tiles`` for each item that a document contains.

    An item (``item_id, text`` of ``benchmark``) is contained if at least ``percent`` / 100 of
    its words lie in tiles of three or more words that the document has too, in any order.
    Case and ASCII punctuation do not count.  ``text_key`` is ``hash(text)``.

    A bit filter of fixed size, built from the benchmark, tells which stretches of a document
    can match, so that other text is never shuffled.  Items under three words are too short to
    be found; null and empty texts match nothing; repeated rows give one row for each item.
    """
    spark, stages = docs.sparkSession, Stages(docs.sparkSession, "decontamination")
    item_type = benchmark.schema["item_id"].dataType.simpleString()
    items = stages.keep(benchmark.select("item_id", F.col("text").cast("string").alias("text")).distinct().mapInArrow(_item_words, f"item_id {item_type}, item_words array<bigint>"), "items")
    seeds = stages.keep(items.mapInArrow(lambda b: _seeds(b, "item_words"), f"item_id {item_type}, at int, seed bigint"), "item-seeds")
    bit = F.col("seed").bitwiseAND((1 << _FILTER_BITS) - 1)
    cells = seeds.groupBy(F.shiftright(bit, 6).alias("cell")).agg(F.bit_or(F.expr("shiftleft(1L, cast(seed & 63 as int))")).alias("bits"))
    known = np.zeros(1 << (_FILTER_BITS - 6), np.uint64)
    for cell, bits in cells.collect():  # never more than 2**17 rows
        known[cell] = bits & 0xFFFFFFFFFFFFFFFF
    text = F.col(f"`{text_column}`").cast("string")
    keyed = docs.select(F.col(f"`{id_column}`").alias("id"), F.hash(text).alias("text_key"), text.alias("text"))
    key = f"id {docs.schema[id_column].dataType.simpleString()}, text_key int"
    found = stages.keep(keyed.mapInArrow(_stretches(known), f"{key}, words array<bigint>"), "stretches").dropDuplicates(["id", "text_key"])
    found = found.withColumn("row", F.xxhash64("id", "text_key", "words"))
    hits = found.select("row", "words").mapInArrow(lambda b: _seeds(b, "words"), "row bigint, at int, seed bigint").select("row", "seed").distinct()
    shared = hits.join(seeds, "seed").groupBy("row", "item_id").agg(F.count(F.lit(1)).alias("seeds"))
    enough = F.col("seeds") * 100 * SEED >= percent * F.size("item_words")  # a tile of n words has n - SEED + 1 seeds, at least n / SEED
    pairs = shared.join(items, shared["item_id"].eqNullSafe(items["item_id"])).where(enough).select("row", items["item_id"], "item_words").join(found, "row")
    tiled = pairs.mapInArrow(_tile, f"{key}, item_id {item_type}, item_words bigint, covered_words bigint, tiles bigint")
    return tiled.where(F.col("covered_words") * 100 >= percent * F.col("item_words"))


def without_benchmark(docs: DataFrame, benchmark: DataFrame, id_column: str = "doc_id", text_column: str = "text", percent: int = 80) -> DataFrame:
    """The rows of ``docs`` that contain no item of ``benchmark``; see ``benchmark_matches``."""
    bad = benchmark_matches(docs, benchmark, id_column, text_column, percent).select(F.col("id").alias("_id"), F.col("text_key").alias("_key")).distinct()
    own = F.hash(docs[f"`{text_column}`"].cast("string"))
    return docs.join(bad, docs[f"`{id_column}`"].eqNullSafe(bad["_id"]) & (own == bad["_key"]), "left_anti")


def contamination_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Documents that contain a benchmark item, with the words covered."""
    found = benchmark_matches(load_table(spark, sf_dir, "documents").select("doc_id", "text"), load_table(spark, sf_dir, "benchmark"))
    return found.select(F.col("id").alias("doc_id"), "item_id", "item_words", "covered_words", "tiles")
