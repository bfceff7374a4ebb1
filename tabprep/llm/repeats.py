"""Find every window of a fixed length whose content stands more than once in a corpus.

Comparing all windows would shuffle several bytes for each byte of text.  Instead, the
windows of a document are dealt into *runs* of neighbours that share one anchor, the least
of the shorter strings within them (about one run for every 50 windows at 200 bytes).

1. Runs are bucketed by their anchor string.  A bucket with one run holds no repeat.
2. In the other buckets, runs with the same content throughout are one *piece*; all windows
   of a piece that occurs twice are repeats.
3. Where a bucket has several pieces, some of their windows may still agree.  The text of
   one run of each piece is cut out and goes through the same steps with longer anchors,
   until the anchor is the whole window.

Every step is a grouping by content with partial sums or a join that Spark can split, so a
passage that fills a third of the corpus costs no task more than its share.  Strings are
compared by 64-bit identifiers within a bucket that is itself an identifier of 64 bits.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, IntegerType, LongType, StructField, StructType

from tabprep.llm import spans as S
from tabprep.llm.staging import Stages

_RUN = ["id", "text_key", "base"]


def _items(data: np.ndarray, offsets: np.ndarray, by_word: bool):
    """Codes of the items (bytes or words), the rows' borders in items, and the items' start and end bytes."""
    if not by_word:
        return S.byte_codes(data), offsets, None, None
    starts, ends, borders = S.words(data, offsets)
    return S.word_ids(data, starts, ends), borders, starts, ends


def _find_runs(window: int, gram: int, by_word: bool):
    def run(batches):
        for batch in batches:
            for row0, data, offsets in S.slices(batch.column("text")):
                codes, borders, _, _ = _items(data, offsets, by_word)
                grams = S.gram_ids(codes, gram)
                first, last, anchor = S.anchored_runs(grams, gram, window, borders)
                if not len(first):
                    continue
                whole = S.pair(*(S.pair(grams[i], grams[i + window - gram]) for i in (first, last)))
                shape = ((last - first) * window + anchor - first).astype(np.uint64)
                row = np.searchsorted(borders, first, "right") - 1
                base = batch.column("base").to_numpy()[row0 + row] - borders[row]
                keys = [batch.column(c).take(pa.array(row0 + row)) for c in _RUN]
                yield pa.RecordBatch.from_arrays(
                    [*keys, *(pa.array(x) for x in (grams[anchor].view(np.int64), S.pair(whole, shape).view(np.int64), (first + base).astype(np.int32), (last + base).astype(np.int32)))],
                    [*_RUN, "bucket", "piece", "first", "last"],
                )

    return run


def _cut_out(window: int, by_word: bool):
    """The text of each run in ``runs``, as a row of its own."""

    def run(batches):
        for batch in batches:
            for row0, data, offsets in S.slices(batch.column("text")):
                n = len(offsets) - 1
                runs = batch.column("runs").slice(row0, n)
                size = runs.value_lengths().to_numpy()
                first, last = (runs.flatten().field(k).to_numpy().astype(np.int64) for k in (0, 1))
                row = np.repeat(np.arange(n), size)
                base = batch.column("base").to_numpy()[row0 + row]
                _, borders, starts, ends = _items(data, offsets, by_word) if by_word else (None, offsets, None, None)
                a, b = first - base + borders[row], last - base + borders[row] + window
                if by_word:
                    a, b = starts[a], ends[b - 1]
                raw = data.tobytes()
                yield pa.RecordBatch.from_arrays(
                    [*(batch.column(c).take(pa.array(row0 + row)) for c in _RUN[:2]), pa.array(first.astype(np.int32)), pa.array([raw[i:j] for i, j in zip(a, b)], pa.binary())],
                    [*_RUN, "text"],
                )

    return run


def repeated_windows(docs: DataFrame, window: int, depths: tuple[int, ...], by_word: bool, keep_first: bool, stages: Stages) -> DataFrame:
    """Runs of repeated windows: ``id, text_key, first, last`` (window starts, in items of the document).

    ``docs`` has ``id, text_key, text``.  ``depths`` are the anchor lengths, each at least
    half a window, the last one a window.  With ``keep_first`` the occurrence with the least
    ``id`` and then the least position is no repeat; otherwise every occurrence is one.
    """
    texts = docs.select("id", "text_key", F.lit(0).alias("base"), F.col("text").cast("binary").alias("text"))
    id_field = StructField("id", docs.schema["id"].dataType)
    keys = [id_field, StructField("text_key", IntegerType()), StructField("base", IntegerType())]
    run_schema = StructType([*keys, StructField("bucket", LongType()), StructField("piece", LongType()), StructField("first", IntegerType()), StructField("last", IntegerType())])
    found = []
    for depth in depths:
        runs = stages.keep(texts.mapInArrow(_find_runs(window, depth, by_word), run_schema), f"runs-{depth}")
        buckets = runs.groupBy("bucket").agg(F.count(F.lit(1)).alias("size")).where("size > 1")
        shared = stages.keep(runs.join(buckets.select("bucket"), "bucket"), f"shared-{depth}")
        stages.drop(f"runs-{depth}")
        order = ["id", "first", "text_key", "base", "last"]
        pieces = stages.keep(shared.groupBy("bucket", "piece").agg(F.count(F.lit(1)).alias("copies"), F.min(F.struct(*order)).alias("head")), f"pieces-{depth}")
        again = shared.join(pieces.where("copies > 1").select("bucket", "piece", "head"), ["bucket", "piece"])
        if keep_first:
            again = again.where(~F.struct("id", "first").eqNullSafe(F.struct("head.id", "head.first")))
        found.append(again.select("id", "text_key", "first", "last"))
        if depth == window:
            break
        branching = pieces.groupBy("bucket").agg(F.count(F.lit(1)).alias("kinds")).where("kinds > 1")
        heads = pieces.join(branching.select("bucket"), "bucket").select("head.*")
        heads = heads.groupBy(*_RUN).agg(F.collect_list(F.struct("first", "last")).alias("runs"))
        same = [texts[c].eqNullSafe(heads[c]) for c in _RUN]
        cut = texts.join(heads, same[0] & same[1] & same[2]).select(*(texts[c] for c in [*_RUN, "text"]), "runs")
        cut_schema = StructType([*keys, texts.schema["text"]])
        texts = stages.keep(cut.mapInArrow(_cut_out(window, by_word), cut_schema), f"open-{depth}")
    out = found[0]
    for more in found[1:]:
        out = out.unionByName(more)
    return out


def _remove(window: int, by_word: bool, text_column: str, schema_names: list[str]):
    def run(batches):
        for batch in batches:
            for row0, data, offsets in S.slices(batch.column(text_column)):
                n = len(offsets) - 1
                part = batch.slice(row0, n)
                runs = part.column("_runs").fill_null([])
                row = np.repeat(np.arange(n), runs.value_lengths().to_numpy())
                first, last = (runs.flatten().field(k).to_numpy().astype(np.int64) for k in (0, 1))
                starts, ends, borders = S.words(data, offsets) if by_word else (None, None, offsets)
                total = int(borders[-1])
                depth = np.zeros(total + 1, np.int64)
                np.add.at(depth, first + borders[row], 1)
                np.add.at(depth, last + borders[row] + window, -1)
                gone = np.cumsum(depth)[:-1] > 0
                opens = gone.copy()
                opens[1:] &= ~gone[:-1]
                inner = borders[1:-1][borders[1:-1] < total]
                opens[inner] = gone[inner]
                upto = lambda mask: np.concatenate([[0], np.cumsum(mask)])[borders]
                if by_word:  # a removed word takes the white space after it along
                    edge = np.zeros(len(data) + 1, np.int64)
                    nexts = np.append(starts[1:], len(data))
                    owner = np.searchsorted(borders, np.arange(total), "right")
                    nexts = np.minimum(nexts, offsets[owner]) if total else nexts[:0]
                    np.add.at(edge, starts[gone], 1)
                    np.add.at(edge, nexts[gone], -1)
                    lost = np.cumsum(edge)[:-1] > 0
                else:
                    lost = gone
                kept = np.concatenate([[0], np.cumsum(~lost)])[offsets]
                values = data[~lost].tobytes()
                columns = {name: part.column(name) for name in schema_names if name in part.schema.names}
                columns |= {"n_items": pa.array(np.diff(borders).astype(np.int64)), "n_removed": pa.array(np.diff(upto(gone)).astype(np.int64)), "n_spans": pa.array(np.diff(upto(opens)).astype(np.int64))}
                columns["kept"] = pa.array([values[a:b] for a, b in zip(kept[:-1], kept[1:])], pa.binary())
                yield pa.RecordBatch.from_arrays([columns[c] for c in schema_names], schema_names)

    return run


def without_repeats(docs: DataFrame, id_column: str, text_column: str, window: int, depths: tuple[int, ...], by_word: bool, keep_first: bool, label: str) -> DataFrame:
    """``docs`` with ``n_items, n_removed, n_spans`` (long) and ``kept`` (binary, the remaining text)."""
    stages = Stages(docs.sparkSession, label)
    text = F.col(f"`{text_column}`").cast("string")
    keyed = docs.select(F.col(f"`{id_column}`").alias("id"), F.hash(text).alias("text_key"), text.alias("text"))
    runs = repeated_windows(keyed, window, depths, by_word, keep_first, stages)
    runs = runs.groupBy("id", "text_key").agg(F.collect_list(F.struct("first", "last")).alias("_runs"))
    runs = runs.withColumnsRenamed({"id": "_id", "text_key": "_key"})
    new = ["n_items", "n_removed", "n_spans", "kept"]
    left = docs.drop(*(c for c in new if c != text_column)).withColumn("_own", F.hash(text))
    joined = left.join(runs, left[f"`{id_column}`"].eqNullSafe(runs["_id"]) & (left["_own"] == runs["_key"]), "left").drop("_id", "_key", "_own")
    fields = [f for f in docs.schema.fields if f.name not in new]
    schema = StructType([*fields, *(StructField(c, LongType()) for c in new[:3]), StructField("kept", BinaryType())])
    return joined.mapInArrow(_remove(window, by_word, text_column, schema.names), schema)
