"""Find the best documents for each query text: summed short lists, then skipping over long lists.

The documents are indexed in blocks of neighbours.  A block holds, for each term of the
queries, the list of its documents with the term's frequency.  For each block and query:

1. The short lists are added up term by term into one *accumulator* for each document.
2. The accumulators count as one more list, with its own highest score, beside the long lists.
   A document is looked at only if the lists it may stand in can bring it into the best ones,
   and a long list is read only at the places of the documents still in question.

The best documents so far set the bar for later blocks, so most blocks are passed over.  A
share of the blocks goes first and sets the bar for all others.
"""

from __future__ import annotations

from math import log

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StructField, StructType
from pyspark.sql.window import Window

from tabprep.llm import spans as S
from tabprep.llm.staging import Stages
from tabprep.session import load_table

#: Terms of the queries that are searched in one pass over the documents.
PASS_TERMS = 1 << 20
#: Bytes of text in a block of the index, about.
BLOCK_BYTES = 4 << 20
#: One block in so many is searched first.
FIRST = 32
#: A list is short if it holds at most one in so many of the block's documents.
SHORT = 16
#: Stands for a null identifier, before all others.
_NULL = -(2**63)
#: ASCII letters in lower case, digits and all bytes of other characters; the rest separates terms.
_TERM_BYTES = np.array([b + 32 if 0x41 <= b <= 0x5A else b if b >= 0x80 or chr(b).isalnum() else 0x20 for b in range(256)], np.uint8)


def _terms(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Identifiers of all terms, and the rows' borders in them."""
    data = _TERM_BYTES[data]
    starts, ends, borders = S.words(data, offsets)
    return S.word_ids(data, starts, ends).view(np.int64), borders


def _query_terms(batches):
    for batch in batches:
        for row0, data, offsets in S.slices(batch.column("text")):
            ids, borders = _terms(data, offsets)
            row = np.repeat(np.arange(len(offsets) - 1), np.diff(borders))
            yield pa.RecordBatch.from_arrays([batch.column("item").take(pa.array(row0 + row)), pa.array(ids)], ["item", "term"])


def _index(vocabulary: np.ndarray):
    """A row for each block: its documents, their numbers of terms, and a list of documents for each known term."""

    def run(batches):
        for batch in batches:
            for row0, data, offsets in S.slices(batch.column("text"), BLOCK_BYTES):
                ids, borders = _terms(data, offsets)
                rows = len(offsets) - 1
                term = np.minimum(np.searchsorted(vocabulary, ids), max(len(vocabulary) - 1, 0))
                known = vocabulary[term] == ids if len(vocabulary) else np.zeros(len(ids), bool)
                doc = np.repeat(np.arange(rows), np.diff(borders))
                posting, times = np.unique(term[known] * rows + doc[known], return_counts=True)
                lists, sizes = np.unique(posting // rows, return_counts=True)
                one = lambda x: pa.ListArray.from_arrays(pa.array([0, len(x)], pa.int32()), x)
                docs = batch.column("id").slice(row0, rows).fill_null(_NULL)
                yield pa.RecordBatch.from_arrays([one(docs), *(one(pa.array(x.astype(np.int64))) for x in (np.diff(borders), lists, sizes, posting % rows, times))], ["docs", "lengths", "terms", "sizes", "places", "times"])

    return run


_INDEX = StructType([StructField(c, ArrayType(LongType())) for c in ("docs", "lengths", "terms", "sizes", "places", "times")])


class Best:
    """The best ``top`` documents of each query so far; ``bar`` is the score that another one needs."""

    def __init__(self, bar: np.ndarray, top: int):
        self.bar, self.top = bar.copy(), top
        self.found = [(np.zeros(0, np.int64), np.zeros(0, np.int64))] * len(bar)

    def add(self, query: int, docs: np.ndarray, scores: np.ndarray) -> None:
        docs, scores = (np.concatenate(x) for x in zip(self.found[query], (docs, scores)))
        order = np.lexsort((docs, -scores))[: self.top]
        self.found[query] = docs[order], scores[order]
        if len(order) == self.top:
            self.bar[query] = max(self.bar[query], scores[order[-1]])


def search_block(lists: list[tuple[np.ndarray, np.ndarray]], bounds: np.ndarray, rows: int, bar: int) -> tuple[np.ndarray, np.ndarray]:
    """Places and scores of all documents of a block that reach ``bar``, which is above 0.

    ``lists`` holds places and scores for each term, ``bounds`` the highest score of each list.
    """
    sums = np.zeros(rows, np.int64)
    long = []
    for k, (places, scores) in enumerate(lists):
        if len(places) * SHORT <= rows:
            sums[places] += scores
        else:
            long.append(k)
    long.sort(key=lambda k: -bounds[k])
    rest = int(bounds[long].sum())  # the most that the long lists not yet read can add
    open_ = sums + rest >= bar if len(long) < len(lists) else np.zeros(rows, bool)
    open_ &= sums > 0
    reach = rest
    for k in long:  # a document in none of the accumulators needs one of the lists that together reach the bar
        if reach < bar:
            break
        open_[lists[k][0]] = True
        reach -= int(bounds[k])
    places = np.flatnonzero(open_)
    scores = sums[places]
    for k in long:
        if not len(places):
            break
        own, more = lists[k]
        at = np.minimum(np.searchsorted(own, places), len(own) - 1)
        scores = scores + np.where(own[at] == places, more[at], 0)
        rest -= int(bounds[k])
        still = scores + rest >= bar
        places, scores = places[still], scores[still]
    return places, scores


def _search(queries: np.ndarray, borders: np.ndarray, weights: np.ndarray, total: tuple[int, int], bar: np.ndarray, top: int):
    """The best documents of a task's blocks for each query; ``queries`` are the numbers of their terms, one query after the other."""

    def run(batches):
        best, (documents, terms) = Best(bar, top), total
        for batch in batches:
            for row in range(len(batch)):
                docs, lengths, known, sizes, places, times = (batch.column(c)[row].values.to_numpy() for c in _INDEX.names)
                if not len(known):
                    continue
                length = 50 + 50 * lengths * documents // terms
                starts = np.concatenate([[0], np.cumsum(sizes)])
                scores = np.repeat(weights[known], sizes) * (1_000_000_000 * times // (1000 * times + 20 * length[places]))
                highest = np.maximum.reduceat(scores, starts[:-1])
                at = np.minimum(np.searchsorted(known, queries), len(known) - 1)
                bound = np.concatenate([[0], np.cumsum(np.where(known[at] == queries, highest[at], 0))])[borders]
                for query in np.flatnonzero(np.diff(bound) >= best.bar):
                    own = at[borders[query] : borders[query + 1]]
                    own = own[known[own] == queries[borders[query] : borders[query + 1]]]
                    lists = [(places[a:b], scores[a:b]) for a, b in zip(starts[own], starts[own + 1])]
                    found, score = search_block(lists, highest[own], len(docs), best.bar[query])
                    if len(found):
                        best.add(query, docs[found], score)
        for query, (docs, scores) in enumerate(best.found):
            if len(docs):
                yield pa.RecordBatch.from_arrays([pa.array(np.full(len(docs), query)), pa.array(docs), pa.array(scores)], ["query", "doc", "score"])

    return run


def _best(found: DataFrame, top: int) -> DataFrame:
    """The first ``top`` rows of each query, ranked."""
    order = Window.partitionBy("query").orderBy(F.desc("score"), "doc")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)


def _search_pass(docs: DataFrame, queries: DataFrame, top: int, stages: Stages) -> DataFrame:
    """``query, doc, score, rank`` for a bounded number of queries (``query``, ``terms``), numbered from 0."""
    rows = sorted(queries.select("query", "terms").collect())  # at most about PASS_TERMS terms
    listed = np.concatenate([np.zeros(0, np.int64), *(np.sort(np.array(r["terms"], np.int64)) for r in rows)])
    borders = np.concatenate([[0], np.cumsum([len(r["terms"]) for r in rows])]).astype(np.int64)
    vocabulary = np.unique(listed)
    index = docs.mapInArrow(_index(vocabulary), _INDEX).withColumn("block", F.monotonically_increasing_id())
    index = stages.keep(index, "index")
    filled = F.size(F.filter("lengths", lambda n: n > 0))
    documents, terms = index.agg(F.coalesce(F.sum(filled), F.lit(0)), F.coalesce(F.sum(F.aggregate("lengths", F.lit(0).cast("long"), lambda a, n: a + n)), F.lit(0))).first()
    holding = index.select(F.inline(F.arrays_zip("terms", "sizes"))).groupBy("terms").agg(F.sum("sizes").alias("n")).toPandas()  # a row for each term of the queries
    weights = np.zeros(len(vocabulary), np.int64)
    weights[holding["terms"]] = [int(1000 * log((2 * documents + 2) / (2 * n + 1))) for n in holding["n"]]
    search = lambda blocks, bar: blocks.drop("block").mapInArrow(_search(np.searchsorted(vocabulary, listed), borders, weights, (documents, terms), bar, top), "query long, doc long, score long")
    first = F.pmod(F.xxhash64("block"), F.lit(FIRST)) == 0
    bar = np.ones(len(rows), np.int64)
    ahead = stages.keep(_best(search(index.where(first), bar), top), "first").drop("rank")
    for r in ahead.groupBy("query").agg(F.count(F.lit(1)).alias("n"), F.min("score").alias("least")).where(F.col("n") == top).collect():
        bar[r["query"]] = r["least"]
    return _best(ahead.unionByName(search(index.where(~first), bar)), top)


def rank_documents(docs: DataFrame, queries: DataFrame, top: int = 50, id_column: str = "doc_id", text_column: str = "text", query_id: str = "item_id", query_text: str = "text") -> DataFrame:
    """``query_id, rank, id_column, score``: the ``top`` documents with the highest scores above 0 for each query.

    Terms are runs of letters, digits and characters beyond ASCII, A-Z in lower case.  A
    document scores for each term that it shares with the query: more for terms that few
    documents hold, more if the term is frequent in it, less if the document is longer than
    others.  Scores are whole numbers, so equal texts tie exactly, and the least identifier goes
    first.  All documents are ranked; the bars that the search skips by leave out none of the best.

    Queries are searched in passes of about PASS_TERMS terms, each over all documents.  Texts
    without terms (null, empty) match nothing.  Rows of ``queries`` with equal identifiers are
    one query with the terms of all; repeated rows of ``docs`` are documents of their own.
    Document identifiers are integers; a null one goes before all others.
    """
    stages = Stages(docs.sparkSession, "ranked-search")
    asked = queries.select(F.col(f"`{query_id}`").alias("item"), F.col(f"`{query_text}`").cast("string").alias("text"))
    terms = asked.mapInArrow(_query_terms, StructType([StructField("item", asked.schema["item"].dataType), StructField("term", LongType())]))
    terms = stages.keep(terms.groupBy("item").agg(F.collect_set("term").alias("terms")), "queries")
    texts = docs.select(F.col(f"`{id_column}`").cast("long").alias("id"), F.col(f"`{text_column}`").cast("string").alias("text"))
    passes = -(-(terms.agg(F.sum(F.size("terms"))).first()[0] or 1) // PASS_TERMS)
    number = F.row_number().over(Window.partitionBy("pass").orderBy("item")) - 1
    terms = stages.keep(terms.withColumn("pass", F.pmod(F.xxhash64("item"), F.lit(passes))).withColumn("query", number.cast("long")), "numbered")
    out = None
    for k in range(passes):
        own = terms.where(F.col("pass") == k)
        found = _search_pass(texts, own, top, stages).join(own.select("query", "item"), "query")
        out = found if out is None else out.unionByName(found)
    doc = F.when(F.col("doc") != _NULL, F.col("doc"))
    return out.select(F.col("item").alias(query_id), "rank", doc.alias(id_column), "score")


def search_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The 50 documents that match each benchmark text best, by the words they share."""
    docs = load_table(spark, sf_dir, "documents").select("doc_id", "text")
    return rank_documents(docs, load_table(spark, sf_dir, "benchmark"))
