"""Score documents with a hashed maximum-entropy language model trained on the corpus."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabprep.llm import spans as S
from tabprep.llm.staging import Stages
from tabprep.session import load_table

#: Classes of words: frequent words have one each, the others share one by their last bytes.
FREQUENT, CLASSES = 16, 64
#: Pairs of earlier words, by distance: the ending of one and the class of the other predict a class.
#: The first pair is an n-gram, the others skip words.
FEATURES = ((1, 2), (2, 3), (3, 4))
#: Slots for the counts that travel with the tasks, each held by the most frequent of the words that fall into it.
SLOT_BITS = 18
#: Low bits of a word's identifier that stand for its last three bytes.
_ENDING = np.uint64((1 << 12) - 1)
_BLOCKS = 128
#: Tokens whose class probabilities are computed at once: they fit into a core's cache.
_STEP = 2048
END = 0x2545F4914F6CD000


def _tokenize(batches):
    """The identifiers of each text's tokens: its words, then one end."""
    for batch in batches:
        for row0, data, offsets in S.slices(batch.column("text"), 1 << 20):
            data = S.LOWER[data]
            starts, ends, borders = S.words(data, offsets)
            ending = np.zeros(len(starts), np.uint64)
            for back in (1, 2, 3):
                ending = ending << np.uint64(8) | np.where(ends - back >= starts, data[np.maximum(ends - back, 0)] if len(data) else 0, 0).astype(np.uint64)
            ids = S.word_ids(data, starts, ends) & ~_ENDING | S.pair(ending, np.uint64(1)) >> np.uint64(52)
            ids = np.insert(ids, borders[1:], np.uint64(END))
            part = batch.slice(row0, len(borders) - 1)
            at = pa.array((borders + np.arange(len(borders))) * 8, pa.int64())
            tokens = pa.Array.from_buffers(pa.large_binary(), len(part), [None, at.buffers()[1], pa.py_buffer(ids)])
            yield pa.RecordBatch.from_arrays([part.column("id"), part.column("held_out"), tokens.cast(pa.binary())], ["id", "held_out", "tokens"])


def _token_slices(batch: pa.RecordBatch):
    """``(first_row, ids, borders)`` for runs of rows with about 65,536 tokens."""
    for row0, data, offsets in S.slices(batch.column("tokens"), 1 << 19):
        yield row0, data.view(np.uint64), offsets // 8


def _count(batches):
    for batch in batches:
        for _, data, _ in S.slices(batch.column("tokens"), 4 << 20):
            ids, count = np.unique(data.view(np.uint64), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(ids.view(np.int64)), pa.array(count)], ["token", "count"])


def _shared_classes(ids: np.ndarray) -> np.ndarray:
    return FREQUENT + ((ids & _ENDING) % np.uint64(CLASSES - FREQUENT)).astype(np.int64)


class Model:
    """Word counts of common words, and the weights of the class model.

    ``rows`` is the number of weight rows for each feature.
    """

    def __init__(self, top: np.ndarray, tokens: np.ndarray, counts: np.ndarray, prior: np.ndarray, rows: int):
        self.order = np.argsort(top)
        self.top, self.rows = top[self.order], rows
        self.tokens, self.counts = np.zeros(1 << SLOT_BITS, np.uint64), np.zeros(1 << SLOT_BITS, np.int64)
        slot = self.slots(tokens)
        self.tokens[slot], self.counts[slot] = tokens, counts
        self.prior = prior
        self.weights = np.zeros((len(FEATURES) * rows, CLASSES), np.float32)

    @staticmethod
    def slots(ids: np.ndarray) -> np.ndarray:
        return (ids >> np.uint64(64 - SLOT_BITS)).astype(np.int64)

    def classes(self, ids: np.ndarray) -> np.ndarray:
        """Frequent words have a class of their own."""
        at = np.minimum(np.searchsorted(self.top, ids), len(self.top) - 1)
        return np.where(self.top[at] == ids, self.order[at], _shared_classes(ids))

    def features(self, ids: np.ndarray, classes: np.ndarray, borders: np.ndarray) -> list[np.ndarray]:
        """Weight rows for each token, from the words before it in its own text."""

        def before(values: np.ndarray, back: int) -> np.ndarray:
            x = np.zeros(len(ids), np.uint64)
            x[back:] = values[:-back]
            x[back:] += np.uint64(1)
            for k in range(back):  # no word of the text before
                edge = borders[:-1] + k
                x[edge[edge < borders[1:]]] = 0
            return x

        endings = ids & _ENDING
        keys = (S.pair(before(endings, a), before(classes, b)) for a, b in FEATURES)
        return [((x >> np.uint64(20)) % np.uint64(self.rows)).astype(np.int64) + k * self.rows for k, x in enumerate(keys)]

    def probabilities(self, features: list[np.ndarray]):
        """Yield ``(span, features, p)`` for runs of tokens; ``p`` is the softmax over the classes for each one."""
        for at in range(0, len(features[0]), _STEP):
            span = slice(at, at + _STEP)
            own = [rows[span] for rows in features]
            x = self.weights[own[0]]
            for rows in own[1:]:
                x += self.weights[rows]
            x += self.prior
            np.exp(x, out=x)
            x /= (x @ np.ones(CLASSES, np.float32))[:, None]
            yield span, own, x


def _observed(model: Model, ids: np.ndarray, borders: np.ndarray, sums: np.ndarray) -> None:
    """Add the classes that follow each feature."""
    classes = model.classes(ids)
    for rows in model.features(ids, classes, borders):
        np.add.at(sums.reshape(-1), rows * CLASSES + classes, 1.0)


def _expected(model: Model, ids: np.ndarray, borders: np.ndarray, sums: np.ndarray) -> None:
    """Add the class probabilities that the model gives after each feature."""
    for _, features, p in model.probabilities(model.features(ids, model.classes(ids), borders)):
        for rows in features:
            order = np.argsort(rows, kind="stable")
            rows = rows[order]
            heads = np.flatnonzero(np.diff(rows, prepend=-1))
            sums[rows[heads]] += np.add.reduceat(p[order], heads, axis=0)


def _sums(model: Model, add):
    """Sums of ``add`` over a task's tokens, cut into blocks of weight rows."""

    def run(batches):
        sums = np.zeros(model.weights.shape)
        for batch in batches:
            for _, ids, borders in _token_slices(batch):
                add(model, ids, borders, sums)
        blocks = [x.astype(np.float32).tobytes() for x in np.split(sums, _BLOCKS)]
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(_BLOCKS, dtype=np.int32)), pa.array(blocks, pa.binary())], ["block", "sums"])

    return run


def _add_blocks(batches):
    """Sums of a partition's blocks; each partition holds whole blocks."""
    sums: dict[int, np.ndarray] = {}
    for batch in batches:
        for block, part in zip(batch.column("block").to_pylist(), batch.column("sums")):
            part = np.frombuffer(part.as_buffer(), np.float32)
            if block in sums:
                sums[block] += part
            else:
                sums[block] = part.astype(np.float64)
    if sums:
        yield pa.RecordBatch.from_arrays([pa.array(list(sums), pa.int32()), pa.array([x.astype(np.float32).tobytes() for x in sums.values()], pa.binary())], ["block", "sums"])


def _train(model: Model, training: DataFrame, tokens: int) -> None:
    """Two distributed updates of all weights: tasks sum over their texts, Spark adds the sums by block.

    Each update compares the classes observed after a feature with those that the model
    expects, and shares the step among the features (generalised iterative scaling).  Tasks read several times
    as many tokens as there are weights, so that their sums stay small beside the input.
    """
    schema = "block int, sums binary"
    tasks = max(2 * training.sparkSession.sparkContext.defaultParallelism, tokens // (4 * model.weights.size))

    def total(add) -> np.ndarray:
        parts = training.coalesce(tasks).mapInArrow(_sums(model, add), schema)
        rows = parts.repartition(_BLOCKS, "block").mapInArrow(_add_blocks, schema).collect()  # the size of the weights
        found = {r["block"]: np.frombuffer(r["sums"], np.float32) for r in rows}
        return np.concatenate([found[k] for k in range(_BLOCKS)]).reshape(-1, CLASSES) if found else np.zeros_like(model.weights)

    share = np.exp(model.prior)
    smooth = 60 * share
    observed = total(_observed) + smooth
    model.weights = (np.log(observed / (observed.sum(axis=1, keepdims=True) * share)) / len(FEATURES)).astype(np.float32)
    model.weights += (np.log(observed / (total(_expected) + smooth)) / len(FEATURES)).astype(np.float32)


def _score(model: Model, class_cost: np.ndarray):
    """Class part of each text's score, the counts of its common words, and its other words."""

    def run(batches):
        log_counts = np.log10(model.counts + 0.1)
        for batch in batches:
            for row0, ids, borders in _token_slices(batch):
                classes = model.classes(ids)
                p = np.concatenate([x[np.arange(len(x)), classes[span]] for span, _, x in model.probabilities(model.features(ids, classes, borders))])
                slot = model.slots(ids)
                common = model.tokens[slot] == ids
                logs = np.where(common, log_counts[slot], 0.0)
                own = np.where(classes < FREQUENT, logs, 0.0)
                add = lambda x: pa.array(np.add.reduceat(x, borders[:-1]))
                rare = np.concatenate([[0], np.cumsum(~common)])[borders]
                part = batch.slice(row0, len(borders) - 1)
                yield pa.RecordBatch.from_arrays(
                    [part.column("id"), part.column("held_out"), pa.array(np.diff(borders)), add(common.astype(np.int64)), add(logs), add(np.log10(np.maximum(p, 1e-30)).astype(np.float64) - class_cost[classes] - own), pa.ListArray.from_arrays(pa.array(rare.astype(np.int32)), pa.array(ids[~common].view(np.int64)))],
                    ["id", "held_out", "n_tokens", "n_common", "log_counts", "class_score", "rare"],
                )

    return run


def score_texts(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", folds: int = 10) -> DataFrame:
    """``id, held_out, n_tokens, n_known, train_tokens, base_score, score`` for each row of ``docs``.

    Tokens are words, ASCII letters lower-cased, and an end for each text.  Rows whose
    ``crc32(id) % folds`` is 0 are held out of training.  ``base_score`` is the log10
    probability by smoothed word counts.  ``score`` is that of the model: the probability of
    each token's class given the four words before (a softmax over hashed n-gram
    and skip features, trained on all training documents), times that of the word in its class.

    The weight rows grow with the fourth root of the training tokens, to 400 MB of weights at
    10^13 tokens.  Counts of common words travel with the tasks, at most one for each of
    ``2**SLOT_BITS`` slots; the other words are looked up by a join.  Null and empty texts
    consist of an end.  A null identifier counts as empty text and is held out.  Without
    training documents all words are unknown.
    """
    stages = Stages(docs.sparkSession, "language-model")
    held = F.crc32(F.coalesce(F.col(f"`{id_column}`").cast("string"), F.lit(""))) % folds == 0
    docs = docs.select(F.col(f"`{id_column}`").alias("id"), held.alias("held_out"), F.col(f"`{text_column}`").cast("string").alias("text"))
    id_type = docs.schema["id"].dataType.simpleString()
    docs = stages.keep(docs.mapInArrow(_tokenize, f"id {id_type}, held_out boolean, tokens binary"), "tokens")
    training = docs.where("NOT held_out").select("tokens")
    counts = stages.keep(training.mapInArrow(_count, "token long, count long").groupBy("token").agg(F.sum("count").alias("count")), "counts")
    total, distinct = counts.agg(F.coalesce(F.sum("count"), F.lit(0)), F.count(F.lit(1))).first()
    is_end = F.col("token") == END
    best = counts.groupBy(F.shiftrightunsigned("token", 64 - SLOT_BITS).alias("slot")).agg(F.max(F.struct(is_end.alias("end"), "count", "token")).alias("best"))
    common = best.select("best.*").toPandas().sort_values(["end", "count", "token"], ascending=False)  # one row a slot at most
    tokens, common_counts = common["token"].to_numpy(np.int64), common["count"].to_numpy(np.int64)
    top = tokens[:FREQUENT] if total else np.array([END], np.int64)
    ending = F.col("token").bitwiseAND(int(_ENDING)) % (CLASSES - FREQUENT) + FREQUENT
    by_class = counts.where(~F.col("token").isin(top.tolist())).groupBy(ending.cast("int")).agg(F.sum("count"), F.count(F.lit(1))).collect()
    size, kinds = np.zeros(CLASSES), np.zeros(CLASSES)
    for k, n, v in by_class:
        size[k], kinds[k] = n, v
    size[: len(common_counts[:FREQUENT])] = common_counts[:FREQUENT]
    prior = np.log((size + 0.1) / (size + 0.1).sum()).astype(np.float32)
    rows = _BLOCKS * int(np.ceil(2 * total**0.25 + 1))
    model = Model(top.view(np.uint64), tokens.view(np.uint64), common_counts, prior, rows)
    _train(model, training, total)
    cost = np.where(np.arange(CLASSES) < FREQUENT, 0, np.log10(size + 0.1 * (kinds + 1)))
    schema = f"id {id_type}, held_out boolean, n_tokens long, n_common long, log_counts double, class_score double, rare array<bigint>"
    parts = stages.keep(docs.mapInArrow(_score(model, cost), schema).withColumn("row", F.monotonically_increasing_id()), "parts")
    rare = parts.select("row", F.explode("rare").alias("token")).groupBy("row", "token").agg(F.count(F.lit(1)).alias("n"))
    count = F.coalesce("count", F.lit(0))
    rare = rare.join(counts, "token", "left").groupBy("row").agg(F.sum(F.when(count > 0, F.col("n")).otherwise(0)).alias("n_rare"), F.sum(F.col("n") * F.log10(count + 0.1)).alias("log_rare"))
    filled = {"n_rare": F.coalesce("n_rare", F.lit(0)), "log_rare": F.coalesce("log_rare", F.lit(0.0))}
    whole = parts.drop("rare").join(rare, "row", "left").withColumns(filled)
    logs = F.col("log_counts") + F.col("log_rare")
    return whole.select("id", "held_out", "n_tokens", (F.col("n_common") + F.col("n_rare")).alias("n_known"), F.lit(total).cast("long").alias("train_tokens"), (logs - F.col("n_tokens") * float(np.log10(total + 0.1 * (distinct + 1)))).alias("base_score"), (F.col("class_score") + logs).alias("score"))


def language_model_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per document: log10 probability by word counts and by the maximum-entropy model."""
    return score_texts(load_table(spark, sf_dir, "documents").select("doc_id", "text")).withColumnRenamed("id", "doc_id")
