"""Align the tokens of two tokenizers by the bytes they stand for."""

from __future__ import annotations

import json
import os
import re
from functools import cached_property
from itertools import chain, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, LongType, StringType, StructField, StructType

from tabprep.llm import spans as S
from tabprep.llm.staging import Stages
from tabprep.session import load_table

#: Slots for the statistics of linked pairs that travel with the tasks, each held by the most frequent pair that falls into it.
SLOTS = 1 << 18
#: Links that a task counts at once.
COUNTED = 1 << 22


#: Splits a text before byte pairs are merged: contractions, words, numbers and signs with a space before, white space.
_SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"

#: Characters of white space in a row that need the slow way.
_BLANK = 50_000


class ByteLevelTokens:
    """A byte-level tokenizer file; texts are encoded after a space, special tokens as plain text.

    Identifiers must follow the order of the merges.  Then the least identifier that two
    neighbours can form tells which ones to merge, and no list of merges is needed.
    """

    def __init__(self, file: bytes):
        from tiktoken import Encoding

        model = json.loads(file)
        vocabulary, special = model["model"]["vocab"], {x["content"] for x in model["added_tokens"]}
        merged = ("".join(x.split(" ") if isinstance(x, str) else x) for x in model["model"]["merges"])
        if any(vocabulary[token] != 256 + k for k, token in enumerate(merged)):
            raise ValueError("the identifiers of the vocabulary don't follow its merges")
        # Printable Latin-1 characters stand for their own byte, the characters from U+0100 on for the others in turn.
        own = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
        byte_of = {chr(b): b for b in own} | {chr(0x100 + k): b for k, b in enumerate(b for b in range(256) if b not in own)}
        ranks = {bytes(map(byte_of.get, token)): k for token, k in vocabulary.items() if token not in special}
        self.encoding = Encoding("byte-level", pat_str=_SPLIT, mergeable_ranks=ranks, special_tokens={})
        self.file, self.bytes = file, [b""] * (1 + max(ranks.values()))
        for token, k in ranks.items():
            self.bytes[k] = token

    @cached_property
    def tokenizer(self):
        """Encodes the same, but slowly; the fast way fails at white space of a million characters."""
        from tokenizers import Tokenizer

        tokenizer = Tokenizer.from_str(self.file.decode())
        tokenizer.encode_special_tokens = True
        return tokenizer

    def encode(self, texts: list[str]) -> list[list[int]]:
        blank = lambda t: len(t) > _BLANK and re.search(rf"\s{{{_BLANK}}}", t)
        return [self.tokenizer.encode(" " + t, add_special_tokens=False).ids if blank(t) else self.encoding.encode_ordinary(" " + t) for t in texts]


class PieceTokens:
    """A SentencePiece model that puts a blank before each text."""

    def __init__(self, file: bytes):
        from sentencepiece import SentencePieceProcessor

        self.processor = SentencePieceProcessor(model_proto=file)
        pieces = [self.processor.id_to_piece(k) for k in range(self.processor.get_piece_size())]
        self.bytes = [bytes([int(p[3:5], 16)]) if self.processor.is_byte(k) else p.replace("▁", " ").encode() for k, p in enumerate(pieces)]

    def encode(self, texts: list[str]) -> list[list[int]]:
        return self.processor.encode(texts, num_threads=1)


def coalesce_groups(a_ends: np.ndarray, b_ends: np.ndarray, a_sizes: np.ndarray, b_sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Put the tokens of both sides, given by their last byte + 1 and their length, into groups of overlapping ones.

    All tokens are sorted by start, side A first.  Where a token starts at the largest end so
    far, nothing before it reaches into it, and a new group begins; tokens that overlap expand
    the group.  Returns the tokens' numbers (those of B follow those of A) by group, A's first,
    and the number of each one's group.
    """
    ends, starts = np.concatenate([a_ends, b_ends]), np.concatenate([a_ends - a_sizes, b_ends - b_sizes])
    order = np.argsort(starts, kind="stable")
    reach = np.maximum.accumulate(ends[order])
    begins = np.zeros(len(order), np.int64)
    begins[1:] = starts[order][1:] >= reach[:-1]
    group = np.cumsum(begins)
    return order[np.argsort(2 * group + (order >= len(a_ends)), kind="stable")], group


class Aligner:
    """Both tokenizers with their tables of token bytes and of the texts that write alignments down."""

    def __init__(self, a_file: bytes, b_file: bytes):
        self.sides = ByteLevelTokens(a_file), PieceTokens(b_file)
        self.sizes = [np.array([len(x) for x in side.bytes], np.int64) for side in self.sides]
        numbers = [list(map(str, range(len(side.bytes)))) for side in self.sides]
        #: For each side: every identifier alone, after a comma, and as the first of its side in a group.
        self.written = [before + x for n, new in zip(numbers, ";|") for before in ("", ",", new) for x in n]

    def align(self, texts: list[str]) -> dict[str, pa.Array]:
        """Columns of the alignment for ``texts``; those that a tokenizer doesn't keep byte by byte have no tokens."""
        coded = [side.encode(texts) for side in self.sides]
        kept = [bool(text) and b"".join(map(self.sides[1].bytes.__getitem__, ids)) == b" " + text.encode() for text, ids in zip(texts, coded[1])]  # A keeps every byte
        coded = [[x if keep else [] for x, keep in zip(ids, kept)] for ids in coded]
        flat = [np.fromiter(chain.from_iterable(ids), np.int64) for ids in coded]
        borders = [np.concatenate([[0], np.cumsum([len(x) for x in ids])]).astype(np.int64) for ids in coded]
        sizes = [table[ids] for table, ids in zip(self.sizes, flat)]
        ends = list(map(np.cumsum, sizes))
        order, group = coalesce_groups(*ends, *sizes)
        on_b, ids, texts_at = order >= len(flat[0]), np.concatenate(flat)[order], borders[0] + borders[1]
        new_group, new_side = np.diff(group, prepend=-1) > 0, np.diff(on_b, prepend=True)
        how = np.where(new_group | new_side, 2, 1)
        how[texts_at[:-1][np.diff(texts_at) > 0]] = 0
        strings = list(map(self.written.__getitem__, (np.where(on_b, 3 * len(self.sizes[0]) + how * len(self.sizes[1]), how * len(self.sizes[0])) + ids).tolist()))
        last_b = np.flatnonzero(np.append(new_group[1:], True)) if len(order) else order
        last_a = np.flatnonzero(on_b & new_side) - 1
        upto = np.searchsorted(last_b, texts_at).astype(np.int32)
        listed = lambda x: pa.ListArray.from_arrays(pa.array(upto), pa.array(x.astype(np.int32)))
        before = np.concatenate([[0], ends[0]])[borders[0][:-1]] + 1  # bytes of earlier texts, and the space before this one
        return {
            "n_a": pa.array(np.diff(borders[0])), "n_b": pa.array(np.diff(borders[1])),
            "groups": pa.array(["".join(strings[x:y]) for x, y in pairwise(texts_at.tolist())], pa.string()),
            "group_ends": listed(ends[0][order[last_a]] - np.repeat(before, np.diff(upto))), "linked_a": listed(ids[last_a]), "linked_b": listed(ids[last_b]),
        }


_ALIGNERS: dict[tuple[int, int], Aligner] = {}


def _align(a_file: bytes, b_file: bytes):
    def run(batches):
        key = hash(a_file), hash(b_file)
        aligner = _ALIGNERS.get(key) or _ALIGNERS.setdefault(key, Aligner(a_file, b_file))
        for batch in batches:
            texts = batch.column("text")
            for row0, _, offsets in S.slices(texts, 1 << 20):
                rows = len(offsets) - 1
                found = aligner.align([x or "" for x in texts.slice(row0, rows).to_pylist()])
                yield pa.RecordBatch.from_arrays([batch.column("doc").slice(row0, rows), *found.values()], ["doc", *found])

    return run


def align_tokenizers(docs: DataFrame, a_path: str, b_path: str, text_column: str = "text") -> DataFrame:
    """``docs`` with the alignment of each text's tokens: byte-level tokens A, SentencePiece tokens B.

    ``groups`` writes it down as ``a1,a2|b1;a3|b2,b3``: the smallest groups of neighbouring
    identifiers that stand for the same bytes.  ``group_ends`` are their ends in the UTF-8 text,
    ``linked_a`` and ``linked_b`` the identifiers of the two tokens that end there, and ``n_a``
    and ``n_b`` the numbers of tokens.  A is encoded with a space before the text, as B adds one.

    Null and empty texts have no tokens, nor have texts that a tokenizer changes (a ``▁`` reads
    as a space in B).  Special tokens inside texts are plain text.  Columns named as the new
    ones are replaced, other columns and repeated rows pass through.
    """
    new = [StructField("n_a", LongType()), StructField("n_b", LongType()), StructField("groups", StringType()), *(StructField(c, ArrayType(IntegerType())) for c in ("group_ends", "linked_a", "linked_b"))]
    names = [f.name for f in new]
    packed = docs.select(F.struct(*(F.col(f"`{c}`") for c in docs.columns if c not in names)).alias("doc"), F.col(f"`{text_column}`").cast("string").alias("text"))
    aligned = packed.mapInArrow(_align(Path(a_path).read_bytes(), Path(b_path).read_bytes()), StructType([packed.schema["doc"], *new]))
    return aligned.select("doc.*", *names)


def _count_pairs(batches):
    """How often each pair is linked, added up over many texts before anything is sent on."""

    def counted(parts):
        pairs, n = np.unique(np.concatenate(parts), return_counts=True)
        return pa.RecordBatch.from_arrays([pa.array(pairs), pa.array(n)], ["pair", "links"])

    parts, have = [], 0
    for batch in batches:
        a, b = (batch.column(c).flatten().to_numpy().astype(np.int64) for c in ("linked_a", "linked_b"))
        parts.append(a << 32 | b)
        have += len(a)
        if have >= COUNTED:
            yield counted(parts)
            parts, have = [], 0
    if have:
        yield counted(parts)


def count_links(aligned: DataFrame) -> DataFrame:
    """``pair, links, best`` for each linked pair of identifiers (A's in the high 32 bits, B's in the low ones).

    ``links`` is its number of links in all texts, ``best`` whether no other A has more with this B.
    """
    counts = aligned.select("linked_a", "linked_b").mapInArrow(_count_pairs, "pair long, links long").groupBy("pair").agg(F.sum("links").alias("links"))
    most = counts.groupBy(F.col("pair").bitwiseAND(0xFFFFFFFF).alias("b")).agg(F.max("links").alias("most"))
    return counts.join(most, F.col("pair").bitwiseAND(0xFFFFFFFF) == F.col("b")).select("pair", "links", (F.col("links") == F.col("most")).alias("best"))


def _slot(pairs: np.ndarray, slots: int) -> np.ndarray:
    return (S.pair(pairs.view(np.uint64), np.uint64(1)) % np.uint64(slots)).astype(np.int64)


def _table(slots: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Pair, links and best for each slot; a slot without a pair holds -1."""
    return np.full(slots, -1, np.int64), np.zeros(slots, np.int64), np.zeros(slots, bool)


def _best_of_slots(slots: int):
    """The most frequent pair of each slot among a task's pairs."""

    def run(batches):
        pair, links, best = _table(slots)
        for batch in batches:
            p, n, top = (batch.column(c).to_numpy(zero_copy_only=False) for c in ("pair", "links", "best"))
            order = np.lexsort((p, n))  # the last one that is written to a slot stays
            p, n, top = p[order], n[order], top[order]
            slot = _slot(p, slots)
            more = (n > links[slot]) | (n == links[slot]) & (p > pair[slot])
            slot = slot[more]
            pair[slot], links[slot], best[slot] = p[more], n[more], top[more]
        used = np.flatnonzero(pair >= 0)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(pair[used]), pa.array(links[used]), pa.array(best[used])], ["slot", "pair", "links", "best"])

    return run


def _add_common(pair: np.ndarray, links: np.ndarray, best: np.ndarray):
    """Sums over each text's links by the common pairs, and its other pairs."""

    def run(batches):
        for batch in batches:
            linked = batch.column("linked_a")
            a, b = (batch.column(c).flatten().to_numpy().astype(np.int64) for c in ("linked_a", "linked_b"))
            borders = np.concatenate([[0], np.cumsum(linked.value_lengths().to_numpy())]).astype(np.int64)
            pairs = a << 32 | b
            slot = _slot(pairs, len(pair))
            known = pair[slot] == pairs
            upto = lambda x: np.concatenate([[0], np.cumsum(x)])[borders]
            add = lambda x: pa.array(np.diff(upto(np.where(known, x[slot], 0).astype(np.int64))))
            rest = pa.ListArray.from_arrays(pa.array(upto(~known).astype(np.int32)), pa.array(pairs[~known]))
            yield pa.RecordBatch.from_arrays([batch.column("row"), add(best), add(links), rest], ["row", "n_best", "count_sum", "rest"])

    return run


def link_support(aligned: DataFrame, stages: Stages, slots: int = SLOTS) -> DataFrame:
    """``aligned``, stored, with ``n_best`` and ``count_sum``: how well the corpus supports each text's links.

    ``count_sum`` adds up the corpus-wide counts of the linked pairs, ``n_best`` counts the links
    whose pair is the most frequent one of its B identifier.  The counts of common pairs, at
    most ``slots`` of them, travel with the tasks; the others are looked up by a join.
    """
    new = ["n_best", "count_sum"]
    aligned = stages.keep(aligned.drop(*new).select(F.struct("*").alias("doc"), F.monotonically_increasing_id().alias("row")), "aligned")
    links = aligned.select("row", "doc.linked_a", "doc.linked_b")
    counts = stages.keep(count_links(links), "counts")
    held = counts.mapInArrow(_best_of_slots(slots), "slot long, pair long, links long, best boolean").groupBy("slot").agg(F.max(F.struct("links", "pair", "best")).alias("h")).select("slot", "h.*").toPandas()
    common = _table(slots)
    for values, name in zip(common, ("pair", "links", "best")):
        values[held["slot"]] = held[name]
    sums = stages.keep(links.mapInArrow(_add_common(*common), "row long, n_best long, count_sum long, rest array<bigint>"), "sums")
    rare = sums.select("row", F.explode("rest").alias("pair")).join(counts, "pair").select("row", F.col("best").cast("long").alias("n_best"), F.col("links").alias("count_sum"))
    sums = sums.select("row", *new).unionByName(rare).groupBy("row").agg(*(F.sum(c).alias(c) for c in new))
    return aligned.join(sums, "row").select("doc.*", *new)


def alignment_report(spark: SparkSession, sf_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Per document: tokens of both tokenizers, groups, links with their support in the corpus, and the digest of the groups."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    docs = load_table(spark, sf_dir, "documents").select("doc_id", "text")
    aligned = align_tokenizers(docs, os.path.join(folder, "byte_bpe_50k.json"), os.path.join(folder, "piece_bpe_32k.model"))
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256))
    aligned = aligned.select("doc_id", "n_a", "n_b", F.size("group_ends").cast("long").alias("n_groups"), F.size("linked_a").cast("long").alias("n_links"), digest.alias("groups_sha256"), "linked_a", "linked_b")
    found = link_support(aligned, Stages(spark, "alignment"))
    return found.select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")
