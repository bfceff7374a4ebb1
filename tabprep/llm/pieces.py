"""Encode texts as SentencePiece ids with the source bytes of every piece, and decode them."""

from __future__ import annotations

import hashlib
import os

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StringType, StructField, StructType

from tabprep.llm import spans as S
from tabprep.llm.staging import small_batches
from tabprep.session import load_table

_BLANK = "▁".encode()


class CharacterMap:
    """The normaliser's compiled character map: a double-array trie and the texts it leads to.

    A trie cell holds, from its low bits: a label byte, whether a value follows, and the
    offset of its children (in units of 256 if bit 9 is set).  Value cells hold a position in
    the block of zero-ended replacement texts.
    """

    def __init__(self, blob: bytes):
        size = int.from_bytes(blob[:4], "little")
        self.cells = np.frombuffer(blob, "<u4", size // 4, 4).tolist() if blob else []
        self.texts = blob[4 + size :]

    def longest(self, data: bytes, at: int) -> tuple[bytes, int] | None:
        """The replacement of the longest known prefix of ``data[at:]``, and the prefix's length."""
        if not self.cells:
            return None
        children = lambda cell: (cell >> 10) << ((cell & 0x200) >> 6)
        place, found = children(self.cells[0]), None
        for length, byte in enumerate(data[at : at + 256], 1):
            place ^= byte
            cell = self.cells[place] if place < len(self.cells) else 0
            if cell & 0x800000FF != byte:
                break
            place ^= children(cell)
            if cell >> 8 & 1:
                start = self.cells[place] & 0x7FFFFFFF
                found = self.texts[start : self.texts.index(b"\0", start)], length
        return found


class Encoder:
    """A SentencePiece model that also tells which source bytes each piece stands for."""

    def __init__(self, model: bytes):
        from sentencepiece import SentencePieceProcessor, sentencepiece_model_pb2

        proto = sentencepiece_model_pb2.ModelProto.FromString(model)
        self.spec, self.processor = proto.normalizer_spec, SentencePieceProcessor(model_proto=model)
        self.map = CharacterMap(self.spec.precompiled_charsmap)
        is_byte = [p.type == 6 for p in proto.pieces]
        self.sizes = np.array([1 if b else len(p.piece.encode()) for b, p in zip(is_byte, proto.pieces)], np.int64)
        #: Normalising only turns spaces into blanks and puts one before each text.
        self.plain = not self.map.cells and self.spec.add_dummy_prefix and not self.spec.remove_extra_whitespaces and self.spec.escape_whitespaces and proto.trainer_spec.byte_fallback

    def normalize(self, text: bytes) -> tuple[bytes, np.ndarray]:
        """The normalised text, and the source offset of each of its bytes and of its end."""
        spec, out, source = self.spec, bytearray(), []
        at, blank = 0, _BLANK if spec.escape_whitespaces else b" "
        parts: list[tuple[bytes, int, int]] = []
        while at < len(text):
            hit = self.map.longest(text, at)
            if hit is None:
                lead = text[at]
                size = 1 if lead < 0xC0 else 2 if lead < 0xE0 else 3 if lead < 0xF0 else 4
                hit = text[at : at + size], size
            parts.append((hit[0], at, at + hit[1]))
            at += hit[1]
        if spec.remove_extra_whitespaces:
            while parts and parts[0][0] in (b" ", b""):
                parts.pop(0)
            while parts and parts[-1][0] in (b" ", b""):
                parts.pop()
        if parts and spec.add_dummy_prefix:
            out += blank
            source += [parts[0][1]] * len(blank)
        spaced = False
        for piece, start, _ in parts:
            for byte in piece:
                if byte != 0x20:
                    out.append(byte)
                    source.append(start)
                elif not (spaced and spec.remove_extra_whitespaces):
                    out += blank
                    source += [start] * len(blank)
                spaced = byte == 0x20
        if spec.remove_extra_whitespaces:
            while out.endswith(blank):
                del out[-len(blank) :], source[-len(blank) :]
        return bytes(out), np.array([*source, parts[-1][2] if parts else len(text)], np.int64)

    def encode(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Ids of all rows, the rows' borders in them, and the first and last source byte of each piece."""
        raw = data.tobytes()
        coded = self.processor.encode([raw[a:b].decode() for a, b in zip(offsets[:-1], offsets[1:])], num_threads=1)
        borders = np.concatenate([[0], np.cumsum([len(x) for x in coded])]).astype(np.int64)
        ids = np.concatenate([np.array(x, np.int64) for x in coded])
        if self.plain:
            size = np.where(data == 0x20, 3, 1)  # a space becomes a three-byte blank, and so does each text's start
            filled = np.diff(offsets) > 0
            source = np.repeat(np.arange(len(data)), size)
            prefix = 3 * np.cumsum(np.concatenate([[0], filled]))[:-1]
            length = np.concatenate([[0], np.cumsum(size)])
            row = np.repeat(np.arange(len(offsets) - 1), np.diff(borders))
            ends = np.cumsum(self.sizes[ids]) - prefix[row] - 3  # in the escaped text, without the added blanks
            starts = ends - self.sizes[ids]
            if len(ids) and int(ends[-1]) != length[-1]:
                raise ValueError("the pieces do not add up to the normalised text")
            first = np.maximum(starts, length[offsets[row]])
            begin = np.where(first < len(source), source[np.minimum(first, max(len(source) - 1, 0))], len(data)) if len(source) else first
            end = np.where(ends > length[offsets[row]], source[np.maximum(ends - 1, 0)] + 1, offsets[row]) if len(source) else ends
            return ids, borders, begin - offsets[row], end - offsets[row]
        begins, ends = [], []
        for a, b, own in zip(offsets[:-1], offsets[1:], coded):
            normal, source = self.normalize(raw[a:b])
            sizes = self.sizes[np.array(own, np.int64)]
            if self.processor.unk_id() in own:  # an unknown piece is as long as what it stands for
                sizes = np.array([len(x.encode()) for x in self.processor.encode(raw[a:b].decode(), out_type=str)])
            upto = np.concatenate([[0], np.cumsum(sizes)]).astype(np.int64)
            if upto[-1] != len(normal):
                raise ValueError("the pieces do not add up to the normalised text")
            begins.append(source[upto[:-1]])
            ends.append(source[upto[1:]])
        return ids, borders, np.concatenate(begins), np.concatenate(ends)


_ENCODERS: dict[str, Encoder] = {}


def _encode(model: bytes):
    key = hashlib.sha256(model).hexdigest()

    def run(batches):
        encoder = _ENCODERS.get(key) or _ENCODERS.setdefault(key, Encoder(model))
        for batch in batches:
            rest = [c for c in batch.schema.names if c != "_text"]
            for row0, data, offsets in S.slices(batch.column("_text"), 1 << 20):
                ids, borders, begins, ends = encoder.encode(data, offsets)
                lists = [x.tolist() for x in np.split(ids, borders[1:-1])]
                decoded = encoder.processor.decode(lists, num_threads=1)
                border = pa.array(borders.astype(np.int32))
                as_list = lambda x: pa.ListArray.from_arrays(border, pa.array(x.astype(np.int32)))
                part = batch.slice(row0, len(offsets) - 1)
                yield pa.RecordBatch.from_arrays([*(part.column(c) for c in rest), as_list(ids), as_list(begins), as_list(ends), pa.array(decoded, pa.string())], [*rest, "ids", "begins", "ends", "decoded"])

    return run


def encode_pieces(docs: DataFrame, model_path: str, text_column: str = "text") -> DataFrame:
    """``docs`` with ``ids``, ``begins``, ``ends`` (arrays of int) and ``decoded`` (string).

    Ids are those of the sentencepiece library for the whole text, without begin and end
    marks.  Piece k stands for the source bytes ``begins[k]`` up to ``ends[k]`` (UTF-8); the
    blank that the model puts before a text has no source byte.  ``decoded`` is the text of
    the ids.  The model file is read where the job starts and travels with it.

    Null and empty texts have no ids and an empty decoded text.  Columns with the new names
    are replaced; other columns and repeated rows pass through.
    """
    with open(model_path, "rb") as file:
        model = file.read()
    small_batches(docs.sparkSession)
    new = ["ids", "begins", "ends", "decoded"]
    source = docs.withColumn("_text", F.coalesce(F.col(f"`{text_column}`").cast("string"), F.lit(""))).drop(*new)
    fields = [f for f in source.schema.fields if f.name != "_text"]
    schema = StructType([*fields, *(StructField(c, ArrayType(IntegerType())) for c in new[:3]), StructField("decoded", StringType())])
    return source.mapInArrow(_encode(model), schema)


def piece_report(spark: SparkSession, sf_dir: str, model_path: str | None = None) -> DataFrame:
    """Per document: number and digest of its piece ids, digest of the decoded text, and the source bytes covered."""
    path = model_path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    coded = encode_pieces(load_table(spark, sf_dir, "documents").select("doc_id", "text"), path)
    return coded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
        F.coalesce(F.get("ends", F.size("ids") - 1), F.lit(0)).cast("long").alias("bytes_covered"),
    )
