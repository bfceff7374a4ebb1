"""Write pages as WARC archives and read them back, with segmented and chunked records."""

from __future__ import annotations

import base64
import gzip
import hashlib

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabprep.llm.staging import Stages
from tabprep.session import load_table

_HTTP = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
_CHUNK = 8192


def _record(kind: str, block: bytes, **fields: str) -> bytes:
    head = [f"WARC/1.1\r\nWARC-Type: {kind}\r\n"]
    head += [f"WARC-{name.replace('_', '-')}: {value}\r\n" for name, value in fields.items()]
    return "".join([*head, f"Content-Length: {len(block)}\r\n\r\n"]).encode() + block


def _chunked(payload: bytes) -> bytes:
    parts = []
    for at in range(0, len(payload), _CHUNK):
        part = payload[at : at + _CHUNK]
        parts += [b"%x\r\n" % len(part), part, b"\r\n"]
    return b"".join([*parts, b"0\r\n\r\n"])


def _unchunked(body: bytes) -> bytes:
    parts, at = [], 0
    while True:
        end = body.index(b"\r\n", at)
        size = int(body[at:end].split(b";")[0], 16)
        if size == 0:
            return b"".join(parts)
        parts.append(body[end + 2 : end + 2 + size])
        at = end + 4 + size


def _records(segment_bytes: int):
    """One row for each record: a response (in segments if it is long) or a revisit."""

    def run(batches):
        for batch in batches:
            out = []
            for page, url, payload, digest, original in zip(*(batch.column(c).to_pylist() for c in ("page", "url", "payload", "digest", "original"))):
                own = f"<urn:page:{page}:{digest}>"
                about = {"Target_URI": " ".join((url or "").split()), "Payload_Digest": "sha1:" + base64.b32encode(bytes.fromhex(digest)).decode()}
                if original is not None:
                    block = _HTTP + b"Content-Length: %d\r\n\r\n" % len(payload)
                    out.append(_record("revisit", block, Record_ID=own, **about, Profile="http://netpreserve.org/warc/1.1/revisit/identical-payload-digest", Refers_To=f"<urn:page:{original}:{digest}>"))
                    continue
                block = _HTTP + b"Transfer-Encoding: chunked\r\n\r\n" + _chunked(payload)
                if len(block) <= segment_bytes:
                    out.append(_record("response", block, Record_ID=own, **about))
                    continue
                cuts = range(0, len(block), segment_bytes)
                for number, at in enumerate(cuts, 1):
                    first, total = number == 1, {"Segment_Total_Length": str(len(block))} if number == len(cuts) else {}
                    ids = {"Record_ID": own, **about} if first else {"Record_ID": f"<urn:page:{page}:{digest}:{number}>", "Segment_Origin_ID": own}
                    out.append(_record("response" if first else "continuation", block[at : at + segment_bytes], **ids, Segment_Number=str(number), **total))
            yield pa.RecordBatch.from_arrays([pa.array(out, pa.binary())], ["record"])

    return run


_PARSED = "origin string, kind string, url string, digest string, refers_to string, number int, total long, block binary"


def _parse(batches):
    """The records of whole archive files, found by their stated lengths."""
    names = [x.split()[0] for x in _PARSED.split(", ")]
    for batch in batches:
        for cell in batch.column("content"):
            data, at, rows = cell.as_buffer().to_pybytes(), 0, []
            if data.startswith(b"\x1f\x8b"):
                data = gzip.decompress(data)
            while at < len(data):
                end = data.index(b"\r\n\r\n", at)
                lines = data[at:end].decode().split("\r\n")
                if not lines[0].startswith("WARC/"):
                    raise ValueError(f"no WARC record at byte {at}")
                head = {k.lower(): v.strip() for k, _, v in (x.partition(":") for x in lines[1:])}
                size = int(head["content-length"])
                block = data[end + 4 : end + 4 + size]
                if len(block) < size:
                    raise ValueError("the archive ends within a record")
                at = end + 8 + size
                digest = base64.b32decode(head.get("warc-payload-digest", "").removeprefix("sha1:")).hex()
                number, total = head.get("warc-segment-number"), head.get("warc-segment-total-length")
                rows.append((head.get("warc-segment-origin-id", head["warc-record-id"]), head["warc-type"], head.get("warc-target-uri"), digest, head.get("warc-refers-to"), number and int(number), total and int(total), block))
                if len(rows) == 500 or at >= len(data):
                    types = [pa.string()] * 5 + [pa.int32(), pa.int64(), pa.binary()]
                    yield pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(zip(*rows), types)], names)
                    rows = []


def _payloads(batches):
    """Decode the HTTP block of each record and check payloads against their digests."""
    for batch in batches:
        sizes, payloads = [], []
        for kind, digest, block in zip(*(batch.column(c).to_pylist() for c in ("kind", "digest", "block"))):
            head, _, body = block.partition(b"\r\n\r\n")
            fields = {k.lower(): v.strip() for k, _, v in (x.partition(b":") for x in head.split(b"\r\n")[1:])}
            if kind == "revisit":
                sizes.append(int(fields[b"content-length"]))
                payloads.append(None)
                continue
            payload = _unchunked(body) if fields.get(b"transfer-encoding") == b"chunked" else body
            if hashlib.sha1(payload).hexdigest() != digest:
                raise ValueError("a payload differs from its digest")
            sizes.append(len(payload))
            payloads.append(payload)
        yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in ("origin", "url", "kind", "digest", "refers_to")), pa.array(sizes, pa.int64()), pa.array(payloads, pa.binary())], ["origin", "url", "kind", "digest", "refers_to", "payload_bytes", "payload"])


def write_archives(pages: DataFrame, folder: str, id_column: str = "page_id", url_column: str = "url", payload_column: str = "html", min_revisit: int = 1000, segment_bytes: int = 1 << 16, records_per_file: int = 4000) -> None:
    """Write one WARC record for each row: a response, or a revisit of an equal payload.

    Of rows with equal payloads of at least ``min_revisit`` bytes, that with the largest
    identifier is the response.  Blocks over ``segment_bytes`` continue in further records.
    A null payload is empty, a null identifier is written as an empty one; repeated rows with
    the largest identifier are all responses.
    """
    pages = pages.select(F.col(f"`{id_column}`").alias("id"), F.col(f"`{url_column}`").alias("url"), F.coalesce(F.col(f"`{payload_column}`").cast("binary"), F.lit("").cast("binary")).alias("payload"))
    pages = pages.withColumn("digest", F.sha1("payload"))
    prints = pages.where(F.length("payload") >= min_revisit).select("id", "digest")
    newest = prints.groupBy("digest").agg(F.max("id").alias("newest"), F.count(F.lit(1)).alias("n")).where("n > 1").drop("n")
    old = prints.join(newest, "digest").where(~F.col("id").eqNullSafe(F.col("newest"))).distinct().select(F.col("id").alias("_id"), F.col("digest").alias("_digest"), "newest")
    marked = pages.join(old, pages["id"].eqNullSafe(old["_id"]) & (pages["digest"] == old["_digest"]), "left")
    text = lambda c: F.col(c).cast("string")
    rows = marked.select(F.coalesce(text("id"), F.lit("")).alias("page"), "url", "payload", "digest", text("newest").alias("original"))
    rows = rows.mapInArrow(_records(segment_bytes), "record binary")
    rows.select(F.col("record").cast("string")).write.option("lineSep", "\r\n\r\n").option("maxRecordsPerFile", records_per_file).option("compression", "gzip").text(folder)


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """``page, url, kind, digest, refers_to, payload_bytes, payload`` for each record in ``folder``.

    Continuation records are grouped with the record they name as their origin, put in the
    order of their segment numbers, and checked against the stated total length; chunked
    bodies are decoded and checked against their digest.  A revisit has no payload of its own.
    Missing segments raise an error.  Identical responses with one identifier come back as
    often as they were written.
    """
    records = spark.read.format("binaryFile").load(folder).select("content").mapInArrow(_parse, _PARSED)
    whole = records.where("number IS NULL").drop("number", "total")
    first = lambda c: F.max(c).alias(c)  # set in the first segment only
    parts = records.where("number IS NOT NULL").groupBy("origin", "number").agg(F.min(F.when(F.col("kind") != "continuation", F.col("kind"))).alias("kind"), first("url"), first("digest"), first("total"), F.first("block").alias("block"), F.count(F.lit(1)).alias("copies"))
    joined = parts.groupBy("origin").agg(first("kind"), first("url"), first("digest"), F.lit(None).cast("string").alias("refers_to"), first("total"), F.max("copies").alias("copies"), F.sort_array(F.collect_list(F.struct("number", "block"))).alias("segments"))
    block = F.aggregate("segments", F.lit("").cast("binary"), lambda a, x: F.concat(a, x["block"]))
    joined = joined.withColumn("block", block)
    complete = F.coalesce(F.length("block") == F.col("total"), F.lit(False))
    joined = joined.withColumn("block", F.when(complete, F.col("block")).otherwise(F.raise_error(F.concat(F.lit("segments are missing of "), "origin"))))
    joined = joined.withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("copies").cast("int")))).select(whole.columns)
    decoded = whole.unionByName(joined).mapInArrow(_payloads, "origin string, url string, kind string, digest string, refers_to string, payload_bytes long, payload binary")
    page = lambda c: F.regexp_extract(c, r"^<urn:page:(.*):[0-9a-f]{40}>$", 1)
    return decoded.select(page("origin").alias("page"), "url", "kind", "digest", page("refers_to").alias("refers_to"), "payload_bytes", "payload")


def archive_round_trip(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per page: size and digest of its payload and the type of its record, as read back from archives."""
    pages = load_table(spark, sf_dir, "pages")
    folder = f"{Stages(spark, 'warc').folder}/archives"
    write_archives(pages, folder)
    number = lambda c: F.expr(f"try_cast({c} AS BIGINT)")
    return read_archives(spark, folder).select(number("page").alias("page_id"), "payload_bytes", F.col("digest").alias("payload_digest"), F.col("kind").alias("record_type"), number("refers_to").alias("refers_to"), "url")
