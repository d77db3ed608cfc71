"""Web archives (WARC 1.1): writing pages as records and reading archives back.

A page's HTTP message is stored with chunked transfer framing. A message longer
than a record may hold is cut into segments: a first record and continuation
records that name it as their origin. Reading groups segments by that origin,
orders them by number, verifies the total length and decodes the framing.

Files are written by Spark's text writer with the blank lines that end a record
as line separator, and read by its text reader with the word that opens a record
as line separator, so both work on any file system that Spark reaches. A file is one
gzip stream, made to be read from start to end and not to look up single records.
"""

from __future__ import annotations

import base64
import re
from collections.abc import Iterator
from datetime import UTC, datetime
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobtide.llm.common import CHUNK_BYTES
from jobtide.operators.joins import join_per_key

CRLF = b"\r\n"
MARK = b"WARC/"
HEAD_END = re.compile(rb"\r?\n\r?\n")
HTTP_HEAD = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
RECORD_SCHEMA = ("record_id string, record_type string, target_uri string, refers_to string, "
                 "segment int, origin_id string, total_length bigint, block binary")


def chunked(payload: bytes, size: int = 8192) -> bytes:
    """A payload in chunked transfer framing."""
    parts = [b"%x\r\n%b\r\n" % (len(p), p) for p in (payload[i:i + size] for i in range(0, len(payload), size))]
    return b"".join([*parts, b"0\r\n\r\n"])


def message_payload(message: bytes) -> bytes:
    """The payload of an HTTP message, with chunked framing taken off. Raises ValueError if chunks are cut short."""
    head, _, body = message.partition(b"\r\n\r\n")
    if not re.search(rb"^transfer-encoding:.*\bchunked\s*$", head, re.IGNORECASE | re.MULTILINE):
        return body
    parts, at = [], 0
    while True:
        end = body.index(CRLF, at)
        size = int(body[at:end].partition(b";")[0], 16)
        if not size:
            return b"".join(parts)
        part = body[end + 2:end + 2 + size]
        if len(part) < size:
            raise ValueError("a chunk is cut short")
        parts.append(part)
        at = end + 2 + size + 2


def record(kind: str, record_id: str, block: bytes, date: str, **fields: str | int | None) -> bytes:
    """A WARC record without the two line ends that close it. Fields with no value are left out."""
    named = {"WARC-Type": kind, "WARC-Record-ID": f"<{record_id}>", "WARC-Date": date,
             **{"WARC-" + k.replace("_", "-"): v for k, v in fields.items()},
             "Content-Type": "application/http; msgtype=response", "Content-Length": len(block)}
    lines = [f"{k}: {v}" for k, v in named.items() if v is not None]
    return "\r\n".join(["WARC/1.1", *lines, "", ""]).encode() + block


def page_records(page: str, url: str | None, payload: bytes, sha1: str, same_as: str | None, date: str,
                 segment_bytes: int) -> Iterator[bytes]:
    """The records of one page: a revisit, a response, or a response and its continuations."""
    name = f"urn:page:{page}"
    shared = {"Target_URI": url and re.sub(r"[\r\n]+", "%0A", url),
              "Payload_Digest": "sha1:" + base64.b32encode(bytes.fromhex(sha1)).decode()}
    if same_as is not None:
        yield record("revisit", name, HTTP_HEAD + CRLF, date, Profile=SAME_PAYLOAD, Refers_To=f"<urn:page:{same_as}>", **shared)
        return
    message = HTTP_HEAD + b"Transfer-Encoding: chunked\r\n\r\n" + chunked(payload)
    if len(message) <= segment_bytes:
        yield record("response", name, message, date, **shared)
        return
    yield record("response", name, message[:segment_bytes], date, Segment_Number=1, **shared)
    for n, i in enumerate(range(segment_bytes, len(message), segment_bytes), 2):
        last = i + segment_bytes >= len(message)
        yield record("continuation", f"{name}:{n}", message[i:i + segment_bytes], date, Segment_Number=n,
                     Segment_Origin_ID=f"<{name}>", Segment_Total_Length=len(message) if last else None)


def write_archives(pages: DataFrame, path: str, id_col: str = "page_id", url_col: str = "url", html_col: str = "html",
                   same_from: int = 1000, segment_bytes: int = 32768, records_per_file: int = 10000) -> None:
    """Write each page as a record into gzip-compressed archives in the new folder ``path``.

    Of pages with equal payloads of at least ``same_from`` bytes, the one with
    the largest id is stored and the others are revisits of it. A null payload
    is stored as an empty one. Ids name the records, so rows without an id share
    a name, and rows repeated under one id are read back once.
    """
    html = F.coalesce(F.col(html_col).cast("string"), F.lit("")).cast("binary")
    rows = pages.select(F.col(id_col).alias("id"), F.col(url_col).cast("string").alias("url"), html.alias("payload"))
    keys = rows.where(F.octet_length("payload") >= same_from).select("id", F.sha1("payload").alias("sha1"))
    stored = keys.groupBy("sha1").agg(F.max("id").alias("same_as"), F.min("id").alias("least")).where("least != same_as")
    revisits = join_per_key(keys, stored, "sha1", how="inner").where("id != same_as").select("id", "same_as").distinct()
    date = datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in zip(*batch.columns, strict=True):
                page, url, payload, sha1, same_as = (v.as_py() for v in row)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(list(page_records(page, url, payload, sha1, same_as, date, segment_bytes)), pa.binary())],
                    ["value"])

    text = F.coalesce(F.col("id").cast("string"), F.lit(""))
    (rows.join(revisits, "id", "left")
     .select(text, "url", "payload", F.sha1("payload"), F.col("same_as").cast("string"))
     .mapInArrow(run, "value binary").select(F.col("value").cast("string"))
     .write.option("lineSep", "\r\n\r\n").option("compression", "gzip").option("maxRecordsPerFile", records_per_file)
     .text(path))


def parse_records(pieces: Iterator[bytes]) -> Iterator[dict]:
    """The records of an archive, as rows of ``RECORD_SCHEMA``.

    ``pieces`` are what stands between the archive's ``MARK``s. A mark inside a record
    cuts it in several pieces; its length tells how many belong to it.
    """
    if (first := next(pieces, b"")).strip():
        raise ValueError(f"not a WARC record: {first[:40]!r}")
    for piece in pieces:
        while not (head := HEAD_END.search(piece)):
            piece += MARK + _next_piece(pieces, piece)
        fields: dict[str, str] = {}
        for line in piece[:head.start()].decode("utf-8", "replace").splitlines()[1:]:
            name, _, value = line.partition(":")
            fields[name.strip().lower()] = value.strip()
        end = head.end() + int(fields["content-length"])
        parts, size = [piece], len(piece)
        while size < end:
            parts.append(_next_piece(pieces, piece))
            size += len(MARK) + len(parts[-1])
        whole = MARK.join(parts)
        if whole[end:].strip():
            raise ValueError(f"record {fields.get('warc-record-id')} is longer than it says")

        def number(name: str, fields: dict[str, str] = fields) -> int | None:
            return int(fields[name]) if name in fields else None

        def uri(name: str, fields: dict[str, str] = fields) -> str | None:
            return fields[name].strip("<>") if name in fields else None

        yield {"record_id": uri("warc-record-id"), "record_type": fields["warc-type"],
               "target_uri": uri("warc-target-uri"), "refers_to": uri("warc-refers-to"),
               "segment": number("warc-segment-number"), "origin_id": uri("warc-segment-origin-id"),
               "total_length": number("warc-segment-total-length"), "block": whole[head.end():end]}


def _next_piece(pieces: Iterator[bytes], piece: bytes) -> bytes:
    if (more := next(pieces, None)) is None:
        raise ValueError(f"a record is cut short: {piece[:200]!r}")
    return more


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """``record_id, record_type, target_uri, refers_to, payload`` of every response and revisit in a folder of archives.

    Segmented records come back whole. The payload is null for revisits, and
    for messages with missing segments, a wrong total length or broken framing.
    Compressed archives (``*.gz``) are read record by record, whatever their size.
    Plain ones (``*.warc``) are held whole by a task and have to fit its memory.
    """
    schema = spark.createDataFrame([], RECORD_SCHEMA).schema
    arrow = pa.schema([(f.name, {"string": pa.string(), "int": pa.int32(), "bigint": pa.int64(),
                                 "binary": pa.binary()}[f.dataType.simpleString()]) for f in schema])

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = ((file.as_py(), value.as_py()) for batch in batches for file, value in zip(*batch.columns, strict=True))
        held, size = [], 0
        for _, archive in groupby(rows, itemgetter(0)):
            for row in parse_records(piece for _, value in archive for piece in value.split(MARK)):
                held.append(row)
                size += len(row["block"])
                if size > CHUNK_BYTES:
                    yield pa.RecordBatch.from_pylist(held, arrow)
                    held, size = [], 0
        yield pa.RecordBatch.from_pylist(held, arrow)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            payloads = []
            for kind, blocks, total in zip(*(batch.column(c) for c in ("record_type", "blocks", "total_length")), strict=True):
                message = b"".join(blocks.as_py())
                whole = kind.as_py() == "response" and total.as_py() in (None, len(message))
                try:
                    payloads.append(message_payload(message) if whole else None)
                except ValueError:
                    payloads.append(None)
            yield pa.RecordBatch.from_arrays([*batch.columns[:4], pa.array(payloads, pa.binary())],
                                             [*batch.schema.names[:4], "payload"])

    file = F.col("_metadata.file_path").alias("file")
    packed = (spark.read.option("pathGlobFilter", "*.gz").option("lineSep", MARK.decode()).text(path)
              .select(file, F.col("value").cast("binary").alias("value")))
    plain = spark.read.format("binaryFile").option("pathGlobFilter", "*.warc").load(path).select(file, F.col("content").alias("value"))
    records = packed.unionByName(plain).mapInArrow(parse, RECORD_SCHEMA).where("record_type IN ('response', 'revisit', 'continuation')")
    head = ["record_id", "record_type", "target_uri", "refers_to"]
    single = records.where("segment IS NULL").select(*head, F.array("block").alias("blocks"), "total_length")
    # One message's segments form a group: it is as large as that message.
    first = F.col("segment") == 1
    parts = F.sort_array(F.collect_set(F.struct("segment", "block")))
    joined = (records.where("segment IS NOT NULL").groupBy(F.coalesce("origin_id", "record_id").alias("record_id"))
              .agg(*[F.max(F.when(first, F.col(c))).alias(c) for c in head[1:]], parts.alias("parts"),
                   F.coalesce(F.max("total_length"), F.lit(-1)).alias("total_length"))
              .where("record_type IS NOT NULL")
              .select(*head, F.col("parts.block").alias("blocks"), "total_length"))
    return single.unionByName(joined).mapInArrow(
        decode, "record_id string, record_type string, target_uri string, refers_to string, payload binary")
