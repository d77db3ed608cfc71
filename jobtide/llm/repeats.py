"""Removing byte strings that an earlier document already has, by prefix-free parsing.

Every text is parsed into overlapping phrases at triggers, the places where a
rolling hash is smallest in its surroundings. Triggers are as dense as needed for
every 50-byte string to hold one, and the string alone decides which. So each
string lies in exactly one phrase of its document, and equal strings in any two
documents sit at the same trigger.

The parse is much shorter than the text. Sorting it by trigger and phrase brings
equal phrases together: all but those of the first document are repeats as a
whole. Where one trigger stands in different phrases, these share some of their
strings at most, and only there the strings themselves are sorted and compared.
Strings are told apart by 128 bits of hashes, half of the trigger and half of
the string.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from jobtide.llm.common import chunks, id_and_bytes, written
from jobtide.session import Scratch

TRIGGER_BYTES = 20
CHUNK = 2_000_000
ODD = 0x9E3779B97F4A7C15
LETTERS = np.random.default_rng(50).integers(0, 2 ** 64, 256, np.uint64)


def _mixed(x: np.ndarray) -> np.ndarray:
    """Well-spread 64-bit values (the finalising steps of splitmix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class Rolling:
    """Hashes of any substring of a joined run of texts, from running sums."""

    def __init__(self, text: np.ndarray):
        n = len(text) + 1
        up, down = (np.full(n, b % 2 ** 64, np.uint64) for b in (ODD, pow(ODD, -1, 2 ** 64)))
        up[0] = down[0] = 1
        self.up = np.cumprod(up)
        self.sums = np.concatenate([[np.uint64(0)], np.cumsum(LETTERS[text] * np.cumprod(down)[:-1])])

    def hashes(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """``end`` may be any number of bytes after ``start``; the length is part of the hash."""
        return _mixed((self.sums[end] - self.sums[start]) * self.up[start]
                      + (end - start).astype(np.uint64))


def phrases(texts: list[bytes], width: int) -> tuple[np.ndarray, ...]:
    """Trigger hash, phrase hash, text number, start and number of ``width``-byte strings of each phrase."""
    sizes = np.fromiter(map(len, texts), np.int64, len(texts))
    joined = np.frombuffer(b"".join(texts), np.uint8)
    if len(joined) < width:
        return tuple(np.zeros(0, t) for t in (np.uint64, np.uint64, np.int64, np.int64, np.int64))
    rolling = Rolling(joined)
    at = np.arange(len(joined) - TRIGGER_BYTES + 1)
    trigger = rolling.hashes(at, at + TRIGGER_BYTES)
    least = (trigger >> np.uint64(32) << np.uint64(32)) | at.astype(np.uint64)
    span, reach = width - TRIGGER_BYTES + 1, 1
    while reach < span:
        step = min(reach, span - reach)
        least = np.minimum(least[:-step], least[step:])
        reach += step
    place = (least & np.uint64(2 ** 32 - 1)).astype(np.int64)
    ends = np.cumsum(sizes)
    text = np.repeat(np.arange(len(texts)), sizes)[:len(place)]
    start = np.flatnonzero(np.arange(len(place)) + width <= ends[text])
    if not len(start):
        return phrases([], width)
    new = np.flatnonzero(np.r_[True, (np.diff(place[start]) != 0) | (np.diff(start) != 1)])
    first, last = start[new], start[np.r_[new[1:], len(start)] - 1]
    return (trigger[place[first]], rolling.hashes(first, last + width), text[first],
            first - (ends - sizes)[text[first]], last - first + 1)


SORTED = ["trigger", "phrase", "id", "at", "n"]


def _sortable(ids: pa.Array, trigger: np.ndarray, phrase: np.ndarray, row: np.ndarray, at: np.ndarray,
              n: np.ndarray) -> pa.RecordBatch:
    """Rows of ``SORTED``, those that repeat one of a smaller id among them marked by a null ``phrase``.

    The trigger of a marked row is a mere number, so that a phrase common to
    very many documents does not pile up in one place when rows are dealt out.
    """
    rank = pc.rank(ids, sort_keys="ascending", tiebreaker="dense").to_numpy().astype(np.int64)[row]
    order = np.lexsort((rank, phrase, trigger))
    new = np.flatnonzero(np.r_[True, (np.diff(trigger[order]) != 0) | (np.diff(phrase[order]) != 0)][:len(order)])
    least = np.repeat(rank[order[new]], np.diff(np.r_[new, len(order)]))
    again = np.zeros(len(order), bool)
    again[order] = rank[order] > least
    trigger = np.where(again, _mixed(trigger + (row * 2 ** 32 + at).astype(np.uint64)), trigger)
    return pa.RecordBatch.from_arrays(
        [pa.array(trigger.view(np.int64)), pa.array(phrase.view(np.int64), mask=again), ids.take(pa.array(row)),
         pa.array(at.astype(np.int32)), pa.array(n.astype(np.int32))], SORTED)


def _parse(texts: DataFrame, width: int) -> DataFrame:
    """The parse of all ``id, text`` as rows of ``SORTED``."""
    id_type = texts.schema["id"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for begin, part in chunks(batch, size=CHUNK):
                trigger, phrase, text, at, n = phrases(part, width)
                yield _sortable(batch.column(0), trigger, phrase, text + begin, at, n)

    return texts.mapInArrow(run, f"trigger bigint, phrase bigint, id {id_type}, at int, n int")


def _shared_strings(texts: DataFrame, edges: DataFrame, width: int) -> DataFrame:
    """``id, at, n``: the strings in the phrases ``id, trigger, at, n`` that a smaller id has at the same trigger.

    Phrases travel as bytes and are only cut into strings where those of one trigger have met.
    """
    by_id = edges.groupBy("id").agg(F.collect_list(F.struct("trigger", "at", "n")).alias("edges"))
    held = (texts.join(by_id, "id").select("id", "text", F.explode("edges").alias("e"))
            .select("e.trigger", "id", "e.at", "e.n", F.substring("text", F.col("e.at") + 1, F.col("e.n") + width - 1).alias("bytes"))
            .repartition("trigger"))
    cut = F.transform(F.sequence(F.lit(1), F.col("n")), lambda i: F.xxhash64(F.substring("bytes", i, F.lit(width))))
    strings = held.select("trigger", "id", "at", F.posexplode(cut).alias("i", "string"))
    owner = F.min("id").over(Window.partitionBy("trigger", "string"))
    return (strings.withColumn("owner", owner).where("id > owner")
            .select("id", (F.col("at") + F.col("i")).alias("at"), F.lit(1).alias("n")))


def repeated_spans(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", width: int = 50) -> DataFrame:
    """``id, spans``: where a text holds strings of ``width`` bytes that a smaller id's text holds too.

    ``spans`` has ``at, n``: the first string's byte offset and the number of strings
    that start there in a row; spans may overlap. Documents without any, with a
    null id or shorter than ``width`` have no row. Repeated rows of one id are
    one document.
    """
    scratch = Scratch(docs.sparkSession, "repeats")
    texts = id_and_bytes(docs, id_col, text_col).where("id IS NOT NULL")
    by_phrase = Window.partitionBy("trigger").orderBy("phrase", "id")
    whole = by_phrase.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    so_far = by_phrase.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    parsed = (_parse(texts, width)
              .withColumns({"before": F.lag("phrase").over(by_phrase),
                            "many": F.first("phrase").over(whole) != F.last("phrase").over(whole)})
              .withColumn("owner", F.last(F.when(~F.col("phrase").eqNullSafe(F.col("before")), F.col("id")), ignorenulls=True)
                          .over(so_far)))
    repeat = F.col("phrase").isNull() | (F.col("id") > F.col("owner"))
    found = written(parsed.select("id", "at", "n", repeat.alias("repeat"), F.when(~repeat, F.col("trigger")).alias("trigger"))
                    .where(F.col("repeat") | parsed["many"]), scratch, "phrases")

    shared = _shared_strings(texts, found.where("NOT repeat"), width)
    spans = found.where("repeat").select("id", "at", "n").unionByName(shared)
    return written(spans.groupBy("id").agg(F.collect_list(F.struct("at", "n")).alias("spans")), scratch, "spans")


def without_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", width: int = 50) -> DataFrame:
    """``id, n_bytes, n_removed, n_spans, kept, kept_sha256`` for every row.

    ``kept`` is the text's bytes outside all repeated strings, joined, and
    ``n_spans`` the number of gaps this leaves. Null and empty texts keep nothing.
    """
    texts = id_and_bytes(docs, id_col, text_col)
    spans = repeated_spans(docs, id_col, text_col, width)
    id_type = texts.schema["id"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text, spans in zip(batch.column("text"), batch.column("spans"), strict=True):
                text, removed, gaps = text.as_py(), 0, 0
                size = len(text)
                if spans.is_valid:
                    at, n = (spans.values.field(c).to_numpy() for c in ("at", "n"))
                    depth = np.zeros(size + 1, np.int64)
                    np.add.at(depth, at, 1)
                    np.add.at(depth, np.minimum(at + n + width - 1, size), -1)
                    gone = np.cumsum(depth[:-1]) > 0
                    removed, gaps = int(gone.sum()), int(gone[0]) + int((np.diff(gone.astype(np.int8)) == 1).sum())
                    text = np.frombuffer(text, np.uint8)[~gone].tobytes()
                rows.append((size, removed, gaps, text, hashlib.sha256(text).hexdigest()))
            columns = list(zip(*rows, strict=True)) or [()] * 5
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), *[pa.array(c, pa.int64()) for c in columns[:3]], pa.array(columns[3], pa.binary()),
                 pa.array(columns[4], pa.string())], ["id", "n_bytes", "n_removed", "n_spans", "kept", "kept_sha256"])

    return texts.join(spans, "id", "left").select("id", "text", "spans").mapInArrow(
        run, f"id {id_type}, n_bytes bigint, n_removed bigint, n_spans bigint, kept binary, kept_sha256 string")
