"""Near-duplicate documents by SimHash fingerprints and multi-index hashing.

A text's fingerprint has 64 bits; each is the majority of that bit over the
hashes of the text's word shingles, so texts that share most shingles differ in
few bits. Two fingerprints that differ in at most ``max_bits`` bits are linked.

Links are found without comparing all pairs. A fingerprint is cut into
``(max_bits + 1) // 2`` segments; fingerprints within the limit are then within
one bit of each other in at least one segment. Each segment is looked up in the
table of all fingerprints with every value of the Hamming ball of radius one
around it, and the whole distance is verified on each match. Of two values one
bit apart exactly one has that bit set, so clearing set bits covers the ball
from one side and halves the look-ups.

Texts with equal fingerprints are looked up once, so exact copies cost one
look-up however many there are. Distances are checked inside the look-up join:
only true links leave it, and adaptive execution splits a segment value that
many fingerprints share.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobtide.llm.common import chunks, id_and_bytes, written
from jobtide.operators.components import connected_components
from jobtide.session import Scratch

HASH_SEED = 42


def simhash(text: bytes, shingle_words: int = 3) -> int:
    """The fingerprint of a text as an unsigned number; zero without any word.

    A-Z are lower-cased, words are cut at ASCII white space, repeated shingles
    count each time, and a text of fewer words is one shingle.
    """
    words = text.lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    if len(words) <= shingle_words:
        spans = [(0, len(joined))]
    else:
        starts = np.concatenate([[0], ends[:-shingle_words] + 1])
        spans = zip(starts.tolist(), ends[shingle_words - 1:].tolist(), strict=True)
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[a:b], HASH_SEED) for a, b in spans], np.uint64)
    ones = np.zeros(64, np.int64)
    for i in range(0, len(hashes), 1 << 16):
        part = hashes[i:i + (1 << 16)].view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(ones * 2 > len(hashes), bitorder="little").view(np.uint64)[0])


def fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 shingle_words: int = 3) -> DataFrame:
    """``id, fp``: every document's fingerprint as a signed 64-bit number."""
    id_type = docs.select(F.col(id_col).alias("id")).schema["id"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            fps = [simhash(t, shingle_words) for _, texts in chunks(batch) for t in texts]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(np.array(fps, np.uint64).view(np.int64))], ["id", "fp"])

    return id_and_bytes(docs, id_col, text_col).mapInArrow(run, f"id {id_type}, fp bigint")


def links(fps: DataFrame, max_bits: int = 3) -> DataFrame:
    """``a, b``: pairs of ``id`` whose ``fp`` differ in 1 to ``max_bits`` bits; a pair may come more than once.

    ``fps`` has the columns ``id, fp``, each ``fp`` once.
    """
    segments = (max_bits + 2) // 2
    cuts = [64 * i // segments for i in range(segments + 1)]
    values = [F.shiftrightunsigned("fp", lo).bitwiseAND(F.lit((1 << (hi - lo)) - 1 if hi - lo < 64 else -1))
              for lo, hi in zip(cuts[:-1], cuts[1:], strict=True)]
    table = fps.select("id", "fp", F.posexplode(F.array(*values)).alias("segment", "value"))
    width = max(hi - lo for lo, hi in zip(cuts[:-1], cuts[1:], strict=True))
    ball = (table.withColumn("bit", F.explode(F.sequence(F.lit(-1), F.lit(width - 1))))
            .where("bit < 0 OR getbit(value, greatest(bit, 0)) = 1")
            .selectExpr("id AS a", "fp AS fa", "bit", "segment",
                        "if(bit < 0, value, value ^ shiftleft(1L, greatest(bit, 0))) AS value"))
    near = f"bit_count(fa ^ fb) BETWEEN 1 AND {int(max_bits)} AND (bit >= 0 OR fa < fb)"
    return (ball.join(table.select("segment", "value", F.col("id").alias("b"), F.col("fp").alias("fb")),
                      ["segment", "value"]).where(near).select("a", "b"))


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    shingle_words: int = 3, max_bits: int = 3) -> DataFrame:
    """``id, fingerprint, component``: one row per document, ``component`` being the smallest id of its group.

    Groups are closed over chains of links. ``fingerprint`` has 16 hexadecimal
    digits. Null and empty texts have the fingerprint zero and are grouped like
    any other; repeated rows each get a row; other columns are ignored.
    """
    scratch = Scratch(docs.sparkSession, "simhash")
    fps = written(fingerprints(docs, id_col, text_col, shingle_words), scratch, "fingerprints")
    distinct = fps.groupBy("fp").agg(F.min("id").alias("id"))
    groups = connected_components(links(distinct, max_bits), scratch.path("groups"))
    of_fp = (distinct.join(groups, "id", "left")
             .select("fp", F.coalesce("component", "id").alias("component")))
    return fps.join(of_fp, "fp").select("id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component")
