"""Benchmark decontamination: short test items found inside long documents.

An item leaks into a document if the document contains at least a given share
of the item's five-word shingles. Candidates come from MinHash sketches that
are fitted to containment: documents are partitioned by size, and each size
class spreads its shingle hashes over a number of bins in proportion to its
size, every bin keeping its smallest hash. So a short item's shingles survive in
a long document's sketch as often as in a short one's. The bins per shingle
follow from the smallest item, such that an item at the threshold is missed
with a probability of one in a million at most. Every candidate is then
verified on the exact shingles.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType

from jobtide.llm.common import chunks, id_and_bytes, written
from jobtide.session import Scratch

SHINGLE_WORDS = 5
MISS = 1e-6
WORD = re.compile(r"\w+")


def shingles(text: bytes) -> list[str]:
    """Lower-cased word shingles, repeats included; a text of fewer words is one shingle, one without words has none."""
    words = WORD.findall(text.decode("utf-8", "replace").lower())
    if len(words) < SHINGLE_WORDS:
        return [" ".join(words)] if words else []
    return [" ".join(g) for g in zip(*(words[i:] for i in range(SHINGLE_WORDS)), strict=False)]


def hashes(grams: list[str]) -> np.ndarray:
    """Distinct hashes in ascending order."""
    return np.unique(np.fromiter(map(xxhash.xxh64_intdigest, grams), np.uint64, len(grams)))


def sketch(found: np.ndarray, bins_a_shingle: float) -> np.ndarray:
    """The smallest hash of each bin; ``found`` is ascending, a bin holds the hashes with equal leading bits."""
    size_class = len(found).bit_length()
    bits = min(63, max(0, math.ceil(size_class + math.log2(bins_a_shingle))))
    if not bits or len(found) < 2:
        return found[:1]
    bins = found >> np.uint64(64 - bits)
    return found[np.concatenate([[True], bins[1:] != bins[:-1]])]


def hashed(texts: DataFrame, bins_a_shingle: float | None = None) -> DataFrame:
    """``id, n, hash``: hashes of each text of ``id, text``, all of them or its sketch; ``n`` counts all."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, part in chunks(batch):
                found = [hashes(shingles(t)) for t in part]
                kept = found if bins_a_shingle is None else [sketch(h, bins_a_shingle) for h in found]
                sizes = np.fromiter(map(len, kept), np.int64, len(kept))
                rows = pa.array(np.repeat(np.arange(first, first + len(part)), sizes))
                n = np.repeat(np.fromiter(map(len, found), np.int64, len(found)), sizes)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(rows), pa.array(n), pa.array(np.concatenate(kept).view(np.int64))],
                    ["id", "n", "hash"])

    return texts.mapInArrow(run, f"id {texts.schema['id'].dataType.simpleString()}, n bigint, hash bigint")


@F.udf(returnType=ArrayType(DoubleType()), useArrow=False)
def containments(text: bytes, items: list[bytes]) -> list[float]:
    """The share of each item's distinct shingles that the text has."""
    own = set(shingles(text))
    return [len(own & s) / len(s) for s in (set(shingles(i)) for i in items)]


def leaks(docs: DataFrame, items: DataFrame, id_col: str = "doc_id", text_col: str = "text",
          item_id_col: str = "item_id", item_text_col: str = "text", threshold: float = 0.8) -> DataFrame:
    """``id, item_id, containment``: every item that a document contains to the threshold.

    Null and empty texts and items hold no shingle and are in no pair. An item
    of fewer than five words only matches a document of the same words. Rows
    repeated under one id count once; other columns are ignored.
    """
    scratch = Scratch(docs.sparkSession, "decontamination")
    item_texts = id_and_bytes(items, item_id_col, item_text_col).where("id IS NOT NULL")
    wanted = written(hashed(item_texts).withColumnRenamed("id", "item_id"), scratch, "items")
    least = wanted.agg(F.min("n")).first()[0] or 1
    missed = MISS ** (1 / math.ceil(threshold * least))
    texts = id_and_bytes(docs, id_col, text_col)
    # The items' table has a known size: Spark sends it to the scan if it is small and shuffles both sides if not.
    found = hashed(texts, 1 / (2 * missed)).join(wanted.select("item_id", "hash"), "hash").select("id", "item_id").distinct()
    candidates = written(found.join(item_texts.select(F.col("id").alias("item_id"), F.col("text").alias("item")), "item_id")
                         .groupBy("id").agg(F.sort_array(F.collect_set(F.struct("item_id", "item"))).alias("items")),
                         scratch, "candidates")
    return (texts.join(candidates, "id")
            .select("id", F.explode(F.arrays_zip("items", containments("text", "items.item").alias("containment"))).alias("x"))
            .select("id", F.col("x.items.item_id").alias("item_id"), F.col("x.containment").alias("containment"))
            .where(F.col("containment") >= threshold)
            .groupBy("id", "item_id").agg(F.max("containment").alias("containment")))
