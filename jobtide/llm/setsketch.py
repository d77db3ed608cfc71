"""Near-duplicate documents by SetSketch registers.

A document is the set of its distinct word pairs; two documents are linked if
their sets have a Jaccard similarity of 0.8 or more.

Every set is summarised in registers. A register is the smallest of the set's
exponentially distributed hashes, on a logarithmic scale cut off at both ends, so
sketches of parts merge by taking the larger registers. Two sets agree in a
register about as often as their similarity says. Bands of registers are hashed,
and documents with an equal band become candidates. A candidate pair's registers
(how many are equal, higher and lower) and both set sizes then give the likelihood
of each similarity; pairs for which 0.8 is out of the question are dropped,
the rest are verified on the full sets.

Groups are found without comparing all members of a band. First each member is
compared with the band's smallest id, which joins most groups, however large.
What is left are bands whose members are still in different groups: there, only
members outside the band's largest group are compared with the others, on their
full sets and in cells of bounded size. Equal sets count as one document throughout.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobtide.llm.common import chunks, id_and_bytes, written
from jobtide.operators.components import connected_components
from jobtide.session import Scratch

REGISTERS = 192
BANDS, BAND_REGISTERS = 48, 6
#: The registers' logarithmic scale: base, rate of the exponential distribution, highest value.
BASE, RATE, TOP = 1.001, 20.0, 65535
SEED = 42
#: A pair is dropped if its likeliest similarity is e^12 times as likely as any that would link it (five standard deviations).
LEAST_LOG_RATIO = -12.0
#: About how many documents a cell compares with how many.
CELL = 1024

_rng = np.random.default_rng(SEED)
MULTIPLIERS = _rng.integers(1 << 63, size=REGISTERS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
PLACES = np.stack([_rng.permutation(REGISTERS)[:BAND_REGISTERS] for _ in range(BANDS)])


def mixed(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """One hash of two, not symmetric."""
    x = a * np.uint64(0x9E3779B97F4A7C15) + b
    x ^= x >> np.uint64(32)
    x *= np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def shingle_set(text: bytes, k: int = 2) -> np.ndarray:
    """Hashes of the distinct ``k``-word shingles, ascending; fewer words are one shingle, no words none.

    A-Z are lower-cased and words are cut at ASCII white space.
    """
    words = text.lower().split()
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, words), np.uint64, len(words))
    k = min(k, len(words))
    grams = hashes[:len(words) - k + 1]
    for i in range(1, k):
        grams = mixed(grams, hashes[i:len(words) - k + 1 + i])
    return np.unique(grams)


def sketch(grams: np.ndarray) -> np.ndarray:
    """The registers of a set that isn't empty."""
    least = np.full(REGISTERS, np.iinfo(np.uint64).max)
    for i in range(0, len(grams), 1024):
        np.minimum(least, (grams[i:i + 1024, None] * MULTIPLIERS).min(axis=0), out=least)
    waits = -np.log1p(-np.minimum((least.astype(float) + 1) / 2.0 ** 64, 1 - 2.0 ** -53)) / RATE
    return np.clip(np.floor(1 - np.log(waits) / math.log(BASE)), 0, TOP).astype(np.uint16)


def band_keys(registers: np.ndarray) -> np.ndarray:
    """A hash per row and band."""
    found = registers[:, PLACES].astype(np.uint64)
    keys = np.broadcast_to(np.arange(BANDS, dtype=np.uint64), found.shape[:2])
    for i in range(BAND_REGISTERS):
        keys = mixed(keys, found[:, :, i])
    return keys


def log_likelihood(similarity: np.ndarray, higher: np.ndarray, lower: np.ndarray, equal: np.ndarray,
                   share: np.ndarray) -> np.ndarray:
    """Log-likelihood of similarities (columns) for pairs (rows) by how many registers of the first are higher, lower, equal.

    ``share`` is the first set's part of both sizes. Similarities that the sizes rule out are infinitely unlikely.
    """
    u, v = share[:, None], 1 - share[:, None]

    def chance(x):  # that a register grows by elements that make up x of the union's measure
        return np.maximum(-np.log1p(-x * (BASE - 1) / BASE) / math.log(BASE), 1e-12)

    up, down = chance(np.maximum(u - v * similarity, 0)), chance(np.maximum(v - u * similarity, 0))
    found = higher[:, None] * np.log(up) + lower[:, None] * np.log(down) + equal[:, None] * np.log(np.maximum(1 - up - down, 1e-12))
    return np.where(similarity <= np.minimum(u / v, v / u) + 1e-12, found, -np.inf)


def plausible(a: np.ndarray, b: np.ndarray, size_a: np.ndarray, size_b: np.ndarray, percent: int) -> np.ndarray:
    """Whether the registers of each pair of rows leave room for a similarity of ``percent`` or more."""
    out = np.zeros(len(a), bool)
    grid = np.append(np.linspace(0, 1, 51), percent / 100)
    for i in range(0, len(a), 4096):
        s = slice(i, i + 4096)
        higher, equal = np.count_nonzero(a[s] > b[s], axis=1), np.count_nonzero(a[s] == b[s], axis=1)
        found = log_likelihood(grid, higher, REGISTERS - higher - equal, equal, size_a[s] / (size_a[s] + size_b[s]))
        out[s] = found[:, grid >= percent / 100].max(axis=1) - found.max(axis=1) >= LEAST_LOG_RATIO
    return out


def registers_of(column: pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), np.uint16).reshape(-1, REGISTERS)


def sketches(texts: DataFrame, k: int) -> DataFrame:
    """``id, n, same, registers`` of ``id, text``: set size, a digest of the set, and its sketch (null if empty)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [shingle_set(t, k) for _, part in chunks(batch) for t in part]
            yield pa.RecordBatch.from_arrays(
                [batch["id"], pa.array([len(s) for s in sets], pa.int64()),
                 pa.array([xxhash.xxh3_128_digest(s.tobytes()) if len(s) else None for s in sets], pa.binary()),
                 pa.array([sketch(s).tobytes() if len(s) else None for s in sets], pa.binary())], ["id", "n", "same", "registers"])

    return texts.mapInArrow(run, f"id {texts.schema['id'].dataType.simpleString()}, n bigint, same binary, registers binary")


def bands(sets: DataFrame) -> DataFrame:
    """``key, id``: a row per set and band."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                keys = band_keys(registers_of(batch["registers"])).view(np.int64)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(keys.ravel()), batch["id"].take(pa.array(np.repeat(np.arange(len(keys)), BANDS)))], ["key", "id"])

    return sets.select("id", "registers").mapInArrow(run, f"key bigint, id {sets.schema['id'].dataType.simpleString()}")


def estimated(pairs: DataFrame, sets: DataFrame, percent: int, scratch: Scratch) -> DataFrame:
    """The pairs ``a, b`` whose sketches leave room for the similarity."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                keep = plausible(registers_of(batch["ra"]), registers_of(batch["rb"]), batch["na"].to_numpy(), batch["nb"].to_numpy(), percent)
                yield batch.select(["a", "b"]).filter(pa.array(keep))

    # Few documents share a band: their sketches are picked once, and only those are shuffled to the pairs.
    wanted = written(pairs.select(F.col("a").alias("id")).union(pairs.select("b")).distinct(), scratch, "paired-ids")
    sets = written(sets.join(wanted, "id", "left_semi"), scratch, "paired")
    for side in "ab":
        pairs = pairs.join(sets.select(F.col("id").alias(side), F.col("n").alias(f"n{side}"), F.col("registers").alias(f"r{side}")), side)
    kind = sets.schema["id"].dataType.simpleString()
    near = F.least("na", "nb") * 100 >= F.greatest("na", "nb") * percent
    return pairs.where(near).select("a", "b", "na", "nb", "ra", "rb").mapInArrow(run, f"a {kind}, b {kind}")


def full_sets(texts: DataFrame, ids: DataFrame, k: int, scratch: Scratch, name: str) -> DataFrame:
    """``id, grams``: the packed sets of the texts with these ids, written out."""
    # Once the ids are written, Spark knows their size and can send them to the texts instead of shuffling all texts.
    wanted = written(ids.distinct(), scratch, f"{name}-ids")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [shingle_set(t, k).tobytes() for _, part in chunks(batch) for t in part]
            yield pa.RecordBatch.from_arrays([batch["id"], pa.array(sets, pa.binary())], ["id", "grams"])

    kind = texts.schema["id"].dataType.simpleString()
    return written(texts.join(wanted, "id", "left_semi").mapInArrow(run, f"id {kind}, grams binary"), scratch, name)


def verified(pairs: DataFrame, texts: DataFrame, k: int, percent: int, scratch: Scratch) -> DataFrame:
    """The pairs ``a, b`` whose full sets reach the similarity."""
    kind = texts.schema["id"].dataType.simpleString()
    pairs = written(pairs, scratch, "pairs")

    def similar(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for x, y in zip(batch["ga"], batch["gb"], strict=True):
                a, b = (np.frombuffer(g.as_buffer(), np.uint64) for g in (x, y))
                common = len(np.intersect1d(a, b, assume_unique=True))
                keep.append(100 * common >= percent * (len(a) + len(b) - common))
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    sets = full_sets(texts, pairs.select(F.col("a").alias("id")).union(pairs.select("b")), k, scratch, "pair-sets")
    for side in "ab":
        pairs = pairs.join(sets.select(F.col("id").alias(side), F.col("grams").alias(f"g{side}")), side)
    return written(pairs.select("a", "b", "ga", "gb").mapInArrow(similar, f"a {kind}, b {kind}"), scratch, "links")


def overlaps(sets: list[np.ndarray], rows: np.ndarray, columns: np.ndarray) -> np.ndarray:
    """Sizes of the intersections of some sets with others, as products of membership matrices."""
    held = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    _, gram, times = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    common = times[gram] > 1
    held, gram = held[common], (np.cumsum(times > 1) - 1)[gram[common]]
    order = np.argsort(gram, kind="stable")
    held, gram = held[order], gram[order]
    out = np.zeros((len(rows), len(columns)), np.float32)
    for first in range(0, int(gram[-1]) + 1 if len(gram) else 0, 4096):
        part = slice(*np.searchsorted(gram, [first, first + 4096]))
        has = np.zeros((len(sets), 4096), np.float32)
        has[held[part], gram[part] - first] = 1
        out += has[rows] @ has[columns].T
    return out


def joined(links: DataFrame, scratch: Scratch) -> DataFrame:
    """``id, component``: documents hung on the smallest they are linked to, or on what that one hangs on.

    Documents of one group here are connected; not all that are connected are in one group yet.
    """
    near = written(links.groupBy(F.col("a").alias("id")).agg(F.min("b").alias("component")), scratch, "near")
    further = near.select(F.col("id").alias("component"), F.col("component").alias("next"))
    return near.join(further, "component", "left").select("id", F.coalesce("next", "component").alias("component"))


def across_groups(members: DataFrame, groups: DataFrame, texts: DataFrame, k: int, percent: int, scratch: Scratch) -> DataFrame:
    """``a, b``: links between bands' members (``key, id``) that are in different ``groups`` (``id, component``)."""
    placed = written(members.join(groups, "id", "left").select("key", "id", F.coalesce("component", "id").alias("component")),
                     scratch, "placed")
    # A band's largest group is compared with the others, but not with itself.
    sizes = placed.groupBy("key", "component").agg(F.count(F.lit(1)).alias("n"))
    split = written(sizes.groupBy("key").agg(F.max_by("component", F.struct("n", "component")).alias("largest"), F.max("n").alias("most"),
                                             F.sum("n").alias("n")).where("most < n AND n > 2")
                    .selectExpr("key", "largest", f"ceil((n - most) / {CELL}) AS rows", f"ceil(n / {CELL}) AS columns"), scratch, "split")
    left_over = written(placed.join(split, "key"), scratch, "left-over")
    sets = full_sets(texts, left_over.select("id"), k, scratch, "left-over-sets")
    dealt = left_over.join(sets, "id").withColumns(
        {"outside": F.expr("component != largest"), "h": F.xxhash64("id"), "g": F.xxhash64("component")})
    one = F.struct("id", "h", "g", "outside", "grams").alias("one")
    left = dealt.where("outside").select(
        "key", F.pmod("h", "rows").alias("row"), F.explode(F.sequence(F.lit(0), F.col("columns") - 1)).alias("column"),
        F.lit(True).alias("left"), one)
    right = dealt.select("key", F.explode(F.sequence(F.lit(0), F.col("rows") - 1)).alias("row"), F.pmod("h", "columns").alias("column"),
                         F.lit(False).alias("left"), one)
    cells = left.union(right).groupBy("key", "row", "column").agg(F.collect_list(F.struct("left", "one.*")).alias("cell")).select("cell")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for cell in batch["cell"]:
                ids, h, g, outside, grams, left = (cell.values.field(c) for c in ("id", "h", "g", "outside", "grams", "left"))
                h, g, outside, left = (c.to_numpy(zero_copy_only=False) for c in (h, g, outside, left))
                x, y = np.flatnonzero(left), np.flatnonzero(~left)
                if not len(x) or not len(y):
                    continue
                sets = [np.frombuffer(s.as_buffer(), np.uint64) for s in grams]
                size, common = np.array([len(s) for s in sets]), overlaps(sets, x, y)
                near = 100 * common >= percent * (size[x, None] + size[y] - common)
                i, j = np.nonzero(near & (g[x, None] != g[y]) & (~outside[y] | (h[x, None] < h[y])))
                yield pa.RecordBatch.from_arrays([ids.take(pa.array(x[i])), ids.take(pa.array(y[j]))], ["a", "b"])

    kind = texts.schema["id"].dataType.simpleString()
    return written(cells.mapInArrow(run, f"a {kind}, b {kind}"), scratch, "cross-links")


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 2, percent: int = 80) -> DataFrame:
    """``id, n_shingles, component``: one row per document, ``component`` being the smallest id of its group.

    Groups are closed over chains of links. Null texts and texts without words
    have no shingles and stay alone. Rows repeated under one id each get a row and
    count as one document that is linked by any of their texts. Rows without an id join
    groups but never name them. Other columns are ignored.
    """
    scratch = Scratch(docs.sparkSession, "setsketch")
    texts = id_and_bytes(docs, id_col, text_col)
    found = written(sketches(texts, shingle_words), scratch, "sketches")
    sets = written(found.where("id IS NOT NULL AND n > 0").groupBy("same").agg(
        F.min("id").alias("id"), F.first("n").alias("n"), F.first("registers").alias("registers")), scratch, "sets")
    shared = written(bands(sets).groupBy("key").agg(F.min("id").alias("least"), F.count(F.lit(1)).alias("size")).where("size > 1"),
                     scratch, "shared")
    members = written(bands(sets).join(shared, "key"), scratch, "members")
    stars = written(members.where("id != least").select(F.col("id").alias("a"), F.col("least").alias("b")).distinct(), scratch, "stars")
    links = verified(estimated(stars, sets, percent, scratch), texts, shingle_words, percent, scratch)
    rest = across_groups(members.where("size > 2").select("key", "id"), joined(links, scratch), texts, shingle_words, percent, scratch)
    groups = connected_components(links.union(rest), scratch.path("groups"))
    of_set = sets.join(groups, "id", "left").select("same", F.coalesce("component", "id").alias("component"))
    return found.join(of_set, "same", "left").select("id", F.col("n").alias("n_shingles"), F.coalesce("component", "id").alias("component"))
